"""Approximate aggregations using fixed-size sketches, which need one pass and minimal shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.analytics.faults import IS_FAULT
from hopgauge.functions import fields, named_columns
from hopgauge.operators.readings import ELEMENT_TYPE, EVENT_DATE, SERIES_KEY
from hopgauge.plans.merging import merge_by_date
from hopgauge.store import Load, Table

PORT_SKETCHES = Table(
    "active_port_sketches",
    {"event_date": "date", "n_readings": "bigint", "ports": "binary"},
    "event_date",
)

_QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000  # The relative rank error is at most 1 / accuracy.
_PORT_SKETCH_BITS = 14  # 16,384 registers give a standard error of 0.8%.
_MAX_TRACKED_ELEMENTS = 20_000  # The count error is less than 0.02% of all rows.
_MIN_FAULT_SHARE = 0.0015


def estimate_power_percentiles(powers: DataFrame) -> DataFrame:
    """Estimate percentiles of the output of ``extract_input_powers`` per day and element type."""
    quantile_literals = ", ".join(f"{quantile}D" for quantile in _QUANTILES.values())
    estimates = f"percentile_approx(level_dbm, array({quantile_literals}), {_QUANTILE_ACCURACY})"
    percentile_aggs = {
        name: f"{estimates}[{index}]" for index, name in enumerate(_QUANTILES)
    }
    return (
        powers.selectExpr(EVENT_DATE, ELEMENT_TYPE, "level_dbm")
        .groupBy("event_date", "ne_type")
        .agg(*named_columns(n_readings="count(*)", **percentile_aggs))
    )


def upsert_port_sketches(load: Load, powers: DataFrame) -> None:
    """Merge the output of ``extract_input_powers`` into the daily HLL sketches of distinct ports."""
    daily_sketches = (
        powers.filter(fields.is_non_empty(*SERIES_KEY))
        .selectExpr(EVENT_DATE, f"xxhash64({', '.join(SERIES_KEY)}) AS port")
        .groupBy("event_date")
        .agg(
            *named_columns(
                n_readings="count(*)",
                ports=f"hll_sketch_agg(port, {_PORT_SKETCH_BITS})",
            )
        )
    )
    merge_by_date(
        load,
        PORT_SKETCHES,
        daily_sketches,
        lambda rows: _merge_sketches(rows, "event_date"),
    )


def estimate_active_ports(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ports per day, week (starting Monday) and month from the daily sketches."""
    period_sketches = sketches.selectExpr(
        "*",
        """stack(3,
             'day', event_date,
             'week', date_sub(event_date, weekday(event_date)),
             'month', date_sub(event_date, day(event_date) - 1)) AS (grain, period_start)""",
    )
    return _merge_sketches(period_sketches, "grain", "period_start").selectExpr(
        "grain",
        "period_start",
        "n_readings",
        "hll_sketch_estimate(ports) AS approx_ports",
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    merge_aggs = named_columns(
        n_readings="sum(n_readings)", ports="hll_union_agg(ports)"
    )
    return sketches.groupBy(*keys).agg(*merge_aggs)


def find_frequently_failing_elements(radio: DataFrame) -> DataFrame:
    """Find heavy hitters by share of faults: all elements above 0.2%, and none below 0.1%."""
    top_k = (
        f"approx_top_k(ne_alias, {int(2 / _MIN_FAULT_SHARE)}, {_MAX_TRACKED_ELEMENTS})"
    )
    return (
        radio.filter(f"{IS_FAULT} AND {fields.is_non_empty('ne_alias')}")
        .agg(*named_columns(heaviest=top_k, n_total="count(*)"))
        .selectExpr("inline(heaviest) AS (ne_alias, approx_failed)", "n_total")
        .filter(f"approx_failed >= n_total * {_MIN_FAULT_SHARE}")
    )
