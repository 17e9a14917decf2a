"""Analyses of the deviation between the two feeds, computed from the rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields
from hopgauge.operators.reports import report
from hopgauge.operators.rollups import MEASURE_COLUMNS
from hopgauge.operators.spans import to_spans, merge_spans

_ABS_DEVIATION = fields.round_float_error("abs(rsl_deviation)")
_CHANGE_COLUMNS = dict(
    zip(MEASURE_COLUMNS, ("rf_change", "rx_change", "deviation_change"))
)


def rank_elements_by_deviation(rollup: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` elements by absolute deviation per time bucket and element type.

    Spark applies the limit in each task before the shuffle, so large types do not cause skew.
    """
    rank_window = (
        f"PARTITION BY datetime_key, ne_type ORDER BY {_ABS_DEVIATION} DESC, ne_alias"
    )
    ranked = rollup.filter("rsl_deviation IS NOT NULL").selectExpr(
        "datetime_key",
        "ne_type",
        f"row_number() OVER ({rank_window}) AS rank_no",
        "ne_alias",
        *MEASURE_COLUMNS,
    )
    return ranked.filter(f"rank_no <= {top_n}")


def find_breach_episodes(
    hourly: DataFrame, limit_db: float = 3, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` hours in which an element deviates by over ``limit_db``."""
    element_keys = ["ne_alias", "ne_type"]
    breaches = hourly.filter(f"{_ABS_DEVIATION} > {limit_db}")
    spans = to_spans(
        breaches, element_keys, "1L AS n_hours", "abs(rsl_deviation) AS peak_deviation"
    )
    return (
        merge_spans(
            spans, element_keys, clock.HOUR, n_hours="sum", peak_deviation="max"
        )
        .filter(f"n_hours >= {min_hours}")
        .withColumnsRenamed({"started_at": "first_hour", "ended_at": "last_hour"})
    )


def compute_day_over_day_changes(daily: DataFrame) -> DataFrame:
    """Return each element's daily report with the change from the previous calendar day.

    Each window partition holds only one row per day, regardless of the number of readings.
    """
    window = "OVER (PARTITION BY ne_alias ORDER BY datetime_key)"
    is_next_day = (
        f"{clock.add_seconds(f'lag(datetime_key) {window}', clock.DAY)} = datetime_key"
    )
    change_exprs = (
        f"IF({is_next_day}, {fields.round_float_error(f'{measure} - lag({measure}) {window}')}, NULL)"
        f" AS {name}"
        for measure, name in _CHANGE_COLUMNS.items()
    )
    return report(daily, "NeAlias").selectExpr(
        "datetime_key", "ne_alias", *MEASURE_COLUMNS, *change_exprs
    )
