"""Revision history of the hourly rollup, reconstructed from the arrival times of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.lookups import look_up, never_broadcast
from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.operators.pairing import PORT_KEY, filter_joinable_facts
from hopgauge.operators.quarters import QUARTERS, pivot_peaks_by_quarter, unfold
from hopgauge.operators.rollups import (
    PEAK_COLUMNS,
    ROLLUP_KEY,
    highest_peaks,
    truncate_to_grain,
)
from hopgauge.session import materialized, run_concurrently


def compute_hourly_revisions(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Compute each hourly rollup row's creation time, last update time and number of versions.

    The facts must include ``arrived_at``. Peaks never decrease, but the deviation can.
    ``highest_deviation`` is the maximum across all versions, which is what a report would show if
    superseded versions were never deleted.
    """
    arrivals = truncate_to_grain(_get_levels_with_match_time(rf, radio), "hour")
    running_peaks = with_cumulative_aggregates(
        materialized(highest_peaks(arrivals, "known_at")),
        ROLLUP_KEY,
        ["known_at"],
        block=clock.to_date("known_at"),
        aggregates={"n_steps": ("sum", "1L")}
        | {f"old_{peak}": ("max", peak) for peak in PEAK_COLUMNS},
    )
    versions = running_peaks.selectExpr(
        f"* EXCEPT ({', '.join(PEAK_COLUMNS)})",
        *(f"greatest({peak}, old_{peak}) AS {peak}" for peak in PEAK_COLUMNS),
    ).filter(
        " OR ".join(
            [
                "n_steps IS NULL",
                *(f"NOT {peak} <=> old_{peak}" for peak in PEAK_COLUMNS),
            ]
        )
    )
    deviation = fields.rsl_deviation("max_rx_level", "rf_input_power")
    return versions.groupBy(*ROLLUP_KEY).agg(
        *named_columns(
            appeared_at="min(known_at)",
            settled_at="max(known_at)",
            n_versions="count(*)",
            rsl_deviation=f"max_by({deviation}, known_at)",
            highest_deviation=f"max({deviation})",
        )
    )


def _get_levels_with_match_time(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Return each matched level with ``known_at``, when both it and its first match had arrived."""
    port_and_type_keys = [*PORT_KEY, "ne_type"]

    def pivot_arrivals(
        facts: DataFrame, keys: list[str], level_column: str
    ) -> DataFrame:
        pivoted = pivot_peaks_by_quarter(
            filter_joinable_facts(facts), [*keys, "arrived_at"], level_column, "came"
        )
        return materialized(pivoted)

    def join_first_match(
        left: DataFrame, level_column: str, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        first_arrival_aggs = {
            f"partner_at_{quarter}": f"min(IF(bit_get(came, {quarter}) = 1, arrived_at, NULL))"
            for quarter in QUARTERS
        }
        first_arrivals = right.groupBy("start", *keys).agg(
            *named_columns(partnered="bit_or(came)", **first_arrival_aggs)
        )
        joined = look_up(left, never_broadcast(first_arrivals), ["start", *PORT_KEY])
        return unfold(
            joined,
            "came & partnered",
            [*port_and_type_keys, "arrived_at"],
            level_column,
            "partner_at",
        )

    powers, levels = run_concurrently(
        rf.sparkSession,
        lambda: pivot_arrivals(rf, port_and_type_keys, "rf_input_power"),
        lambda: pivot_arrivals(radio, PORT_KEY, "max_rx_level"),
    )
    matched_powers = join_first_match(powers, "rf_input_power", levels, PORT_KEY)
    matched_levels = join_first_match(
        levels, "max_rx_level", powers, port_and_type_keys
    )
    return matched_powers.unionByName(
        matched_levels, allowMissingColumns=True
    ).selectExpr("*", "greatest(arrived_at, partner_at) AS known_at")
