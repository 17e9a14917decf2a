"""Joins between the RF and radio feeds.

The join key is the timestamp, network element, slot and port. Facts with a null in any key column
never match. The element type always comes from the RF feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import clock, with_pushdown_barrier, named_columns
from hopgauge.operators.lookups import never_broadcast
from hopgauge.operators.quarters import (
    QUARTERS,
    RESTORE_DATETIME_SQL,
    pivot_peaks_by_quarter,
    quarter_value_sql,
    split_datetime_key,
    unfold,
    unfold_hours,
)

PORT_KEY = ["ne_alias", "slot", "port"]
JOIN_KEY = ["datetime_key", *PORT_KEY]

# Time span pivoted into one row per port for the shuffle. Much more would be too wide for codegen.
_BUCKET_SECONDS = 4 * clock.HOUR


def filter_joinable_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts with no nulls in the join key."""
    return facts.filter(" AND ".join(f"{column} IS NOT NULL" for column in JOIN_KEY))


def join_feeds(
    rf_df: DataFrame, radio_df: DataFrame, either: str = "true"
) -> DataFrame:
    """Inner join RF and radio facts where at least one side meets the SQL predicate ``either``.

    Both sides come directly from a shuffle, so adaptive query execution can split skewed keys.
    """
    rf_side = rf_df.selectExpr(
        *JOIN_KEY,
        "ne_type",
        "line_id AS rf_line_id",
        "rf_input_power",
        f"{either} AS rf_counts",
    )
    radio_side = radio_df.selectExpr(
        *JOIN_KEY,
        "line_id AS radio_line_id",
        "max_rx_level",
        f"{either} AS radio_counts",
    )
    joined_df = rf_side.join(never_broadcast(radio_side), JOIN_KEY).filter(
        "rf_counts OR radio_counts"
    )
    return joined_df.selectExpr(
        *JOIN_KEY,
        "ne_type",
        "radio_line_id",
        "rf_line_id",
        "max_rx_level",
        "rf_input_power",
    )


def join_peak_levels(
    rf_df: DataFrame, radio_df: DataFrame, by_hour: bool = False
) -> DataFrame:
    """Return each feed's maximum level per matched join key and element type.

    Maxima over these rows equal maxima over ``join_feeds``, but duplicates are aggregated before
    the shuffle, so m and n copies of a reading produce one joined row instead of m * n. Four hours
    of a port's readings are also pivoted into a single row for the shuffle.

    With ``by_hour``, matches a multiple of 15 minutes apart within a clock hour are merged into one
    row with a timestamp in that hour. This yields fewer rows without changing the rollups.
    """
    keys = [*PORT_KEY, "ne_type"]
    rf_peaks = pivot_peaks_by_quarter(
        rf_df, keys, "rf_input_power", "in_rf", _BUCKET_SECONDS
    )
    radio_peaks = pivot_peaks_by_quarter(
        radio_df, PORT_KEY, "max_rx_level", "in_radio", _BUCKET_SECONDS
    )
    joined_df = rf_peaks.join(never_broadcast(radio_peaks), ["start", *PORT_KEY])
    unpivot = unfold_hours if by_hour else unfold
    return unpivot(
        joined_df,
        "in_rf & in_radio",
        keys,
        "rf_input_power",
        "max_rx_level",
        span=_BUCKET_SECONDS,
    )


def with_input_power(rf_df: DataFrame, radio_df: DataFrame) -> DataFrame:
    """Add the maximum RF input power and its element type to radio facts, dropping any without."""
    rf_readings = filter_joinable_facts(rf_df).filter("rf_input_power IS NOT NULL")
    max_power_exprs = {
        f"strongest_{n}": f"max(struct(rf_input_power_{n} AS rf_input_power, ne_type))"
        for n in QUARTERS
    }
    # The generator hides the aggregate's partitioning, so adaptive execution can split skewed keys.
    max_power_df = (
        pivot_peaks_by_quarter(
            rf_readings, [*PORT_KEY, "ne_type"], "rf_input_power", "in_rf"
        )
        .groupBy(*named_columns(_start="start"), *PORT_KEY)
        .agg(*named_columns(**max_power_exprs))
        .selectExpr(*PORT_KEY, *max_power_exprs, with_pushdown_barrier(start="_start"))
    )
    radio_facts = filter_joinable_facts(radio_df).drop("ne_type")
    return (
        split_datetime_key(radio_facts)
        .join(never_broadcast(max_power_df), ["start", *PORT_KEY])
        .selectExpr(
            "*", RESTORE_DATETIME_SQL, f"{quarter_value_sql('strongest')} AS strongest"
        )
        .select(*radio_facts.columns, "strongest.*")
        .filter("rf_input_power IS NOT NULL")
    )
