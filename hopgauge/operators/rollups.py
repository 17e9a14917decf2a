"""Hourly and daily rollups of peak levels per network element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import clock, fields, named_columns

GRAIN_SECONDS = {"hour": clock.HOUR, "day": clock.DAY}
ROLLUP_KEY = ["datetime_key", "ne_alias", "ne_type"]
PEAK_COLUMNS = ["rf_input_power", "max_rx_level"]
MEASURE_COLUMNS = [*PEAK_COLUMNS, "rsl_deviation"]


def check_grain(grain: str) -> str:
    """Return ``grain`` if it is ``hour`` or ``day``, and raise ``ValueError`` otherwise."""
    if grain not in GRAIN_SECONDS:
        raise ValueError(f"grain must be 'hour' or 'day', not {grain!r}")
    return grain


def truncate_to_grain(rows: DataFrame, grain: str) -> DataFrame:
    """Truncate ``datetime_key`` to the start of its hour or day."""
    bucket_start = clock.floor_time("datetime_key", GRAIN_SECONDS[check_grain(grain)])
    return rows.withColumn("datetime_key", F.expr(bucket_start))


def with_rsl_deviation(peaks_df: DataFrame) -> DataFrame:
    """Add the signed ``rsl_deviation`` between the two peak columns."""
    deviation_expr = fields.rsl_deviation("max_rx_level", "rf_input_power")
    return peaks_df.withColumn("rsl_deviation", F.expr(deviation_expr))


def with_swapped_peaks(rows: DataFrame) -> DataFrame:
    """Swap the two peak columns, which the legacy system stored under each other's names."""
    return rows.withColumns(
        {
            "rf_input_power": F.col("max_rx_level"),
            "max_rx_level": F.col("rf_input_power"),
        }
    )


def highest_peaks(rows: DataFrame, *more_keys: str, **others: str) -> DataFrame:
    """Return both peaks, their deviation and any aggregates in ``others`` per rollup key."""
    keys = [*ROLLUP_KEY, *more_keys]
    max_aggs = {column: f"max({column})" for column in PEAK_COLUMNS}
    peaks_df = rows.groupBy(*keys).agg(*named_columns(**max_aggs, **others))
    return with_rsl_deviation(peaks_df).selectExpr(*keys, *MEASURE_COLUMNS, *others)


def rollup(pairs: DataFrame, grain: str, swap_measures: bool = False) -> DataFrame:
    """Compute both peaks and their deviation per time bucket, element and element type.

    Args:
        pairs: Joined facts or a finer-grained rollup, since maxima can be re-aggregated.
        grain: ``hour`` or ``day``.
        swap_measures: Swap the peak columns for comparison with the legacy system's tables.
    """
    rollup_df = highest_peaks(truncate_to_grain(pairs, grain))
    return with_swapped_peaks(rollup_df) if swap_measures else rollup_df


def rollup_hourly(pairs: DataFrame) -> DataFrame:
    """Compute the rollup per clock hour."""
    return rollup(pairs, "hour")


def rollup_daily(pairs: DataFrame) -> DataFrame:
    """Compute the rollup per calendar day."""
    return rollup(pairs, "day")


def rollup_by_port(peaks_df: DataFrame, grain: str) -> DataFrame:
    """Roll up ``join_peak_levels`` output by slot and port so strong links don't mask weak ones."""
    return highest_peaks(
        truncate_to_grain(peaks_df, grain), "slot", "port", n_times="count(*)"
    )


def union_grains(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Union the hourly and daily rollups and add a ``grain`` column."""
    return hourly_df.selectExpr("'hour' AS grain", "*").unionByName(
        daily_df.selectExpr("'day' AS grain", "*")
    )


def compare_rollups(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two ``union_grains`` outputs, labeling each row inserted, deleted, updated or same.

    The measures come from ``after_df``; ``old_rsl_deviation`` comes from ``before_df``.
    """
    join_keys = ["grain", *ROLLUP_KEY]
    key_struct = f"struct({', '.join(join_keys)}) AS key"
    measures_struct = f"struct({', '.join(MEASURE_COLUMNS)})"
    joined_df = before_df.selectExpr(key_struct, f"{measures_struct} AS old").join(
        after_df.selectExpr(key_struct, f"{measures_struct} AS new"), "key", "full"
    )
    return joined_df.selectExpr(
        "key.*",
        *(f"new.{measure}" for measure in MEASURE_COLUMNS),
        """CASE
             WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN old.rf_input_power <=> new.rf_input_power
                  AND old.max_rx_level <=> new.max_rx_level THEN 'same'
             ELSE 'updated'
           END AS change_kind""",
        "old.rsl_deviation AS old_rsl_deviation",
    )
