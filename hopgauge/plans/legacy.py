"""Migrate the legacy system's hourly summary table.

The legacy table has its two peak columns swapped. Every refresh also re-appended all rows, so
a key has exact duplicates and stale versions, with no column identifying the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.operators.lookups import look_up
from hopgauge.operators.rollups import (
    MEASURE_COLUMNS,
    ROLLUP_KEY,
    check_grain,
    highest_peaks,
    truncate_to_grain,
    with_swapped_peaks,
)
from hopgauge.plans.merging import merge_by_date
from hopgauge.session import checkpointed
from hopgauge.store import Store
from hopgauge.store.tables import ROLLUPS


def repair_hours(legacy: DataFrame) -> DataFrame:
    """Return one corrected row per hour and element, with ``reported_deviation`` and ``n_copies``.

    Peaks never decreased between refreshes, so the maximum is the final value.
    """
    cleaned_df = legacy.selectExpr(
        *ROLLUP_KEY, *(f"nanvl({m}, NULL) AS {m}" for m in MEASURE_COLUMNS)
    )
    return highest_peaks(
        with_swapped_peaks(cleaned_df),
        reported_deviation="max(rsl_deviation)",
        n_copies="count(*)",
    )


def repair_days(legacy: DataFrame) -> DataFrame:
    """Return one corrected row per day and element, with the hourly row count in ``n_hours``."""
    return highest_peaks(
        truncate_to_grain(repair_hours(legacy), "day"), n_hours="count(*)"
    )


def migrate_legacy(store: Store, legacy: DataFrame, grain: str) -> DataFrame:
    """Merge the repaired table into a stored rollup, keeping the higher peak for each key.

    The migration is idempotent. Returns the stored rows for the migrated keys, joined with the
    audit columns from ``repair_hours`` or ``repair_days``.
    """
    repair_fn = repair_hours if check_grain(grain) == "hour" else repair_days
    repaired_df = checkpointed(repair_fn(legacy))
    with store.load() as load:
        updates_df = repaired_df.select(*ROLLUP_KEY, *MEASURE_COLUMNS)
        write_result = merge_by_date(load, ROLLUPS[grain], updates_df, highest_peaks)
    return look_up(write_result.read(), repaired_df.drop(*MEASURE_COLUMNS), ROLLUP_KEY)
