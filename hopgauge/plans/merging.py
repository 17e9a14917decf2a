"""Upserts into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hopgauge.functions import clock, named_columns
from hopgauge.session import cached
from hopgauge.store import Load, Table, Written


def collect_distinct_dates(df: DataFrame, time_expr: str) -> set[str]:
    """Collect the distinct dates of a SQL expression. The result is small: one per partition."""
    dates_df = df.selectExpr(
        f"CAST(collect_set({clock.to_date(time_expr)}) AS ARRAY<STRING>)"
    )
    return set(dates_df.first()[0])


def collect_distinct_hours(df: DataFrame, time_expr: str) -> list[int]:
    """Collect the distinct epoch hours of a SQL expression, at most 24 per date partition."""
    return df.selectExpr(f"collect_set({clock.to_epoch_hours(time_expr)})").first()[0]


def merge_by_date(
    load: Load,
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Written:
    """Merge ``updates_df`` into a table, rewriting only the affected date partitions.

    ``merge_fn`` receives the existing and new rows for those dates and returns one row per key.
    """
    if not load.dates(table):
        return load.append(table, merge_fn(updates_df))
    with cached(updates_df):
        dates = collect_distinct_dates(updates_df, table.dated_by)
        existing_df = load.read(table, dates).select(*updates_df.columns)
        return load.replace(table, merge_fn(existing_df.unionByName(updates_df)), dates)


def upsert(
    load: Load, table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> Written:
    """Upsert ``updates_df`` into an unpartitioned table by ``keys``, rewriting the whole table."""
    row_struct = f"struct({', '.join(table.schema)}) AS row"
    existing_df = load.read(table).selectExpr(*keys, row_struct, "false AS is_new")
    versions_df = existing_df.union(
        updates_df.selectExpr(*keys, row_struct, "true AS is_new")
    )
    latest_df = versions_df.groupBy(*keys).agg(
        *named_columns(row="max_by(row, is_new)")
    )
    return load.replace(table, latest_df.select("row.*"))
