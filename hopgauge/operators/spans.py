"""Sessionize timestamps or time spans into episodes (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hopgauge.functions import clock, named_columns


def to_spans(events_df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Convert each ``datetime_key`` to a zero-length span from ``started_at`` to ``ended_at``."""
    return events_df.selectExpr(
        *keys, "datetime_key AS started_at", "datetime_key AS ended_at", *columns
    )


def split_at_midnight(
    spans_df: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Split spans into one row per date, assigning ``sum`` measures to the first row only."""
    start_date = clock.to_date("started_at")
    end_date = clock.to_date("ended_at")
    exploded_df = spans_df.selectExpr(
        "*", f"explode(sequence(0, datediff({end_date}, {start_date}))) AS _day"
    )
    midnight = f"CAST(date_add({start_date}, _day) AS TIMESTAMP_NTZ)"
    return exploded_df.selectExpr(
        *keys,
        f"greatest(started_at, {midnight}) AS started_at",
        f"least(ended_at, {clock.add_seconds(midnight, clock.DAY - 1)}) AS ended_at",
        *(
            f"IF(_day = 0, {name}, 0) AS {name}" if agg_func == "sum" else name
            for name, agg_func in measures.items()
        ),
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: int, **measures: str
) -> DataFrame:
    """Merge spans within each group that are at most ``max_gap`` seconds apart.

    The first pass merges spans per group and day. Only episodes near midnight, at most two per
    day, are then shuffled to a single task per group to be merged across days.

    Args:
        spans_df: Rows with ``started_at`` and ``ended_at`` on the same date.
        keys: Grouping columns; null is treated as a regular key value.
        max_gap: Maximum gap within an episode, in seconds.
        measures: Aggregate function for each column: ``sum``, ``min`` or ``max``.
    """
    start_date = clock.to_date("started_at")
    daily_df = _merge_spans_in_partition(
        spans_df.selectExpr("*", f"{start_date} AS _part"), keys, max_gap, measures
    )
    is_complete = (
        f"{clock.to_date(clock.add_seconds('started_at', -max_gap))}"
        f" = {clock.to_date(clock.add_seconds('ended_at', max_gap))}"
    )
    regrouped_df = daily_df.selectExpr(
        "*", f"IF({is_complete}, {start_date}, NULL) AS _part"
    )
    return _merge_spans_in_partition(regrouped_df, keys, max_gap, measures)


def _merge_spans_in_partition(
    spans_df: DataFrame, keys: Sequence[str], max_gap: int, measures: dict[str, str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)}, _part ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.selectExpr(
            "*",
            f"started_at > {clock.add_seconds(prev_max_end, max_gap)} AS _after_pause",
        )
        .selectExpr("*", f"count_if(_after_pause) OVER ({window}) AS _episode")
        .groupBy(*keys, "_part", "_episode")
        .agg(
            *named_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                **{name: f"{agg_func}({name})" for name, agg_func in measures.items()},
            )
        )
        .drop("_part", "_episode")
    )
