"""Window calculations that avoid processing a whole group in a single task.

A window partitioned by network element or link endpoint sorts all its rows on one core. Here each
group is split into consecutive *blocks*, such as days. Windows run within each block, and one
summary row per block carries over the aggregates from the rest of the group.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from hopgauge.functions import clock, named_columns
from hopgauge.session import checkpointed


def with_cumulative_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str | None,
    aggregates: Mapping[str, tuple[str, str]],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative aggregates over all preceding rows in the group, excluding the current row.

    Args:
        rows: The input DataFrame.
        keys: The grouping columns; null is treated as a regular value.
        order_by: Non-null columns that define a total order within each group.
        block: A SQL expression that is non-decreasing in that order and has a bounded number of
            rows per value. If ``None``, blocks come from range partitioning, which requires a
            checkpoint; use this when the ordering has no natural bucket.
        aggregates: Maps each new column to a function (``sum``, ``min`` or ``max``) and its input
            SQL expression. The result is null for the first row of a group.
        totals: Maps each new column to one of ``aggregates`` to compute over the whole group.
    """
    totals = totals or {}
    input_exprs = [f"{sql} AS _{name}" for name, (_, sql) in aggregates.items()]
    agg_exprs = {
        name: f"{function}(_{name})" for name, (function, _) in aggregates.items()
    }
    bucketed_df = _assign_range_blocks(rows, keys, order_by, block).selectExpr(
        "*", *input_exprs, "true AS _is_row"
    )

    partition_clause = f"PARTITION BY {', '.join(keys)}"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_summaries = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(*named_columns(**{f"_{name}": sql for name, sql in agg_exprs.items()}))
        .selectExpr(
            *keys,
            "_block",
            *(
                f"{sql} OVER ({partition_clause} ORDER BY _block {preceding_frame}) AS _{name}"
                for name, sql in agg_exprs.items()
            ),
            *(
                f"{agg_exprs[source]} OVER ({partition_clause}) AS _{name}"
                for name, source in totals.items()
            ),
            "false AS _is_row",
        )
    )

    # A summary row has nulls in the ordering columns, so it sorts first in its block.
    block_window = f"OVER ({partition_clause}, _block ORDER BY {', '.join(order_by)} {preceding_frame})"
    return (
        bucketed_df.unionByName(block_summaries, allowMissingColumns=True)
        .selectExpr(
            *rows.columns,
            *(f"{sql} {block_window} AS {name}" for name, sql in agg_exprs.items()),
            *(f"max(_{name}) {block_window} AS {name}" for name in totals),
            "_is_row",
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def _assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: str | None
) -> DataFrame:
    if block is not None:
        return rows.selectExpr("*", f"{block} AS _block")
    # Range boundaries are sampled and vary between evaluations, so checkpoint the assignment.
    partitioned_df = rows.repartitionByRange(*keys, *order_by)
    return checkpointed(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _block")
    )


def with_previous_row(
    series: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add the struct ``previous`` with the preceding row's ``datetime_key`` and ``columns``.

    Timestamps must be unique within a group. The previous row may be any number of days earlier.
    """
    latest_row_agg = ("max", f"struct({', '.join(['datetime_key', *columns])})")
    date_sql = clock.to_date("datetime_key")
    return with_cumulative_aggregates(
        series, keys, ["datetime_key"], date_sql, {"previous": latest_row_agg}
    )


def assign_overlapping_day_blocks(
    series: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows to overlapping daily blocks, for windows that look at most a day back or ahead.

    Each row is assigned to the ``block`` for its date, with ``is_own`` true. Rows near midnight
    are also replicated into the adjacent block whose windows include them. Callers should add
    ``block`` to the window's partition columns and filter on ``is_own`` afterwards.
    """
    if max(look_back, look_ahead) > clock.DAY:
        raise ValueError(
            "a window over overlapping days can reach at most one day either way"
        )
    row_date = clock.to_date("datetime_key")
    block_dates = [row_date] + [
        clock.to_date(clock.add_seconds("datetime_key", offset))
        for offset in (look_back, -look_ahead)
        if offset
    ]
    replicated_df = series.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(block_dates)}))) AS block"
    )
    return replicated_df.selectExpr("*", f"block = {row_date} AS is_own")


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    block: str,
    percents: Mapping[str, int],
    upper_quantiles: Collection[str] = (),
    **extra_aggregates: str,
) -> DataFrame:
    """Compute exact quantiles from a histogram.

    Args:
        histogram: One row per group and value, with the number of observations in ``n``.
        keys: The grouping columns.
        value_column: The column to compute quantiles of.
        block: SQL for a coarse bin of ``value_column``; see ``with_cumulative_aggregates``.
        percents: Maps each output column to a percentile p. Uses the nearest-rank method: the
            1-based rank is p% of the group size, rounded up. 50 gives the lower median, and 0
            the minimum.
        upper_quantiles: Output columns that instead use the first observation after the lowest p%.
        extra_aggregates: Additional aggregates over each group's histogram rows.
    """
    cumulative_counts = with_cumulative_aggregates(
        histogram,
        keys,
        [value_column],
        block,
        {"n_below": ("sum", "n")},
        totals={"n_all": "n_below"},
    )
    quantile_exprs = {
        name: f"""max({value_column}) FILTER (
            WHERE n_below IS NULL OR n_below * 100 < n_all * {percent} + {int(name in upper_quantiles)})"""
        for name, percent in percents.items()
    }
    return cumulative_counts.groupBy(*keys).agg(
        *named_columns(**quantile_exprs, **extra_aggregates)
    )
