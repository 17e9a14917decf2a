"""Audits of the raw rows. ``rows`` holds both feeds, as returned by ``union_feeds``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.feeds import RADIO, RF, Feed, case_by_feed
from hopgauge.functions import clock, fields, format_sql_literals, named_columns
from hopgauge.operators.ordered import exact_quantiles
from hopgauge.operators.readings import (
    ELEMENT_TYPE,
    EVENT_DATE,
    SERIES_KEY,
    filter_series_rows,
    filter_valid_timestamps,
)

LATE_AFTER_SECONDS = 2 * clock.HOUR

_QUARTER_HOURS_PER_MASK = 48
_LEVEL_COLUMNS = ("max_rx_level", "rf_input_power", "mean_rx_level_1m")

_FILTER_OUTCOMES = {
    RADIO: f"""
        CASE
          WHEN failure_description = '-' THEN 'kept'
          WHEN {fields.is_in_service("failure_description")} THEN 'kept_with_text'
          WHEN {fields.is_fault("failure_description")} THEN 'dropped'
          ELSE 'dropped_missing'
        END""",
    RF: f"""
        CASE
          WHEN {fields.is_unused_port("far_end_tid")} THEN 'dropped'
          WHEN {fields.is_non_empty("far_end_tid")} THEN 'kept'
          ELSE 'kept_missing'
        END""",
}


def audit_feed_filters(rows: DataFrame) -> DataFrame:
    """Count the rows that each feed's filter keeps and drops, by element type and reason."""
    return (
        rows.selectExpr(
            "feed",
            ELEMENT_TYPE,
            f"{case_by_feed(_FILTER_OUTCOMES.get)} AS outcome",
            "ne_alias",
        )
        .groupBy("feed", "ne_type", "outcome")
        .agg(
            *named_columns(
                n_rows="count(*)", n_elements="count(DISTINCT nullif(ne_alias, ''))"
            )
        )
        .selectExpr(
            "*", "n_rows / sum(n_rows) OVER (PARTITION BY feed, ne_type) AS row_share"
        )
    )


def profile_columns(raw: DataFrame, feed: Feed) -> DataFrame:
    """Count missing, padded, malformed and distinct values per column, checking each value once."""
    unpivoted = raw.unpivot([], list(feed.columns), "column_name", "value")
    is_well_formed = f"""
        CASE
          WHEN column_name = 'time_text' THEN {clock.is_valid_time("value")}
          WHEN column_name IN ({format_sql_literals(_LEVEL_COLUMNS)}) THEN {fields.is_valid_level("value")}
        END"""
    has_format = (
        f"column_name IN ({format_sql_literals(['time_text', *_LEVEL_COLUMNS])})"
    )

    def count_rows_where(condition: str) -> str:
        return f"sum(IF({condition}, n, 0))"

    n_malformed = count_rows_where(f"value <> '' AND NOT {is_well_formed}")
    return (
        unpivoted.groupBy("column_name", "value")
        .agg(*named_columns(n="count(*)"))
        .groupBy("column_name")
        .agg(
            *named_columns(
                n_rows="sum(n)",
                n_null=count_rows_where("value IS NULL"),
                n_empty=count_rows_where("value = ''"),
                n_padded=count_rows_where(
                    f"value <> {fields.trim_whitespace('value')}"
                ),
                n_distinct="count(value)",
                max_length="max(length(value))",
                n_malformed=f"IF({has_format}, {n_malformed}, NULL)",
            )
        )
    )


def arrival_lateness(
    rows: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute exact percentiles of event-to-arrival latency in seconds, per collector and day."""
    keys = ["feed", "node_name", "event_date"]
    delays = filter_valid_timestamps(rows).selectExpr(
        "feed",
        f"{fields.empty_to_null('node_name')} AS node_name",
        EVENT_DATE,
        "bigint(floor(CAST(arrived_at - datetime_key AS DECIMAL(18, 6)))) AS delay",
    )
    return exact_quantiles(
        delays.groupBy(*keys, "delay").agg(*named_columns(n="count(*)")),
        keys,
        "delay",
        block=f"delay DIV {clock.DAY}",
        percents={"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100},
        n_rows="sum(n)",
        n_late=f"sum(IF(delay > {late_after}, n, 0))",
    ).select(*keys, "n_rows", "n_late", "p50_seconds", "p95_seconds", "max_seconds")


def reporting_gaps(rows: DataFrame) -> DataFrame:
    """Find runs of missing quarter hours between consecutive rows of a series.

    Before the shuffle, each half day of a series is aggregated into a bitmask with one bit per
    quarter hour. A window partition therefore holds at most two rows per day at any sampling rate.
    """
    keys = ["feed", *SERIES_KEY]
    step = clock.QUARTER_HOUR
    mask_width = _QUARTER_HOURS_PER_MASK
    quarter_index = f"floor({clock.to_epoch_seconds('datetime_key')} / {step})"
    masks = (
        filter_series_rows(rows)
        .selectExpr(*keys, f"{quarter_index} AS quarter")
        .groupBy(*keys, *named_columns(base=f"quarter - pmod(quarter, {mask_width})"))
        .agg(
            *named_columns(
                mask=f"bit_or(shiftleft(1L, int(pmod(quarter, {mask_width}))))"
            )
        )
    )
    reported_quarters = f"filter(sequence(base, base + {mask_width - 1}), (q, i) -> bit_get(mask, i) = 1)"
    previous_reported = (
        f"lag(array_max(reported)) OVER (PARTITION BY {', '.join(keys)} ORDER BY base)"
    )
    candidate_gaps = """transform(reported,
        (q, i) -> struct(coalesce(get(reported, i - 1), last_before) + 1 AS start, q AS stop))"""
    return (
        masks.selectExpr("*", f"{reported_quarters} AS reported")
        .selectExpr("*", f"{previous_reported} AS last_before")
        .selectExpr(
            *keys, f"inline(filter({candidate_gaps}, gap -> gap.start < gap.stop))"
        )
        .selectExpr(
            *keys,
            f"{clock.from_epoch_seconds(f'start * {step}')} AS gap_start",
            f"{clock.from_epoch_seconds(f'stop * {step}')} AS gap_end",
            "stop - start AS n_missing",
        )
    )
