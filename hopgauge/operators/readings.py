"""Convert raw feed rows into time series.

A *series* is one measured address of one network element. In the radio feed, this corresponds
to one end of a link.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, RADIO, RF, Feed
from hopgauge.functions import (
    addresses,
    clock,
    with_pushdown_barrier,
    fields,
    named_columns,
)
from hopgauge.operators.cleaning import feed_filter_sql
from hopgauge.operators.lookups import look_up_salted
from hopgauge.operators.ordered import exact_quantiles

SERIES_KEY = ["ne_alias", "object_address"]
LINK_KEY = ["tid_a", "tid_b"]

# Shared column and aggregate expressions.
EVENT_DATE = f"{clock.to_date('datetime_key')} AS event_date"
ELEMENT_TYPE = f"{fields.empty_to_null('ne_type')} AS ne_type"
FIRST_LAST_SEEN_AGGS = {
    "first_seen": "min(datetime_key)",
    "last_seen": "max(datetime_key)",
}
FEED_COUNT_AGGS = {
    f"n_{feed.name}": f"count_if(feed = '{feed.name}')" for feed in FEEDS
}


def union_feeds(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds by column name and add a ``feed`` column. Missing columns are null."""
    tagged_dfs = (
        df.selectExpr(f"'{feed.name}' AS feed", "*") for feed, df in feed_dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_valid_timestamps(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with a valid timestamp and parse it into ``datetime_key``."""
    valid_df = raw_df.filter(clock.is_valid_time("time_text"))
    return valid_df.selectExpr(
        "*", f"{clock.parse_validated_time('time_text')} AS datetime_key"
    )


def filter_series_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp and a non-empty element alias and address."""
    return filter_valid_timestamps(raw_df.filter(fields.is_non_empty(*SERIES_KEY)))


def extract_measurements(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed filter, drop invalid timestamps and levels, and parse ``level_dbm``."""
    valid_df = filter_valid_timestamps(
        raw_df.filter(
            f"{feed_filter_sql(feed)} AND {fields.is_valid_level(feed.level)}"
        )
    )
    return valid_df.selectExpr(
        "*", f"{fields.parse_validated_level(feed.level)} AS level_dbm"
    )


def extract_receive_levels(radio_df: DataFrame) -> DataFrame:
    """Deduplicate radio readings per series and timestamp, keeping the highest ``level_dbm``."""
    measurements_df = extract_measurements(
        radio_df.filter(fields.is_non_empty(*SERIES_KEY)), RADIO
    )
    return measurements_df.groupBy(*SERIES_KEY, "datetime_key").agg(
        *named_columns(level_dbm="max(level_dbm)")
    )


def extract_input_powers(rf_df: DataFrame) -> DataFrame:
    """Return all valid RF readings, including duplicates, with input power as ``level_dbm``."""
    return extract_measurements(rf_df, RF)


def extract_link_rows(radio_df: DataFrame) -> DataFrame:
    """Keep rows whose radio address contains two distinct terminals.

    Adds the sorted terminal IDs as ``tid_a`` and ``tid_b``, and ``is_end_a``, which is true when
    the near terminal is ``tid_a``.
    """
    terminals_expr = with_pushdown_barrier(
        _near=addresses.extract_near_terminal("object_address"),
        _far=addresses.extract_far_terminal("object_address"),
    )
    terminals_df = radio_df.selectExpr("*", terminals_expr)
    return terminals_df.filter("_near NOT IN ('', _far)").selectExpr(
        *radio_df.columns,
        "least(_near, _far) AS tid_a",
        "greatest(_near, _far) AS tid_b",
        "_near < _far AS is_end_a",
    )


def quantiles_db(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    upper: Sequence[str] = (),
    **percents: int,
) -> DataFrame:
    """Compute exact quantiles of a dB or dBm column and the count ``n_readings`` per group.

    ``exact_quantiles`` runs on a histogram because levels are quantized and have low cardinality.
    """
    histogram_df = rows.groupBy(*keys, value).agg(*named_columns(n="count(*)"))
    block_expr = f"floor({value})"
    return exact_quantiles(
        histogram_df, keys, value, block_expr, percents, upper, n_readings="sum(n)"
    )


def with_fade_depth(levels_df: DataFrame) -> DataFrame:
    """Add the series' lower median as ``normal_level`` and each reading's ``depth`` below it."""
    baseline_df = quantiles_db(
        levels_df, SERIES_KEY, "level_dbm", normal_level=50
    ).drop("n_readings")
    depth_expr = fields.round_float_error("normal_level - level_dbm")
    joined_df = look_up_salted(
        levels_df, baseline_df, SERIES_KEY, spread_by="datetime_key"
    )
    return joined_df.selectExpr("*", f"{depth_expr} AS depth")
