"""Join diagnostics: why facts have no match in the other feed, and how many are affected."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, RADIO, RF
from hopgauge.functions import clock, named_columns
from hopgauge.operators.lookups import look_up, never_broadcast
from hopgauge.operators.ordered import assign_overlapping_day_blocks
from hopgauge.operators.pairing import JOIN_KEY, PORT_KEY, filter_joinable_facts
from hopgauge.operators.quarters import QUARTER_BIT, split_datetime_key, unfold
from hopgauge.operators.readings import (
    EVENT_DATE,
    FEED_COUNT_AGGS,
    FIRST_LAST_SEEN_AGGS,
    union_feeds,
)

MAX_SKEW_SECONDS = clock.QUARTER_HOUR // 2

# The 48 quarter hours of half a day fit into a single 64-bit mask.
_HALF_DAY = clock.DAY // 2
_SLOT_TIME_KEYS = JOIN_KEY[:3]

# Bit flags indicating which feeds contain a join key.
_RADIO, _RF, _BOTH = 1, 2, 3
_FEED_BITMASK = f"bit_or(IF(feed = '{RADIO.name}', {_RADIO}, {_RF}))"


def unmatched_facts(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Find unmatched facts, each with the first join key component missing from the other feed."""
    facts = union_feeds({RADIO: radio, RF: rf}).select("feed", "line_id", *JOIN_KEY)
    mask_aggs = {
        f"in_{feed.name}": f"bit_or(IF(feed = '{feed.name}', {QUARTER_BIT}, 0))"
        for feed in FEEDS
    }

    def intersect_feed_masks(*keys: str) -> str:
        window = f"OVER (PARTITION BY start, {', '.join(keys)})"
        return f"(bit_or(in_radio) {window}) & (bit_or(in_rf) {window})"

    port_masks = (
        split_datetime_key(facts.filter("ne_alias IS NOT NULL"), _HALF_DAY)
        .groupBy("start", *PORT_KEY)
        .agg(*named_columns(**mask_aggs))
        .selectExpr("*", f"{intersect_feed_masks('ne_alias')} AS has_element")
        .selectExpr("*", f"{intersect_feed_masks('ne_alias', 'slot')} AS has_slot")
        .filter("in_radio <> in_rf")
    )
    missing_component = """
        CASE
          WHEN bit_get(has_element, quarter) = 0 THEN 'no_element'
          WHEN bit_get(has_slot, quarter) = 0 THEN 'no_slot'
          ELSE 'no_port'
        END AS lack"""
    unmatched_keys = unfold(
        port_masks, "in_radio ^ in_rf", [*PORT_KEY, missing_component], span=_HALF_DAY
    )
    reason = "IF(ne_alias IS NULL OR slot IS NULL OR port IS NULL, 'null_key', lack)"
    joined = facts.join(never_broadcast(unmatched_keys), JOIN_KEY, "left")
    return joined.selectExpr(*facts.columns, f"{reason} AS reason").filter(
        "reason IS NOT NULL"
    )


def compute_daily_coverage(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Count the join keys in one or both feeds, and the resulting pairs, per element and day."""
    matched_count = "count_if(n_radio > 0 AND n_rf > 0)"
    return (
        filter_joinable_facts(union_feeds({RADIO: radio, RF: rf}))
        .groupBy(*JOIN_KEY)
        .agg(*named_columns(**FEED_COUNT_AGGS))
        .selectExpr("*", EVENT_DATE)
        .groupBy("event_date", "ne_alias")
        .agg(
            *named_columns(
                n_both=matched_count,
                n_radio_only="count_if(n_rf = 0)",
                n_rf_only="count_if(n_radio = 0)",
                n_pairs="sum(n_radio * n_rf)",
                match_rate=f"{matched_count} / count(*)",
            )
        )
    )


def find_port_mismatches(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Find slots that both feeds report at the same timestamp but with no port in common."""
    key_presence = (
        filter_joinable_facts(union_feeds({RADIO: radio, RF: rf}))
        .groupBy(*JOIN_KEY)
        .agg(*named_columns(feeds=_FEED_BITMASK))
    )
    radio_only = key_presence.filter(f"feeds = {_RADIO}").withColumnRenamed(
        "port", "radio_port"
    )
    rf_only = key_presence.filter(f"feeds = {_RF}").withColumnRenamed("port", "rf_port")
    matched = key_presence.filter(f"feeds = {_BOTH}")
    return (
        radio_only.join(never_broadcast(matched), _SLOT_TIME_KEYS, "left_anti")
        .join(never_broadcast(rf_only), _SLOT_TIME_KEYS)
        .groupBy("ne_alias", "slot", "radio_port", "rf_port")
        .agg(*named_columns(n_times="count(*)", **FIRST_LAST_SEEN_AGGS))
    )


def match_nearest_time(
    rf: DataFrame, radio: DataFrame, max_skew: int = MAX_SKEW_SECONDS
) -> DataFrame:
    """As-of join each RF fact to its port's nearest radio fact within ``max_skew`` seconds, if any.

    Ties are broken by the earlier time, then the highest ``line_id``. The distinct timestamps of
    both feeds are sorted into one timeline per port and day, which avoids forming candidate pairs.
    """
    rf = filter_joinable_facts(rf)
    latest_radio_fact = (
        "max(struct(line_id, max_rx_level, datetime_key AS time))"
        f" FILTER (WHERE feed = '{RADIO.name}')"
    )
    timeline = (
        union_feeds({RADIO: filter_joinable_facts(radio), RF: rf})
        .groupBy(*JOIN_KEY)
        .agg(*named_columns(fact=latest_radio_fact, has_rf=f"any(feed = '{RF.name}')"))
    )
    window = f"PARTITION BY {', '.join(PORT_KEY)}, block ORDER BY datetime_key"
    seconds_since_previous = clock.seconds_between("earlier.time", "datetime_key")
    seconds_until_next = clock.seconds_between("datetime_key", "later.time")
    nearest = f"""
        CASE
          WHEN {seconds_since_previous} <= least({seconds_until_next}, {max_skew}) THEN earlier
          WHEN {seconds_until_next} <= {max_skew} THEN later
        END"""
    matches = (
        assign_overlapping_day_blocks(timeline, look_back=max_skew, look_ahead=max_skew)
        .selectExpr(
            "*",
            f"last(fact) IGNORE NULLS OVER ({window}) AS earlier",
            f"lead(fact) IGNORE NULLS OVER ({window}) AS later",
        )
        .filter("is_own AND has_rf")
        .selectExpr(*JOIN_KEY, f"{nearest} AS nearest")
    )
    return look_up(rf, never_broadcast(matches), JOIN_KEY).selectExpr(
        "line_id AS rf_line_id",
        *JOIN_KEY,
        "rf_input_power",
        "nearest.line_id AS radio_line_id",
        "nearest.max_rx_level",
        f"{clock.seconds_between('nearest.time', 'datetime_key')} AS skew_seconds",
    )
