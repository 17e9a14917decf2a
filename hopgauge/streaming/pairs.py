"""Streaming joins of the two feeds. Fact tables buffer unmatched facts until a match arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, RADIO, RF, Feed
from hopgauge.operators.pairing import join_feeds
from hopgauge.plans.facts import FactChange, load_facts, read_facts
from hopgauge.plans.refresh import AffectedKeys, filter_by_dates, refresh_rollups
from hopgauge.session import run_concurrently
from hopgauge.store import Load, Table
from hopgauge.store.tables import FACTS, ROLLUPS
from hopgauge.streaming.row_jobs import StreamingJob

PAIRS_TABLE = Table(
    "pairs",
    {
        "datetime_key": "timestamp_ntz",
        "ne_alias": "string",
        "slot": "string",
        "port": "string",
        "ne_type": "string",
        "radio_line_id": "bigint",
        "rf_line_id": "bigint",
        "max_rx_level": "double",
        "rf_input_power": "double",
    },
    "datetime_key",
)


def _load_batch(load: Load, batch: DataFrame) -> FactChange:
    return load_facts(
        load, {feed: batch.filter(f"feed = '{feed.name}'") for feed in FEEDS}
    )


def append_new_pairs(load: Load, batch: DataFrame) -> None:
    """Load a batch's facts and append the newly matched pairs.

    Each new fact is shuffled once. Existing facts are included in the join only if the other feed
    has new facts for the same hour and element.
    """
    change = _load_batch(load, batch)

    def get_join_candidates(feed: Feed, other_feed: Feed) -> DataFrame:
        new_df = change.facts[feed].selectExpr("*", "true AS is_new")
        dates = change.dates & load.before.dates(FACTS[feed])
        if not dates:
            return new_df
        affected_keys = AffectedKeys.by(
            [filter_by_dates(change.facts[other_feed], dates)]
        )
        existing_df = affected_keys.near(
            read_facts(load.before, feed, dates, affected_keys.hours)
        )
        return new_df.unionByName(existing_df.selectExpr("*", "false AS is_new"))

    rf_df, radio_df = run_concurrently(
        load.spark,
        partial(get_join_candidates, RF, RADIO),
        partial(get_join_candidates, RADIO, RF),
    )
    load.append(PAIRS_TABLE, join_feeds(rf_df, radio_df, either="is_new"))


def revise_rollups(load: Load, batch: DataFrame) -> None:
    """Load a batch's facts and refresh the affected hourly and daily rollups."""
    refresh_rollups(load, _load_batch(load, batch))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


PAIRING_JOB = StreamingJob(PAIRS_TABLE, FEEDS, _identity, append_new_pairs)
HOURLY_ROLLUP_JOB = StreamingJob(ROLLUPS["hour"], FEEDS, _identity, revise_rollups)
