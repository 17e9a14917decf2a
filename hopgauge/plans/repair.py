"""Reprocess quarantined rows whose timestamp or level uses a known alternative format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.feeds import FEEDS, Feed
from hopgauge.functions import named_columns
from hopgauge.operators.cleaning import OUTCOME_CONDITIONS, LOADED, classify_rows
from hopgauge.operators.lookups import prefilter_by_keys
from hopgauge.operators.pairing import JOIN_KEY, filter_joinable_facts
from hopgauge.operators.readings import union_feeds
from hopgauge.plans.facts import FactChange, load_facts, read_facts
from hopgauge.plans.refresh import refresh_rollups
from hopgauge.session import materialized
from hopgauge.store import Snapshot, Store
from hopgauge.store.tables import FACTS, QUARANTINED_ROWS

# Regex patterns and replacements for alternative formats that are unambiguous.
_TIME_REPLACEMENTS = {
    r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)\z": "$1 $2",
    r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z": "$3-$2-$1 $4:00",
}
_LEVEL_REPLACEMENTS = {"\\A\N{MINUS SIGN}": "-", r" dBm\z": ""}


def normalize_formats(raw: DataFrame, feed: Feed) -> DataFrame:
    """Convert known alternative timestamp and level formats to the canonical format."""
    for column, replacements in (
        ("time_text", _TIME_REPLACEMENTS),
        (feed.level, _LEVEL_REPLACEMENTS),
    ):
        for pattern, replacement in replacements.items():
            raw = raw.withColumn(column, F.regexp_replace(column, pattern, replacement))
    return raw


def replay_quarantine(store: Store) -> DataFrame:
    """Move quarantined rows fixed by ``normalize_formats`` to the facts and refresh the rollups.

    Other rows are left unchanged, so the replay is idempotent. Returns one row per previously
    quarantined row, with its ``outcome`` (``loaded`` or its first remaining validation error) and,
    if loaded, its timestamp, level, and the number of facts and matched pairs it contributes.
    """
    quarantine = store.read(QUARANTINED_ROWS).selectExpr("*", "struct(*) AS original")
    by_feed = {
        feed: quarantine.filter(f"feed = '{feed.name}'").drop("feed") for feed in FEEDS
    }
    retried = materialized(
        union_feeds(
            {
                feed: classify_rows(normalize_formats(by_feed[feed], feed), feed)
                for feed in FEEDS
            }
        )
    )
    repaired = retried.filter(OUTCOME_CONDITIONS[LOADED])
    added = FactChange({feed: store.read(FACTS[feed], ()) for feed in FEEDS}, set())
    if not repaired.isEmpty():
        raw = {feed: repaired.filter(f"feed = '{feed.name}'") for feed in FEEDS}
        with store.load() as load:
            added = load_facts(load, raw)
            load.replace(
                QUARANTINED_ROWS,
                retried.filter(OUTCOME_CONDITIONS["quarantined"]).select("original.*"),
            )
            refresh_rollups(load, added)
    summary = union_feeds(
        {
            feed: _summarize_replayed_rows(store.snapshot(), added, feed)
            for feed in FEEDS
        }
    )
    outcomes = retried.select("feed", "line_id", "outcome")
    return outcomes.join(summary, ["feed", "line_id"], "left").fillna(
        0, ["n_facts", "n_pairs"]
    )


def _summarize_replayed_rows(
    snapshot: Snapshot, added: FactChange, feed: Feed
) -> DataFrame:
    """Count facts and matched pairs per new line, aggregating the other feed before the join."""
    (other_feed,) = set(FEEDS) - {feed}
    new_facts = added.facts[feed]
    candidates = prefilter_by_keys(
        read_facts(snapshot, other_feed, added.dates),
        new_facts,
        new_facts.count(),
        JOIN_KEY,
    )
    match_counts = (
        filter_joinable_facts(candidates)
        .groupBy(*JOIN_KEY)
        .agg(*named_columns(n_partners="count(*)"))
    )
    return (
        new_facts.join(match_counts, JOIN_KEY, "left")
        .groupBy("line_id", "datetime_key", *named_columns(level_dbm=feed.level))
        .agg(*named_columns(n_facts="count(*)", n_pairs="sum(n_partners)"))
    )
