"""Data retention: expire old facts while preserving their rollups."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS
from hopgauge.functions import named_columns
from hopgauge.operators.readings import EVENT_DATE, union_feeds
from hopgauge.operators.rollups import PEAK_COLUMNS
from hopgauge.plans.facts import RETENTION_CUTOFF_KEY, get_expired_dates, read_facts
from hopgauge.store import Snapshot, Store
from hopgauge.store.tables import (
    EXPIRED_COUNTS,
    FACTS,
    RETIRED_FILES,
    ROLLUPS,
    SET_ASIDE_FACTS,
    SUPERSEDED_FACTS,
)

_ELEMENT_DAY_KEY = ["event_date", "ne_alias"]


def expire_facts(store: Store, cutoff: date) -> DataFrame:
    """Delete all facts before ``cutoff`` and return their counts by day and element.

    The cutoff is persisted in the store. Late-arriving facts dated before it are routed to
    ``SET_ASIDE_FACTS``, so the rollups for those days never change again. Calling this with the
    same or an earlier cutoff is a no-op. The folders of expired facts are then listed by
    ``find_unreferenced_folders``.
    """
    if cutoff.isoformat() <= store.last_receipt().notes.get(RETENTION_CUTOFF_KEY, ""):
        return store.read(EXPIRED_COUNTS, ())
    with store.load() as load:
        load.receipt.notes[RETENTION_CUTOFF_KEY] = cutoff.isoformat()
        tables = (*FACTS.values(), RETIRED_FILES, SUPERSEDED_FACTS)
        expired_dates = get_expired_dates(load, set().union(*map(load.dates, tables)))
        facts = union_feeds(
            {feed: read_facts(load, feed, expired_dates) for feed in FEEDS}
        )
        grouped = facts.selectExpr(EVENT_DATE, "ne_alias").groupBy(*_ELEMENT_DAY_KEY)
        counts = load.append(
            EXPIRED_COUNTS, grouped.agg(*named_columns(n_expired="count(*)"))
        )
        for table in tables:
            load.clear(table, expired_dates)
    return counts.read()


def build_retention_report(snapshot: Snapshot) -> DataFrame:
    """Return fact counts by retention status and rollup values per day and element with facts."""
    count_sources = {
        "n_set_aside": snapshot.read(SET_ASIDE_FACTS),
        "n_kept": union_feeds({feed: read_facts(snapshot, feed) for feed in FEEDS}),
        "n_hourly_rows": snapshot.read(ROLLUPS["hour"]),
    }
    dfs = [
        snapshot.read(EXPIRED_COUNTS),
        *(
            df.selectExpr(EVENT_DATE, "ne_alias", f"1 AS {name}")
            for name, df in count_sources.items()
        ),
        snapshot.read(ROLLUPS["day"]).selectExpr(EVENT_DATE, "ne_alias", *PEAK_COLUMNS),
    ]
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in ("n_expired", *count_sources)
    }
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy(*_ELEMENT_DAY_KEY)
        .agg(
            *named_columns(**totals, **{peak: f"max({peak})" for peak in PEAK_COLUMNS})
        )
        .filter("n_expired + n_set_aside + n_kept > 0")
    )
