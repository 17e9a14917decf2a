"""Load, replace and read the two fact tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation

from hopgauge.feeds import FEEDS, Feed, case_by_feed
from hopgauge.functions import count_where, named_columns
from hopgauge.operators import cleaning
from hopgauge.operators.deliveries import DELIVERY_KEY
from hopgauge.operators.readings import EVENT_DATE, union_feeds
from hopgauge.session import run_concurrently
from hopgauge.sources.tables import check_schema, feed_schema
from hopgauge.store import Load, Snapshot, Store, Written
from hopgauge.store.tables import (
    CORE_TABLES,
    FACT_FILES,
    FACTS,
    LEDGER_TABLE,
    QUARANTINED_ROWS,
    RETIRED_FILES,
    SET_ASIDE_FACTS,
    SUPERSEDED_FACTS,
)

# Key in the receipt's notes that holds the earliest date for which facts are retained.
RETENTION_CUTOFF_KEY = "facts_kept_from"

_FILE_LOAD_KEY = ["source_file", "load_no"]


class BadInputError(ValueError):
    """Raised when a strict load encounters input that would otherwise be rejected."""


@dataclass(frozen=True)
class FactChange:
    """Facts added or retired by a load, per feed, and the affected dates."""

    facts: Mapping[Feed, DataFrame]
    dates: set[str]


def load_facts(
    load: Load, raw_dfs: Mapping[Feed, DataFrame], strict: bool = False
) -> FactChange:
    """Clean raw rows from one or both feeds, append valid facts and quarantine bad rows.

    The input is scanned once. Counts of loaded, filtered and quarantined rows are recorded in the
    load's receipt. With ``strict``, a bad row fails the load instead of being quarantined.
    """

    def write_feed(feed: Feed) -> Written:
        count_exprs = {
            f"{feed.name}_rows_{k}": count_where(sql)
            for k, sql in cleaning.OUTCOME_CONDITIONS.items()
        }
        observation = Observation()
        classified_df = cleaning.classify_and_pack_bad_rows(
            check_schema(raw_dfs[feed], feed_schema(feed)), feed
        )
        observed_df = classified_df.observe(observation, *named_columns(**count_exprs))
        write_result = _write_facts(
            load, feed, cleaning.select_facts_and_bad_rows(observed_df, feed, "line_id")
        )
        load.tally(observation.get)
        return write_result

    writes = dict(
        zip(
            raw_dfs,
            run_concurrently(
                load.spark, *(partial(write_feed, feed) for feed in raw_dfs)
            ),
        )
    )
    bad_rows_df = cleaning.select_bad_rows(
        union_feeds({feed: writes[feed].apart for feed in raw_dfs})
    )
    added, quarantined = run_concurrently(
        load.spark,
        partial(_register_facts, load, writes),
        partial(load.append, QUARANTINED_ROWS, QUARANTINED_ROWS.padded(bad_rows_df)),
    )
    if strict and quarantined.n_rows:
        raise BadInputError(f"{quarantined.n_rows} rows cannot be loaded")
    return added


def append_facts(load: Load, facts: Mapping[Feed, DataFrame]) -> FactChange:
    """Append typed facts, routing those before the retention cutoff to ``SET_ASIDE_FACTS``."""
    tasks = (partial(_write_facts, load, feed, df) for feed, df in facts.items())
    return _register_facts(load, dict(zip(facts, run_concurrently(load.spark, *tasks))))


def _write_facts(load: Load, feed: Feed, facts: DataFrame) -> Written:
    tagged_df = facts.selectExpr("*", f"{load.receipt.number} AS load_no")
    return load.append(FACTS[feed], FACTS[feed].padded(tagged_df))


def _register_facts(load: Load, writes: Mapping[Feed, Written]) -> FactChange:
    """Move expired facts to ``SET_ASIDE_FACTS`` and record per-file, per-date stats of the rest."""
    dates = set().union(*(result.dates for result in writes.values()))
    if expired_dates := get_expired_dates(load, dates):
        expired_df = union_feeds(
            {feed: result.read(expired_dates) for feed, result in writes.items()}
        )
        load.append(SET_ASIDE_FACTS, SET_ASIDE_FACTS.padded(expired_df))
        for feed in writes:
            load.clear(FACTS[feed], expired_dates)
    retained_facts = {
        feed: result.read(dates - expired_dates) for feed, result in writes.items()
    }
    level_expr = case_by_feed(lambda feed: feed.level, list(retained_facts))
    load.append(
        FACT_FILES,
        union_feeds(retained_facts)
        .selectExpr(
            "feed", *_FILE_LOAD_KEY, "delivery_id", EVENT_DATE, f"{level_expr} AS level"
        )
        .groupBy("feed", *_FILE_LOAD_KEY, "delivery_id", "event_date")
        .agg(
            *named_columns(
                n_facts="count(*)", n_levels="count(level)", level_sum="sum(level)"
            )
        ),
    )
    return FactChange(retained_facts, dates - expired_dates)


def get_expired_dates(snapshot: Snapshot, dates: Iterable[str]) -> set[str]:
    """Return the ``dates`` that precede the store's retention cutoff, if one is set."""
    return {
        date
        for date in dates
        if date < snapshot.receipt.notes.get(RETENTION_CUTOFF_KEY, "")
    }


def retire_files(load: Load, names: DataFrame, file_dates: set[str]) -> FactChange:
    """Soft-delete all facts previously loaded from files with the given names.

    Fact partitions are not rewritten. The files are added to a small tombstone table that
    ``read_facts`` applies until compaction drops their facts. The columns that rollups need from
    those facts are archived for point-in-time reports.

    Args:
        load: The load that contains the replacement files.
        names: Rows with ``feed`` and ``source_file`` columns.
        file_dates: The dates parsed from those file names.
    """
    if file_dates.isdisjoint(load.before.dates(FACT_FILES)):
        return FactChange({}, set())
    existing_files_df = load.before.read(FACT_FILES, file_dates)
    retired = load.append(
        RETIRED_FILES,
        existing_files_df.join(names, ["feed", "source_file"], "left_semi"),
    )
    if not retired.n_rows:
        return FactChange({}, set())
    active_facts = {
        feed: read_facts(load.before, feed, retired.dates) for feed in FEEDS
    }
    retired_facts = {
        feed: _join_files(active_facts[feed], feed, retired.read(), "left_semi")
        for feed in FEEDS
    }
    superseded_df = keep_superseded(load, retired_facts).read()
    return FactChange(
        {feed: superseded_df.filter(f"feed = '{feed.name}'") for feed in FEEDS},
        retired.dates,
    )


def keep_superseded(load: Load, facts: Mapping[Feed, DataFrame]) -> Written:
    """Archive facts that were superseded by a later delivery."""
    return load.append(SUPERSEDED_FACTS, SUPERSEDED_FACTS.padded(union_feeds(facts)))


def read_facts(
    snapshot: Snapshot,
    feed: Feed,
    dates: Iterable[str] | None = None,
    hours: Collection[int] | None = None,
) -> DataFrame:
    """Read active facts, optionally filtered by dates and hours as in ``Snapshot.read``."""
    dates = snapshot.dates(FACTS[feed]) if dates is None else set(dates)
    return exclude_retired_facts(
        snapshot, feed, snapshot.read(FACTS[feed], dates, hours), dates
    )


def exclude_retired_facts(
    snapshot: Snapshot, feed: Feed, facts: DataFrame, dates: set[str]
) -> DataFrame:
    """Filter out facts from retired files for the given dates."""
    if dates.isdisjoint(snapshot.dates(RETIRED_FILES)):
        return facts
    return _join_files(facts, feed, snapshot.read(RETIRED_FILES, dates), "left_anti")


def _join_files(
    facts: DataFrame, feed: Feed, files_df: DataFrame, how: str
) -> DataFrame:
    feed_files_df = files_df.filter(f"feed = '{feed.name}'")
    return facts.join(feed_files_df, _FILE_LOAD_KEY, how).selectExpr(
        *FACTS[feed].schema
    )


def read_extra_fields(snapshot: Snapshot) -> DataFrame:
    """Return delivered facts with their ``encoding``, exploded by extra ``column_name``.

    Facts without extra columns appear once.
    """
    facts_df = union_feeds({feed: read_facts(snapshot, feed) for feed in FEEDS})
    return facts_df.join(
        snapshot.read(LEDGER_TABLE).select(*DELIVERY_KEY, "encoding"), DELIVERY_KEY
    ).selectExpr(
        "feed",
        "delivery_id",
        "line_no",
        "datetime_key",
        "ne_alias",
        "slot",
        "tid",
        f"{case_by_feed(lambda feed: feed.level)} AS level_dbm",
        "encoding",
        "explode_outer(extras) AS (column_name, column_value)",
    )


def scan_table(
    store: Store, name: str, dates: Iterable[str] | None = None
) -> DataFrame:
    """Read a fact, rollup, ledger, load report or quarantine table by name."""
    if name not in CORE_TABLES:
        raise ValueError(f"unknown table {name!r}; there are {', '.join(CORE_TABLES)}")
    for feed in FEEDS:
        if name == FACTS[feed].name:
            return read_facts(store.snapshot(), feed, dates)
    return store.read(CORE_TABLES[name], dates)
