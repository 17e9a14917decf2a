"""Small-file compaction: merge the folders that successive loads add to each date partition."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, Feed
from hopgauge.functions import clock, named_columns
from hopgauge.operators.readings import EVENT_DATE
from hopgauge.plans.facts import exclude_retired_facts
from hopgauge.session import run_concurrently
from hopgauge.store import Load, Snapshot, Store, Table
from hopgauge.store.tables import CORE_TABLES, FACT_FILES, FACTS, RETIRED_FILES

FACTS_PER_FILE = 10_000_000
# Folders with at least this average file size are not worth rewriting.
LARGE_FILE_BYTES = 32 << 20

_FEED_OF_TABLE = {FACTS[feed].name: feed for feed in FEEDS}


class CompactionError(RuntimeError):
    """Raised when row counts differ after compaction. The store is left unchanged."""


def compact_store(store: Store, facts_per_file: int = FACTS_PER_FILE) -> dict[str, int]:
    """Compact the core tables' small files and drop retired facts; return written row counts."""
    with store.load() as load:
        tasks = []
        for table in (*CORE_TABLES.values(), FACT_FILES):
            folders = _find_small_file_folders(load, table, load.dates(table))
            if table.name in _FEED_OF_TABLE:
                folders |= {
                    date: load.folders(table, [date])
                    for date in load.dates(RETIRED_FILES)
                }
            tasks.append(partial(compact, load, table, folders, facts_per_file))
        run_concurrently(store.spark, *tasks)
        load.clear(RETIRED_FILES)
    return load.receipt.counts


def compact_crowded_dates(load: Load, tables: Iterable[Table], max_loads: int) -> None:
    """Compact partitions whose folder count passed a multiple of ``max_loads`` in this load."""

    def count_thresholds_exceeded(snapshot: Snapshot, table: Table, date: str) -> int:
        return max(len(snapshot.folders(table, [date])) - 1, 0) // max_loads

    for table in (table for table in tables if table.dated_by):
        dates = load.dates(table)
        dates_to_compact = {
            d
            for d in dates
            if count_thresholds_exceeded(load, table, d)
            > count_thresholds_exceeded(load.before, table, d)
        }
        compact(load, table, _find_small_file_folders(load, table, dates_to_compact))


def compact(
    load: Load,
    table: Table,
    folders: dict[str, list[str]],
    facts_per_file: int = FACTS_PER_FILE,
) -> None:
    """Rewrite the given folders of each date into a few files, never increasing the file count.

    Row counts are reconciled per date before the load can commit.
    """
    old_folders = [
        folder for date_folders in folders.values() for folder in date_folders
    ]
    if not old_folders:
        return
    feed = _FEED_OF_TABLE.get(table.name)

    def read_active_rows(source_folders: list[str], dates: set[str]) -> DataFrame:
        df = load.read_folders(table, source_folders)
        return exclude_retired_facts(load, feed, df, dates) if feed else df

    def rewrite_facts(date: str, n_facts: int) -> None:
        date_folders = folders[date]
        n_files = max(math.ceil(n_facts / facts_per_file), 1)
        if n_files > 1:
            n_files = min(
                n_files, len(load.read_folders(table, date_folders).inputFiles())
            )
        load.supersede(
            table,
            _in_few_files(read_active_rows(date_folders, {date}), n_files),
            date_folders,
        )

    existing_folders = set(load.folders(table, folders))
    active_df = read_active_rows(old_folders, set(folders))
    expected_counts = _count_rows_by_date(active_df, table)
    if feed:
        dates = (date for date, date_folders in folders.items() if date_folders)
        run_concurrently(
            load.spark,
            *(partial(rewrite_facts, d, expected_counts.get(d, 0)) for d in dates),
        )
    else:
        load.supersede(table, active_df, old_folders)
    new_folders = set(load.folders(table, folders)) - existing_folders
    if (
        _count_rows_by_date(load.read_folders(table, new_folders), table)
        != expected_counts
    ):
        raise CompactionError(f"compacting {table.name} changed its row counts")


def _find_small_file_folders(
    load: Load, table: Table, dates: set[str]
) -> dict[str, list[str]]:
    """Return small-file folders by date, for dates that have more than one."""
    folders_by_date = {date: load.folders(table, [date]) for date in dates}
    small_file_folders = {
        date: [
            folder
            for folder in folders
            if load.root.mean_file_bytes(folder) < LARGE_FILE_BYTES
        ]
        for date, folders in folders_by_date.items()
        if len(folders) > 1
    }
    return {
        date: folders
        for date, folders in small_file_folders.items()
        if len(folders) > 1
    }


def _count_rows_by_date(rows: DataFrame, table: Table) -> dict[str, int]:
    counts_df = rows.groupBy(*named_columns(date=clock.to_date(table.dated_by))).count()
    return dict(counts_df.selectExpr("string(date)", "count").collect())


def _in_few_files(facts_df: DataFrame, n_files: int) -> DataFrame:
    """Coalesce one date's facts into at most ``n_files`` files without a shuffle.

    Each input partition is sorted by time to enable data skipping when reading a few hours.
    """
    return facts_df.sortWithinPartitions("datetime_key", "ne_alias").coalesce(n_files)


def summarize_fact_layout(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Count the loads and files that hold a feed's facts, per ``event_date``."""
    file_path_expr = "_metadata.file_path" if snapshot.dates(FACTS[feed]) else "''"
    load_folder_expr = "split_part(file, '/', -3)"
    return (
        snapshot.read(FACTS[feed])
        .selectExpr(EVENT_DATE, f"{file_path_expr} AS file")
        .distinct()
        .groupBy("event_date")
        .agg(
            *named_columns(
                n_loads=f"count(DISTINCT {load_folder_expr})", n_files="count(*)"
            )
        )
    )


def find_unreferenced_folders(snapshot: Snapshot) -> Iterator[str]:
    """Yield data folders that no table references, for cleanup by a retention policy.

    Folders of loads that may still be running are excluded. Readers that started before this
    snapshot may need the yielded folders until they finish.
    """
    root = snapshot.root
    for table, folders_by_date in snapshot.receipt.folders.items():
        referenced = {
            folder for folders in folders_by_date.values() for folder in folders
        }
        for name in root.names_in(table):
            load_match = re.fullmatch(r"load-(\d+)-\w+", name)
            if not load_match or int(load_match[1]) > snapshot.receipt.number:
                continue
            load_folder = f"{table}/{name}"
            date_folders = [
                f"{load_folder}/{date}"
                for date in root.names_in(load_folder)
                if date.startswith("date=")
            ]
            candidates = (
                date_folders if referenced.intersection(date_folders) else [load_folder]
            )
            yield from (
                f"{root.url}/{folder}"
                for folder in candidates
                if folder not in referenced
            )
