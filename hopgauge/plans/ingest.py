"""Ingest delivered files into the ledger, quarantine, staged CSV, fact tables and rollups."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import FEEDS, Feed
from hopgauge.functions import named_columns
from hopgauge.operators.cleaning import OUTCOME_CONDITIONS, select_loaded_facts
from hopgauge.operators.deliveries import (
    DELIVERY_KEY,
    KNOWN_COLUMNS,
    select_bad_lines,
    check_headers,
    classify_lines,
    build_ledger_entries,
    get_active_deliveries,
    load_report,
    route_feed,
    scan_feed,
    with_extras,
    with_layout,
)
from hopgauge.operators.lookups import broadcast_if_small
from hopgauge.plans.facts import (
    BadInputError,
    append_facts,
    keep_superseded,
    retire_files,
)
from hopgauge.plans.merging import collect_distinct_dates
from hopgauge.plans.refresh import refresh_rollups
from hopgauge.session import cached, materialized, run_concurrently
from hopgauge.sinks.staged_csv import build_staged_lines, write_staged_csv
from hopgauge.sinks.text_files import publish_drafts
from hopgauge.sources.landing import list_deliveries, read_landing
from hopgauge.sources.text_files import CHUNK_BYTES, read_pieces
from hopgauge.store import Load, Snapshot, Store, Written
from hopgauge.store.scratch import ScratchFolder, temporary_tables
from hopgauge.store.tables import (
    FILE_DATE,
    LEDGER_TABLE,
    LOAD_REPORT_TABLE,
    QUARANTINED_LINES_TABLE,
)

DEFAULT_BATCH_FILES = 100_000

_CSV_TEMP_FOLDER = "csv_drafts"

# Per-line columns required by the downstream steps of a load.
_LINE_COLUMNS = (
    *DELIVERY_KEY,
    "feed",
    "took_over",
    "line_no",
    "is_aligned",
    "outcome",
    "extras",
    *(
        name
        for name in KNOWN_COLUMNS
        if any(name in feed.fact_columns for feed in FEEDS)
    ),
)
# Staged CSV output needs the raw text of every line. Otherwise only quarantined lines need it.
_FULL_TEXT_COLUMNS = ("line_text", "is_kept")
_QUARANTINED_TEXT_COLUMNS = (
    f"IF({OUTCOME_CONDITIONS['quarantined']}, line_text, NULL) AS line_text",
)


@dataclass(frozen=True)
class IngestOptions:
    """Options for file ingestion.

    Attributes:
        staged_folder: Output folder for cleaned CSV files. If unset, none are written.
        feeds: Feeds to load. Files from other feeds are left for a later run.
        strict: Fail the load on a rejected file or bad line instead of quarantining it.
        batch_files: Approximate number of files per load.
        piece_bytes: Approximate chunk size for reading files, in bytes.
    """

    staged_folder: str | None = None
    feeds: Sequence[Feed] = FEEDS
    strict: bool = False
    batch_files: int = DEFAULT_BATCH_FILES
    piece_bytes: int = CHUNK_BYTES


def backfill(
    store: Store, landing: str, options: IngestOptions = IngestOptions()
) -> dict[str, int]:
    """Ingest all unprocessed files from a landing folder and return row counts.

    The folder listing is compared with the ledger, and only new feed files are opened. Each batch
    commits as a separate load, so an interrupted run resumes after the last committed batch.
    """
    _publish_pending_csv(store.snapshot())
    counts = Counter({LEDGER_TABLE.name: 0})
    with temporary_tables(store.spark) as save_listing:
        for batch_df in _batch_new_files(store, landing, options, save_listing):
            with temporary_tables(store.spark) as save_temp, store.load() as load:
                ingest(
                    load,
                    read_pieces(batch_df, landing, save_temp, options.piece_bytes),
                    options,
                )
            counts.update(load.receipt.counts)
    return dict(counts)


def _batch_new_files(
    store: Store,
    landing: str,
    options: IngestOptions,
    save_temp: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Range-partition new files by file name date so that each batch refreshes few dates."""
    new_files_df = save_temp(list_deliveries(store.spark, landing, options.feeds))
    if store.snapshot().dates(LEDGER_TABLE):
        ledger_df = store.read(
            LEDGER_TABLE, collect_distinct_dates(new_files_df, FILE_DATE)
        )
        new_files_df = save_temp(
            new_files_df.join(ledger_df, DELIVERY_KEY, "left_anti")
        )
    n_batches = math.ceil(new_files_df.count() / options.batch_files)
    if n_batches <= 1:
        return [new_files_df] * n_batches
    partitioned_df = new_files_df.repartitionByRange(
        n_batches, *named_columns(date=FILE_DATE), "source_file"
    )
    batched_df = save_temp(
        partitioned_df.selectExpr("*", "spark_partition_id() AS batch_no")
    )
    return [
        batched_df.filter(f"batch_no = {batch_no}") for batch_no in range(n_batches)
    ]


def ingest(
    load: Load, deliveries_df: DataFrame, options: IngestOptions = IngestOptions()
) -> None:
    """Ingest a batch of deliveries, as whole files or chunks, and refresh the rollups.

    The result depends only on the set of ingested deliveries, not on their order or batching.
    Previously ingested deliveries are skipped.
    """
    checked_df = check_headers(route_feed(deliveries_df, *options.feeds))
    recorded = record_deliveries(load, checked_df)
    if not recorded.n_rows:
        return
    entries = recorded.read()
    status_df = broadcast_if_small(
        entries.select(*DELIVERY_KEY, "took_over"), recorded.n_rows
    )
    lines_df = with_extras(
        scan_feed(with_layout(checked_df).join(status_df, DELIVERY_KEY))
    )
    text_columns = (
        _FULL_TEXT_COLUMNS if options.staged_folder else _QUARANTINED_TEXT_COLUMNS
    )
    with cached(
        classify_lines(lines_df, options.feeds).selectExpr(
            *_LINE_COLUMNS, *text_columns
        )
    ) as classified:
        # Run this write first to populate the cache for the concurrent writes below.
        write_quarantine(load, classified)
        if options.strict:
            _raise_on_bad_input(entries, classified)
        active_lines_df = classified.filter("took_over")
        tasks = [
            partial(
                _replace_facts, load, recorded, _facts(active_lines_df, options.feeds)
            ),
            partial(write_load_report, load, entries, classified),
        ]
        if options.staged_folder:
            tasks.append(
                partial(
                    _stage_csv_files,
                    load,
                    entries.filter("took_over"),
                    active_lines_df,
                    options,
                )
            )
        if not entries.filter("accepted AND NOT took_over").isEmpty():
            superseded_facts = _facts(classified.filter("NOT took_over"), options.feeds)
            tasks.append(partial(keep_superseded, load, superseded_facts))
        run_concurrently(load.spark, *tasks)


def record_deliveries(load: Load, checked_df: DataFrame) -> Written:
    """Append new deliveries to the ledger, setting ``took_over`` on those that become active."""
    dates = (
        collect_distinct_dates(checked_df, FILE_DATE)
        if load.dates(LEDGER_TABLE)
        else ()
    )
    ledger_df = load.read(LEDGER_TABLE, dates).drop("took_over")
    with cached(
        build_ledger_entries(checked_df).join(ledger_df, DELIVERY_KEY, "left_anti")
    ) as new_entries_df:
        active_df = get_active_deliveries(
            ledger_df.unionByName(new_entries_df)
        ).selectExpr("*", "true AS took_over")
        return load.append(
            LEDGER_TABLE,
            new_entries_df.join(active_df, DELIVERY_KEY, "left").fillna(
                {"took_over": False}
            ),
        )


def write_quarantine(load: Load, classified: DataFrame) -> Written:
    """Append lines that cannot be loaded to the quarantine table."""
    return load.append(QUARANTINED_LINES_TABLE, select_bad_lines(classified))


def write_load_report(load: Load, entries: DataFrame, classified: DataFrame) -> Written:
    """Append a load report that accounts for every line of the deliveries in ``entries``."""
    return load.append(LOAD_REPORT_TABLE, load_report(entries, classified))


def _facts(lines: DataFrame, feeds: Sequence[Feed]) -> dict[Feed, DataFrame]:
    passthrough_columns = ("delivery_id", "line_no", "extras")
    return {
        feed: select_loaded_facts(
            lines.filter(f"feed = '{feed.name}'"), feed, *passthrough_columns
        )
        for feed in feeds
    }


def _replace_facts(load: Load, recorded: Written, facts: dict[Feed, DataFrame]) -> None:
    """Replace each file's facts with those of its newly active delivery and refresh the rollups."""
    added, retired = run_concurrently(
        load.spark,
        partial(append_facts, load, facts),
        partial(
            retire_files, load, recorded.read().filter("took_over"), recorded.dates
        ),
    )
    refresh_rollups(load, added, retired)


def _stage_csv_files(
    load: Load, live: DataFrame, lines: DataFrame, options: IngestOptions
) -> None:
    """Write CSV files to a hidden temporary folder and publish them after the load commits."""
    _publish_pending_csv(load.before)
    temp_folder = ScratchFolder(load.spark, options.staged_folder, ".drafts")
    n_files = write_staged_csv(
        build_staged_lines(with_layout(live), lines, options.feeds), temp_folder.url
    )
    load.tally({"staged_files": n_files})
    load.receipt.notes[_CSV_TEMP_FOLDER] = temp_folder.url
    load.afterwards += [
        partial(publish_drafts, load.spark, temp_folder.url),
        temp_folder.remove,
    ]


def _publish_pending_csv(snapshot: Snapshot) -> None:
    """Publish CSV files left by a run that committed but stopped before publishing them all."""
    if temp_url := snapshot.receipt.notes.get(_CSV_TEMP_FOLDER):
        publish_drafts(snapshot.spark, temp_url)


def _raise_on_bad_input(entries: DataFrame, classified: DataFrame) -> None:
    if rejected_file := entries.filter("NOT accepted").first():
        raise BadInputError(
            f"{rejected_file.source_file} lacks the columns {rejected_file.missing_columns}"
        )
    if bad_line := select_bad_lines(classified).first():
        raise BadInputError(
            f"{bad_line.source_file} has a bad {bad_line.reason} in line {bad_line.line_no}"
        )


def convert_files(
    spark: SparkSession, landing: str, staged_folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Write staged CSV for each file's active delivery without a store, and return the lines."""
    checked_df = check_headers(route_feed(read_landing(spark, landing, feeds), *feeds))
    active_df = with_layout(checked_df).join(
        materialized(get_active_deliveries(checked_df)), DELIVERY_KEY
    )
    lines_df = materialized(
        build_staged_lines(
            active_df.filter("piece_no = 0"), scan_feed(active_df), feeds
        )
    )
    write_staged_csv(lines_df, staged_folder)
    return lines_df
