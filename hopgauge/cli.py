"""Command-line interface. Each command is a function whose docstring is its help text."""

from __future__ import annotations

import dataclasses
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.feeds import FEEDS, Feed
from hopgauge.functions.clock import TIME_FORMAT
from hopgauge.operators.reports import DIMENSIONS
from hopgauge.operators.rollups import GRAIN_SECONDS
from hopgauge.plans import (
    compaction,
    facts,
    history,
    ingest,
    legacy,
    refresh,
    repair,
    reporting,
    retention,
)
from hopgauge.queries.catalog import QUERIES
from hopgauge.queries.inputs import read_raw_feeds
from hopgauge.session import build_session
from hopgauge.sinks.json_reports import JSON_OPTIONS, with_json_keys
from hopgauge.sources.tables import read_legacy_hourly
from hopgauge.store import Store
from hopgauge.store.tables import CORE_TABLES
from hopgauge.streaming import alarms, pairs, ports
from hopgauge.streaming.landing import watch_landing

ROW_JOBS = {
    job.table.name: job
    for job in (
        pairs.PAIRING_JOB,
        pairs.HOURLY_ROLLUP_JOB,
        ports.DEDUPLICATION_JOB,
        ports.LATEST_INPUT_POWER_JOB,
        alarms.LOW_POWER_ALARMS_JOB,
        alarms.SILENT_ELEMENTS_JOB,
        alarms.SLIDING_FAILURE_RATE_JOB,
    )
}

_ARGUMENTS = {
    "landing": {"help": "the folder that the feed files arrive in"},
    "store": {"help": "the folder with the stored tables"},
    "tables": {"help": "the folder with the input tables"},
    "inbox": {"help": "the folder in whose radio/ and rf/ raw rows arrive as Parquet"},
    "destination": {"help": "the folder to write to"},
    "grain": {"choices": list(GRAIN_SECONDS)},
    "by": {"choices": list(DIMENSIONS)},
    "table": {"choices": list(CORE_TABLES | ROW_JOBS)},
    "job": {"choices": list(ROW_JOBS), "help": "the table to keep current"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "as listed by 'queries'",
    },
    "load_name": {"help": "names the load, so that running it twice adds nothing"},
    "cutoff": {"type": date.fromisoformat, "help": "the first date whose facts stay"},
    "--staged": {
        "metavar": "FOLDER",
        "help": "also write one cleaned CSV per file there",
    },
    "--feed": {"choices": [feed.name for feed in FEEDS], "help": "only this feed"},
    "--time-format": {"default": TIME_FORMAT, "help": "how the files write times"},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop once all that is there has been loaded",
    },
    "--batch-files": {
        "type": int,
        "default": ingest.DEFAULT_BATCH_FILES,
        "help": "files per load",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "as it stood then",
    },
    "--report": {
        "action": "append",
        "choices": list(reporting.REPORTS),
        "help": "only this one",
    },
    "--preview": {"type": int, "metavar": "N", "help": "show only N rows, as a table"},
    "--date": {
        "action": "append",
        "metavar": "YYYY-MM-DD",
        "help": "only this date; repeatable",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write all rows to this new folder as Parquet",
    },
}


def backfill(args: Namespace) -> None:
    """Ingest all unprocessed files from a landing folder."""
    ingest.backfill(_open_store(args), args.landing, _build_ingest_options(args))


def watch(args: Namespace) -> None:
    """Continuously ingest new files from a landing folder."""
    stream = watch_landing(
        _open_store(args), args.landing, _build_ingest_options(args), not args.drain
    )
    stream.awaitTermination()


def convert(args: Namespace) -> None:
    """Convert the files in a landing folder to cleaned CSV without loading them."""
    ingest.convert_files(
        build_session(args.master), args.landing, args.destination, _select_feeds(args)
    )


def load(args: Namespace) -> None:
    """Load the two raw feed tables and refresh the rollups."""
    store = _open_store(args)
    refresh.add_feed_rows(
        store, read_raw_feeds(store.spark, args.tables), args.load_name, args.strict
    )


def follow(args: Namespace) -> None:
    """Run a streaming job that updates one table from raw rows."""
    ROW_JOBS[args.job].start(
        _open_store(args), args.inbox, not args.drain
    ).awaitTermination()


def migrate(args: Namespace) -> None:
    """Repair the legacy hourly table and merge it into both rollups."""
    store = _open_store(args)
    for grain in GRAIN_SECONDS:
        legacy.migrate_legacy(
            store, read_legacy_hourly(store.spark, args.tables), grain
        )


def report(args: Namespace) -> None:
    """Report a stored rollup by element or by element type."""
    snapshot = _open_store(args).snapshot()
    report_df = reporting.build_report(
        snapshot, args.grain, args.by, args.date, args.as_of
    )
    _write_output(report_df if args.output else with_json_keys(report_df), args)


def export(args: Namespace) -> None:
    """Export the reports as JSON lines."""
    report_names = args.report or reporting.REPORTS
    reporting.export_reports(
        _open_store(args).snapshot(), args.destination, report_names, args.as_of
    )


def show(args: Namespace) -> None:
    """Read a stored table."""
    if args.table in CORE_TABLES:
        _write_output(facts.scan_table(_open_store(args), args.table, args.date), args)
    else:
        _write_output(
            _open_store(args).read(ROW_JOBS[args.table].table, args.date), args
        )


def versions(args: Namespace) -> None:
    """Show how each delivery of a file changed its fact rows."""
    _write_output(history.build_version_log(_open_store(args).snapshot()), args)


def replay(args: Namespace) -> None:
    """Reprocess quarantined rows whose timestamp or level only uses a different format."""
    _write_output(repair.replay_quarantine(_open_store(args)), args)


def expire(args: Namespace) -> None:
    """Remove fact rows before a cutoff date, keeping their rollups."""
    _write_output(retention.expire_facts(_open_store(args), args.cutoff), args)


def compact(args: Namespace) -> None:
    """Compact the small loads in each date partition and drop facts from superseded files."""
    compaction.compact_store(_open_store(args))


def unused(args: Namespace) -> None:
    """List the store folders that are no longer referenced by any table."""
    for folder in compaction.find_unreferenced_folders(_open_store(args).snapshot()):
        print(folder)


def query(args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_output(QUERIES[args.name](build_session(args.master), args.tables), args)


def queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:31} {query_fn.__doc__}")


_INGEST_FLAGS = ("--staged", "--feed", "--time-format", "--strict", "--batch-files")
_OUTPUT_FLAGS = ("--output", "--preview")

_COMMANDS: dict[Callable[[Namespace], None], tuple[str, ...]] = {
    backfill: ("landing", "store", *_INGEST_FLAGS),
    watch: ("landing", "store", *_INGEST_FLAGS, "--drain"),
    convert: ("landing", "destination", "--feed"),
    load: ("tables", "store", "load_name", "--strict"),
    follow: ("job", "inbox", "store", "--drain"),
    migrate: ("tables", "store"),
    report: ("store", "grain", "by", "--date", "--as-of", *_OUTPUT_FLAGS),
    export: ("store", "destination", "--report", "--as-of"),
    show: ("store", "table", "--date", *_OUTPUT_FLAGS),
    versions: ("store", *_OUTPUT_FLAGS),
    replay: ("store", *_OUTPUT_FLAGS),
    expire: ("store", "cutoff", *_OUTPUT_FLAGS),
    compact: ("store",),
    unused: ("store",),
    query: ("name", "tables", *_OUTPUT_FLAGS),
    queries: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(
        prog="hopgauge", description="Radio-link power telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.set_defaults(time_format=TIME_FORMAT)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hopgauge").setLevel(logging.INFO)
    args.run(args)


def _open_store(args: Namespace) -> Store:
    return Store(build_session(args.master), args.store)


def _select_feeds(args: Namespace) -> list[Feed]:
    selected_feeds = (feed for feed in FEEDS if args.feed in (None, feed.name))
    return [
        dataclasses.replace(feed, time_format=args.time_format)
        for feed in selected_feeds
    ]


def _build_ingest_options(args: Namespace) -> ingest.IngestOptions:
    return ingest.IngestOptions(args.staged, _select_feeds(args), args.strict)


def _write_output(df: DataFrame, args: Namespace) -> None:
    """Write Parquet, show a preview or, by default, print JSON lines one partition at a time."""
    if args.output:
        df.write.parquet(args.output)
    elif args.preview is not None:
        df.show(args.preview, truncate=False)
    else:
        for (line,) in df.select(
            F.to_json(F.struct("*"), JSON_OPTIONS)
        ).toLocalIterator():
            print(line)
