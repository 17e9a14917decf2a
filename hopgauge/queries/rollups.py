"""Queries that join the feeds, and build, refresh and report on the rollups."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hopgauge.functions import clock
from hopgauge.operators import pairing, rollups
from hopgauge.operators.reports import DIMENSIONS, report
from hopgauge.plans.facts import load_facts
from hopgauge.plans.ingest import IngestOptions, backfill, ingest
from hopgauge.plans.legacy import migrate_legacy
from hopgauge.plans.refresh import (
    add_feed_rows,
    read_rollups,
    read_paired_peaks,
    write_rollup,
    write_rollups,
)
from hopgauge.plans.repair import replay_quarantine
from hopgauge.plans.reporting import (
    REPORTS,
    export_and_read_report,
    export_reports,
    build_report,
)
from hopgauge.plans.retention import expire_facts, build_retention_report
from hopgauge.queries import inputs
from hopgauge.session import run_concurrently, new_scratch_path
from hopgauge.sinks.json_reports import read_json_report
from hopgauge.sources.replay import build_arrival_wave_filters, restore_files
from hopgauge.sources.tables import read_landing_files, read_legacy_hourly
from hopgauge.store import Store
from hopgauge.store.tables import ROLLUP_SCHEMA, ROLLUPS
from hopgauge.streaming.landing import watch_landing

_AS_OF_TIME = datetime(2024, 3, 12, 2)
_REQUESTS = (
    ("hour", "NeAlias", _AS_OF_TIME),
    ("day", "NeType", _AS_OF_TIME),
    ("hour", "NeType", None),
    ("day", "NeAlias", None),
)
_RETENTION_CUTOFF = date(2024, 3, 10)
_IS_LATE = f"arrived_at >= {clock.time_literal(inputs.LAST_DAY)}"


def join_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Join receive levels to input powers for the same port and timestamp."""
    return pairing.join_feeds(*inputs.read_rf_and_radio_facts(spark, folder))


def rollup_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, and store each element's hourly peaks and their deviation."""
    return _load_and_roll_up(spark, folder, "hour")


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load both feeds, and store each element's daily peaks and their deviation."""
    return _load_and_roll_up(spark, folder, "day")


def _load_and_roll_up(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    store = inputs.create_store(spark)
    with store.load() as load:
        load_facts(load, inputs.read_raw_feeds(spark, folder))
        write_rollup(load, rollups.rollup(read_paired_peaks(load), grain), grain)
    return store.read(ROLLUPS[grain])


def rollup_hourly_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly peaks per slot and port, so that a strong link does not mask a weak one."""
    return rollups.rollup_by_port(inputs.read_peak_levels(spark, folder), "hour")


def report_hourly_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored hourly rollup per network element."""
    return _report(spark, folder, "hour", "NeAlias")


def report_hourly_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored hourly rollup per element type."""
    return _report(spark, folder, "hour", "NeType")


def report_daily_by_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored daily rollup per network element."""
    return _report(spark, folder, "day", "NeAlias")


def report_daily_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored daily rollup per element type."""
    return _report(spark, folder, "day", "NeType")


def _report(spark: SparkSession, folder: str, grain: str, by: str) -> DataFrame:
    store = inputs.create_store(spark)
    with store.load() as load:
        write_rollup(
            load, rollups.rollup(inputs.read_peak_levels(spark, folder), grain), grain
        )
    return build_report(store.snapshot(), grain, by)


def export_reports_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export all four reports as JSON Lines and read the records back."""
    store = inputs.create_store(spark)
    export_path = new_scratch_path(spark, "exports")
    with store.load() as load:
        write_rollups(
            load, rollups.rollup_hourly(inputs.read_peak_levels(spark, folder))
        )
    export_reports(store.snapshot(), export_path)
    return reduce(
        DataFrame.union,
        (read_json_report(spark, export_path, name) for name in REPORTS),
    )


def answer_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files, then serve two point-in-time and two current report requests."""
    store = inputs.create_store(spark)
    with store.load() as load:
        ingest(load, read_landing_files(spark, folder))

    def run_request(index: int) -> DataFrame:
        records = export_and_read_report(
            store, new_scratch_path(spark, "answer"), *_REQUESTS[index]
        )
        return records.selectExpr(f"{index + 1} AS request_no", *ROLLUP_SCHEMA)

    tasks = (partial(run_request, index) for index in range(len(_REQUESTS)))
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def backfill_landing_to_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill staged CSV, facts and both rollups from an entire landing folder in one run."""
    store = inputs.create_store(spark)
    options = IngestOptions(staged_folder=new_scratch_path(spark, "staged"))
    backfill(store, inputs.restore_landing_folder(spark, folder), options)
    return read_rollups(store.snapshot())


def watch_landing_to_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the files in batches while a stream keeps the facts and both rollups up to date."""
    store = inputs.create_store(spark)
    landing_path = new_scratch_path(spark, "landing")
    options = IngestOptions(staged_folder=new_scratch_path(spark, "staged"))
    archive = read_landing_files(spark, folder)
    for batch_filter in build_arrival_wave_filters([archive], "delivery_id"):
        restore_files(archive.filter(batch_filter), landing_path)
        watch_landing(store, landing_path, options, continuous=False).awaitTermination()
    return read_rollups(store.snapshot())


def merge_landing_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and corrected files into a populated store and diff the rollups."""
    store = inputs.create_store(spark)
    add_feed_rows(store, inputs.read_raw_feeds(spark, folder), "feed tables")
    before = read_rollups(store.snapshot())
    with store.load() as load:
        ingest(load, read_landing_files(spark, folder))
    return rollups.compare_rollups(before, read_rollups(store.snapshot())).drop(
        "old_rsl_deviation"
    )


def refresh_rollups_for_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add the last day's arrivals to a populated store and list the rollup rows that change."""
    store = inputs.create_store(spark)
    _add_rows(store, folder, f"NOT {_IS_LATE}")
    before = read_rollups(store.snapshot())
    _add_rows(store, folder, _IS_LATE)
    changes = rollups.compare_rollups(before, read_rollups(store.snapshot()))
    return changes.filter("change_kind <> 'same'")


def expire_old_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Expire old facts between two loads, and show that their rollups remain unchanged."""
    store = inputs.create_store(spark)
    _add_rows(store, folder, f"NOT {_IS_LATE}")
    expire_facts(store, _RETENTION_CUTOFF)
    _add_rows(store, folder, _IS_LATE)
    return build_retention_report(store.snapshot())


def _add_rows(store: Store, folder: str, condition: str) -> None:
    raw = inputs.read_raw_feeds(store.spark, folder)
    add_feed_rows(
        store, {feed: df.filter(condition) for feed, df in raw.items()}, condition
    )


def replay_quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess quarantined rows whose timestamp or level uses a known alternative format."""
    store = inputs.create_store(spark)
    add_feed_rows(store, inputs.read_raw_feeds(spark, folder), "feed tables")
    return replay_quarantine(store)


def report_from_legacy_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reproduce both hourly reports of the legacy system, including its defects, for comparison."""
    legacy = read_legacy_hourly(spark, folder)
    reports = (
        report(legacy, by).selectExpr(f"'{by}' AS dimension", "*") for by in DIMENSIONS
    )
    return reduce(DataFrame.union, reports)


def migrate_legacy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the legacy hourly table and migrate it into the hourly rollup."""
    return migrate_legacy(
        inputs.create_store(spark), read_legacy_hourly(spark, folder), "hour"
    )


def rebuild_daily_from_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the daily rollup from legacy hourly rows, for days with no remaining readings."""
    return migrate_legacy(
        inputs.create_store(spark), read_legacy_hourly(spark, folder), "day"
    )
