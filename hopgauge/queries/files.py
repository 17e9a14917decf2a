"""Queries on the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgauge.analytics import file_audit
from hopgauge.feeds import RADIO, RF, Feed, case_by_feed
from hopgauge.functions import files
from hopgauge.operators import deliveries
from hopgauge.plans.ingest import (
    convert_files,
    record_deliveries,
    write_load_report,
    write_quarantine,
)
from hopgauge.queries import inputs
from hopgauge.session import run_concurrently, new_scratch_path
from hopgauge.sinks.staged_csv import read_staged_csv, map_source_line_numbers
from hopgauge.sources.landing import read_landing
from hopgauge.sources.tables import read_landing_files
from hopgauge.store.tables import (
    LEDGER_TABLE,
    LOAD_REPORT_TABLE,
    QUARANTINED_LINES_TABLE,
)

_DELIVERY_COLUMNS = ["delivery_id", "source_file", "feed"]


def route_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Route each delivered file to a feed by file name, or mark it as ignored."""
    return deliveries.with_feed(read_landing_files(spark, folder)).selectExpr(
        *_DELIVERY_COLUMNS,
        f"IF(feed = '{files.IGNORED}', NULL, {files.get_file_stem('source_file')}) AS source_stem",
        "bigint(octet_length(file_text)) AS n_bytes",
    )


def check_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed file's missing required columns and whether it can be loaded."""
    checked = inputs.read_checked_deliveries(spark, folder)
    return checked.select(
        *_DELIVERY_COLUMNS, "n_columns", "missing_columns", "accepted"
    )


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse files with different layouts into one raw table, using each file's own header."""
    common_columns = ["time_text", "ne_alias", "ne_type", "object_address"]
    landing_files = read_landing(spark, inputs.restore_landing_folder(spark, folder))
    lines = deliveries.scan_feed(
        deliveries.check_headers(deliveries.route_feed(landing_files))
    )
    selected_headers = case_by_feed(
        lambda feed: deliveries.header_names_sql([*common_columns, feed.level])
    )
    return deliveries.with_other_fields(lines, selected_headers).selectExpr(
        "delivery_id",
        "line_no",
        "feed",
        "size(fields) AS n_fields",
        *common_columns,
        f"{case_by_feed(lambda feed: feed.level)} AS level_text",
        "other_fields",
    )


def track_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the delivery ledger and flag redeliveries and each file's current version."""
    store = inputs.create_store(spark)
    with store.load() as load:
        record_deliveries(load, inputs.read_checked_deliveries(spark, folder))
    return deliveries.track_deliveries(store.read(LEDGER_TABLE)).select(
        *_DELIVERY_COLUMNS,
        "arrived_at",
        "delivery_no",
        "is_repeat",
        "same_text",
        "status",
    )


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded, filtered and quarantined lines of each delivery."""
    checked = inputs.read_checked_deliveries(spark, folder)
    classified = deliveries.classify_lines(deliveries.scan_feed(checked))
    store = inputs.create_store(spark)
    with store.load() as load:
        run_concurrently(
            spark,
            lambda: record_deliveries(load, checked),
            lambda: write_load_report(
                load, deliveries.build_ledger_entries(checked), classified
            ),
        )
    return (
        deliveries.track_deliveries(store.read(LEDGER_TABLE).drop("n_lines"))
        .join(store.read(LOAD_REPORT_TABLE), deliveries.DELIVERY_KEY)
        .select(*_DELIVERY_COLUMNS, "status", *deliveries.LINE_COUNT_COLUMNS)
    )


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every invalid line so that it can be corrected and redelivered."""
    lines = deliveries.scan_feed(inputs.read_checked_deliveries(spark, folder))
    store = inputs.create_store(spark)
    with store.load() as load:
        write_quarantine(load, deliveries.classify_lines(lines))
    return store.read(QUARANTINED_LINES_TABLE)


def convert_radio_files_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the current version of each radio file to cleaned CSV and read the output back."""
    return _convert_feed_to_csv(spark, folder, RADIO)


def convert_rf_files_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the current version of each RF file to cleaned CSV and read the output back."""
    return _convert_feed_to_csv(spark, folder, RF)


def _convert_feed_to_csv(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    staging_path = new_scratch_path(spark, "staged")
    lines = convert_files(
        spark, inputs.restore_landing_folder(spark, folder), staging_path, [feed]
    )
    return (
        read_staged_csv(spark, staging_path)
        .join(map_source_line_numbers(lines), ["csv_name", "csv_line_no"])
        .selectExpr(
            "csv_name",
            "line_no",
            "substring_index(csv_line, ',', 1) AS first_field",
            "substring(csv_line, instr(csv_line, ',') + 1) AS rest",
        )
    )


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's header layouts and how they differ from its usual layout."""
    return file_audit.header_drift(inputs.read_checked_deliveries(spark, folder))


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unchanged, added and removed lines in each redelivery."""
    return file_audit.redelivery_diff(inputs.read_checked_deliveries(spark, folder))


def unpaired_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files to request again because one feed's file of a pair is missing or rejected."""
    checked = inputs.read_checked_deliveries(spark, folder)
    return file_audit.unpaired_files(checked, inputs.read_raw_feeds(spark, folder))
