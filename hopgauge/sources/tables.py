"""Schemas and readers for the four input tables, stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import Feed

LANDING_FILES_SCHEMA = {
    "delivery_id": "bigint",
    "source_file": "string",
    "modified_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
    "file_text": "string",
}

LEGACY_HOURLY_SCHEMA = {
    "datetime_key": "timestamp_ntz",
    "ne_alias": "string",
    "ne_type": "string",
    "rf_input_power": "double",
    "max_rx_level": "double",
    "rsl_deviation": "double",
}


def feed_schema(feed: Feed) -> dict[str, str]:
    """Return a raw feed table's schema: lineage columns, then the feed's fields as strings."""
    lineage_schema = {
        "line_id": "bigint",
        "source_file": "string",
        "arrived_at": "timestamp_ntz",
    }
    return lineage_schema | dict.fromkeys(feed.columns, "string")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def check_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the ``schema`` columns; raise ``ValueError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise ValueError("input does not match its schema: " + "; ".join(errors))
    return df if list(actual_types) == list(schema) else df.selectExpr(*schema)


def feed_path(folder: str, feed: Feed) -> str:
    """Return the path of the raw table for ``feed``."""
    return f"{folder}/{feed.name}_feed.parquet"


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the raw lines of one feed."""
    return check_schema(spark.read.parquet(feed_path(folder, feed)), feed_schema(feed))


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of delivered files, one row per delivery."""
    return check_schema(
        spark.read.parquet(f"{folder}/landing_files.parquet"), LANDING_FILES_SCHEMA
    )


def read_legacy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Read the legacy system's hourly summary table."""
    return check_schema(
        spark.read.parquet(f"{folder}/legacy_hourly.parquet"), LEGACY_HOURLY_SCHEMA
    )
