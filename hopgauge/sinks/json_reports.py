"""JSON Lines report exports for dashboards and other services.

Each export is written to a new folder, ``<report>/export-<number>``. The current export is the
highest-numbered one with a ``_SUCCESS`` marker, so it supersedes the previous one atomically and
nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgauge.feeds import HEADER_NAMES
from hopgauge.sources.tables import to_ddl
from hopgauge.store.folders import Folder
from hopgauge.store.tables import ROLLUP_SCHEMA

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "ignoreNullFields": "false",
}

_RECORD_SCHEMA = {
    HEADER_NAMES[column]: dtype for column, dtype in ROLLUP_SCHEMA.items()
}
_EXPORT_NAME_PATTERN = re.compile(r"export-(\d{9})")


def with_json_keys(report_df: DataFrame) -> DataFrame:
    """Select the six report columns and rename them to their JSON keys."""
    return report_df.select(*ROLLUP_SCHEMA).toDF(*_RECORD_SCHEMA)


def write_json_report(report_df: DataFrame, folder: str, report_name: str) -> str:
    """Write a new export that supersedes the previous one and return its path. Nulls are kept."""
    report_folder = Folder(report_df.sparkSession, f"{folder}/{report_name}")
    export_path = f"{report_folder.url}/{_format_export_name(max(_list_export_numbers(report_folder), default=0) + 1)}"
    with_json_keys(report_df).write.options(**JSON_OPTIONS).json(export_path)
    return export_path


def read_json_report(spark: SparkSession, folder: str, report_name: str) -> DataFrame:
    """Read the latest completed export as ``report_name``, the parsed fields and ``json_text``."""
    report_folder = Folder(spark, f"{folder}/{report_name}")
    newest_first = map(
        _format_export_name, sorted(_list_export_numbers(report_folder), reverse=True)
    )
    latest_export = next(
        (name for name in newest_first if report_folder.exists(f"{name}/_SUCCESS")),
        None,
    )
    if latest_export is None:
        raise FileNotFoundError(f"there is no finished export in {report_folder.url}")
    lines_df = spark.read.text(f"{report_folder.pattern}/{latest_export}")
    parsed_df = lines_df.withColumn(
        "record", F.from_json("value", to_ddl(_RECORD_SCHEMA), JSON_OPTIONS)
    )
    return parsed_df.selectExpr(
        f"'{report_name}' AS report_name",
        *(f"record.{HEADER_NAMES[column]} AS {column}" for column in ROLLUP_SCHEMA),
        "value AS json_text",
    )


def _list_export_numbers(report_folder: Folder) -> list[int]:
    return [
        int(match[1])
        for match in map(_EXPORT_NAME_PATTERN.fullmatch, report_folder.names_in(""))
        if match
    ]


def _format_export_name(number: int) -> str:
    return f"export-{number:09d}"
