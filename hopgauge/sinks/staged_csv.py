"""One cleaned CSV file per feed file, for systems that bulk-load from text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import RADIO, Feed, case_by_feed
from hopgauge.functions import files
from hopgauge.operators.cleaning import clean_radio, clean_rf
from hopgauge.operators.deliveries import header_names_sql
from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.session import materialized
from hopgauge.sinks.text_files import write_text_files
from hopgauge.sources.text_files import list_files, read_pieces

CSV_EXTENSION = ".csv"

_KEY_COLUMNS = ("network_sid", "datetime_key")
_LINE_ORDER = ["line_no", "slot_no"]
_LINES_PER_BLOCK = 100_000


def build_staged_lines(
    deliveries_df: DataFrame, lines_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Build the CSV lines, including headers, for deliveries with distinct file names.

    Each line contains the two key columns, the retained source columns in their original order,
    and the decoded address. Values are copied verbatim, without quoting or validation.

    Args:
        deliveries_df: The deliveries, after applying ``with_layout``.
        lines_df: The scanned lines of those deliveries.
        feeds: The feeds that the deliveries belong to.
    """
    decoded_header_sql = case_by_feed(lambda feed: header_names_sql(feed.decoded))
    headers_df = deliveries_df.selectExpr(
        "*", "header_line AS line_text", "1 AS line_no", "1 AS slot_no"
    )
    csv_dfs = [
        _format_csv_lines(
            headers_df, header_names_sql(_KEY_COLUMNS), decoded_header_sql
        )
    ]
    for feed in feeds:
        raw_df = lines_df.filter(f"feed = '{feed.name}' AND is_aligned")
        cleaned_df = (
            clean_radio(raw_df)
            if feed == RADIO
            else clean_rf(raw_df).selectExpr("*", "1 AS slot_no")
        )
        csv_dfs.append(
            _format_csv_lines(
                cleaned_df, ", ".join(_KEY_COLUMNS), ", ".join(feed.decoded)
            )
        )
    return reduce(DataFrame.union, csv_dfs)


def _format_csv_lines(df: DataFrame, keys_sql: str, decoded_sql: str) -> DataFrame:
    source_fields_sql = "filter(split(line_text, ','), (field, i) -> is_kept[i])"
    return df.selectExpr(
        f"concat({files.get_file_stem('source_file')}, '{CSV_EXTENSION}') AS csv_name",
        *_LINE_ORDER,
        f"concat_ws(',', {keys_sql}, {source_fields_sql}, {decoded_sql}) AS csv_line",
    )


def write_staged_csv(lines_df: DataFrame, folder: str) -> int:
    """Write ``build_staged_lines`` output to ``<folder>/<stem>.csv``, overwriting existing files."""
    chunks_df = lines_df.selectExpr(
        f"{files.escape_name('csv_name')} AS file_name",
        *_LINE_ORDER,
        "concat(csv_line, '\n') AS text",
    )
    return write_text_files(chunks_df, folder, _LINE_ORDER)


def read_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read staged files as ``csv_name``, ``csv_line_no`` (1-based) and ``csv_line``."""
    name_sql = files.unescape_name(files.unwrap_name("path"))
    files_df = list_files(spark, folder).selectExpr("*", f"{name_sql} AS csv_name")
    files_df = materialized(files_df.filter(f"endswith(csv_name, '{CSV_EXTENSION}')"))
    return (
        read_pieces(files_df, folder)
        .selectExpr("*", "posexplode(split(file_text, '\n')) AS (index, csv_line)")
        .filter("csv_line <> '' AND (index > 0 OR piece_no = 0)")
        .selectExpr("csv_name", "line_offset + index + 1 AS csv_line_no", "csv_line")
    )


def map_source_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Map each ``csv_name`` and ``csv_line_no`` to its ``line_no`` in the source file."""
    numbered_df = with_cumulative_aggregates(
        lines_df.select("csv_name", *_LINE_ORDER),
        ["csv_name"],
        _LINE_ORDER,
        block=f"line_no DIV {_LINES_PER_BLOCK}",
        aggregates={"n_above": ("sum", "1L")},
    )
    return numbered_df.selectExpr(
        "csv_name", "coalesce(n_above, 0) + 1 AS csv_line_no", "line_no"
    )
