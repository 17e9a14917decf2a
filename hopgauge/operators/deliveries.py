"""Parse delivered files into classified lines.

A *delivery* is one arrival of one file: a row with ``delivery_id``, ``source_file``,
``arrived_at`` and ``file_text``. Files are unquoted CSV, and each has its own header, so fields
are mapped to column names per file. A delivery may also span several rows, one per chunk from
``sources.text_files.read_pieces``, each of which repeats the header.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, HEADER_NAMES, RADIO, Feed, case_by_feed
from hopgauge.functions import (
    addresses,
    with_pushdown_barrier,
    fields,
    files,
    literal,
    format_sql_literals,
    named_columns,
)
from hopgauge.operators.cleaning import (
    OUTCOME_CONDITIONS,
    LOADED,
    select_bad_rows,
    row_outcome,
)
from hopgauge.operators.ordered import with_cumulative_aggregates

DELIVERY_KEY = ["source_file", "delivery_id"]
LINE_COUNT_COLUMNS = ["n_lines", "n_quarantined", "n_filtered", "n_loaded", "n_facts"]
KNOWN_COLUMNS = {
    column: HEADER_NAMES[column] for feed in FEEDS for column in feed.columns
}

_ARRIVAL_ORDER = ["arrived_at", "delivery_id"]
_SINGLE_CHUNK_DEFAULTS = {"piece_no": "0L", "line_offset": "0", "encoding": "'UTF-8'"}


def header_names_sql(columns: Iterable[str]) -> str:
    """Return a SQL array of the header names for ``columns``."""
    return f"array({format_sql_literals(HEADER_NAMES[column] for column in columns)})"


def with_feed(deliveries: DataFrame) -> DataFrame:
    """Add the ``feed`` derived from each file name, or ``ignored`` if none matches."""
    return deliveries.selectExpr("*", f"{files.get_feed_name('source_file')} AS feed")


def route_feed(deliveries: DataFrame, *feeds: Feed) -> DataFrame:
    """Add the ``feed`` column and keep the deliveries for the given feeds (both by default)."""
    feed_names_sql = format_sql_literals(feed.name for feed in feeds or FEEDS)
    return with_feed(deliveries).filter(f"feed IN ({feed_names_sql})")


def check_headers(routed_df: DataFrame) -> DataFrame:
    """Validate headers and add ``header_line``, ``n_columns``, ``missing_columns``, ``accepted``."""
    required_names = case_by_feed(lambda feed: header_names_sql(feed.required))
    return (
        routed_df.selectExpr(
            "*",
            with_pushdown_barrier(header_line=files.extract_header_line("file_text")),
        )
        .selectExpr(
            "*",
            "IF(header_line = '', 0, size(split(header_line, ','))) AS n_columns",
            f"array_join(array_except({required_names}, split(header_line, ',')), ',')"
            " AS missing_columns",
        )
        .selectExpr("*", "missing_columns = '' AS accepted")
    )


def with_layout(headers_df: DataFrame) -> DataFrame:
    """Add the column layout derived from each file's ``header_line``.

    ``is_kept`` flags the columns that cleaning keeps. ``extra_positions`` holds the 0-based indexes
    of kept columns that are not in the feed's schema; duplicate names use the first occurrence.
    """
    dropped_names = case_by_feed(lambda feed: header_names_sql(feed.dropped).lower())
    known_names = case_by_feed(lambda feed: header_names_sql(feed.columns))
    header_names = "split(header_line, ',')"
    is_dropped = f"array_contains({dropped_names}, {fields.ascii_lower('name')})"
    extra_names = f"filter(array_except({header_names}, {known_names}), name -> name <> '' AND NOT {is_dropped})"
    return headers_df.selectExpr(
        "*",
        f"transform({header_names}, name -> NOT {is_dropped}) AS is_kept",
        f"transform({extra_names}, name -> int(array_position({header_names}, name)) - 1) AS extra_positions",
    )


def _with_chunk_defaults(deliveries: DataFrame) -> DataFrame:
    existing_columns = deliveries.columns
    default_exprs = (
        f"{sql} AS {name}"
        for name, sql in _SINGLE_CHUNK_DEFAULTS.items()
        if name not in existing_columns
    )
    return deliveries.selectExpr("*", *default_exprs)


def explode_data_lines(deliveries: DataFrame) -> DataFrame:
    """Return one row per non-empty data line. ``line_no`` counts the header (1) and empty lines."""
    explode_sql = f"posexplode({files.split_lines('file_text')}) AS (_index, line_text)"
    return (
        _with_chunk_defaults(deliveries)
        .selectExpr("* EXCEPT (file_text)", explode_sql)
        .filter("_index > 0 AND line_text <> ''")
        .selectExpr("* EXCEPT (_index)", "line_offset + _index + 1 AS line_no")
    )


def scan_feed(
    checked_df: DataFrame, columns: Mapping[str, str] = KNOWN_COLUMNS
) -> DataFrame:
    """Split the accepted files into lines and parse each line into named columns.

    Args:
        checked_df: The output of ``check_headers``.
        columns: Maps each output column to its header name. Duplicate header names use the first
            occurrence. A column is null if it is missing from the header, or if the line's field
            count differs from the header's (``is_aligned`` is false).

    The ``header`` and ``fields`` arrays are kept so that unmapped columns remain accessible.
    """
    # Resolve column positions once per file, before exploding it into lines.
    position_exprs = (
        f"int(array_position(header, {literal(name)})) - 1" for name in columns.values()
    )
    indexed_df = checked_df.filter("accepted").selectExpr(
        "*",
        "split(header_line, ',') AS header",
        f"array({', '.join(position_exprs)}) AS _positions",
    )
    return (
        explode_data_lines(indexed_df)
        .selectExpr("*", "split(line_text, ',') AS fields")
        .selectExpr("*", "size(fields) = size(header) AS is_aligned")
        .selectExpr(
            "* EXCEPT (_positions)",
            *(
                f"IF(is_aligned, get(fields, _positions[{index}]), NULL) AS `{column}`"
                for index, column in enumerate(columns)
            ),
        )
    )


def with_other_fields(lines: DataFrame, mapped_names: str) -> DataFrame:
    """Add ``other_fields``: the fields not read via ``mapped_names``, as ``name=value`` pairs."""
    pairs_sql = "zip_with(header, fields, (name, value) -> concat(name, '=', value))"
    is_mapped = f"array_contains({mapped_names}, header[i]) AND array_position(header, header[i]) = i + 1"
    unmapped_sql = (
        f"array_join(filter({pairs_sql}, (pair, i) -> NOT ({is_mapped})), ',')"
    )
    return lines.selectExpr(
        "*", f"IF(is_aligned, {unmapped_sql}, NULL) AS other_fields"
    )


def with_extras(lines: DataFrame) -> DataFrame:
    """Add ``extras``, a name-to-value map of the extra columns from ``with_layout``, or null."""
    entries_sql = (
        "transform(extra_positions, i -> struct(header[i], nullif(fields[i], '')))"
    )
    has_extras = "is_aligned AND size(extra_positions) > 0"
    return lines.selectExpr(
        "*", f"IF({has_extras}, map_from_entries({entries_sql}), NULL) AS extras"
    )


def classify_lines(lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add each parsed line's ``outcome``: ``loaded``, ``filtered`` or the quarantine reason."""
    outcome_sql = f"IF(is_aligned, {case_by_feed(row_outcome, feeds)}, 'field_count')"
    return lines.selectExpr("*", with_pushdown_barrier(outcome=outcome_sql))


def select_bad_lines(classified_df: DataFrame) -> DataFrame:
    """Return the quarantined lines with their raw text, source location and ``reason``."""
    return select_bad_rows(classified_df).selectExpr(
        "delivery_id", "line_no", "source_file", "feed", "reason", "line_text"
    )


def load_report(ledger: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Add line counts by outcome and the resulting fact count to each ledger entry."""
    n_slots = f"size({addresses.extract_link_slots(addresses.parse_radio_link('object_address'))})"
    counts = classified_df.groupBy(*DELIVERY_KEY).agg(
        *named_columns(
            **{
                f"n_{outcome}": f"count_if({condition})"
                for outcome, condition in OUTCOME_CONDITIONS.items()
            },
            n_facts=f"sum(IF({OUTCOME_CONDITIONS[LOADED]}, IF(feed = '{RADIO.name}', {n_slots}, 1), 0))",
        )
    )
    return ledger.join(counts, DELIVERY_KEY, "left").fillna(0, LINE_COUNT_COLUMNS)


def build_ledger_entries(checked_df: DataFrame) -> DataFrame:
    """Build one metadata row per delivery, storing a SHA-256 digest instead of the file text."""
    entry_columns = [
        *DELIVERY_KEY,
        "feed",
        "arrived_at",
        "encoding",
        "header_line",
        "missing_columns",
    ]
    digests_sql = "sort_array(collect_list(struct(piece_no, digest))).digest"
    chunks = _with_chunk_defaults(checked_df).selectExpr(
        *entry_columns,
        "accepted",
        "piece_no",
        f"{files.count_data_lines('file_text')} AS n_lines",
        "sha2(file_text, 256) AS digest",
    )
    return chunks.groupBy(*entry_columns, "accepted").agg(
        *named_columns(
            n_lines="sum(n_lines)",
            text_digest=f"sha2(array_join({digests_sql}, ''), 256)",
        )
    )


def track_deliveries(ledger: DataFrame) -> DataFrame:
    """Number the deliveries of each file name in arrival order and mark the active one.

    Adds ``delivery_no``, ``is_repeat``, ``same_text`` (compared with the previous delivery) and
    ``status``. The latest accepted delivery is ``live`` and earlier accepted ones are
    ``replaced``; a ``rejected`` delivery never replaces another.
    """
    history = with_cumulative_aggregates(
        ledger,
        ["source_file"],
        _ARRIVAL_ORDER,
        block=None,
        aggregates={
            "n_earlier": ("sum", "1L"),
            "previous": ("max", "struct(arrived_at, delivery_id, text_digest)"),
            "last_accepted": (
                "max",
                "IF(accepted, struct(arrived_at, delivery_id), NULL)",
            ),
        },
        totals={"live": "last_accepted"},
    )
    return history.selectExpr(
        *ledger.columns,
        "int(coalesce(n_earlier, 0) + 1) AS delivery_no",
        "n_earlier IS NOT NULL AS is_repeat",
        "previous.text_digest = text_digest AS same_text",
        """CASE
             WHEN NOT accepted THEN 'rejected'
             WHEN live.delivery_id = delivery_id THEN 'live'
             ELSE 'replaced'
           END AS status""",
    )


def get_active_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the ``delivery_id`` of the latest accepted delivery for each ``source_file``."""
    return (
        ledger.filter("accepted")
        .groupBy("source_file")
        .agg(
            *named_columns(
                delivery_id="max(struct(arrived_at, delivery_id)).delivery_id"
            )
        )
    )
