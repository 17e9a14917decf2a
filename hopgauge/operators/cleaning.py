"""Transform raw feed rows into typed facts. All steps are narrow transformations (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.feeds import HEADER_NAMES, RADIO, RF, Feed
from hopgauge.functions import addresses, clock, with_pushdown_barrier, fields

LOADED = "loaded"
FILTERED = "filtered"

# SQL predicates on the outcome column for the three categories of classified rows.
OUTCOME_CONDITIONS = {
    "quarantined": f"outcome NOT IN ('{LOADED}', '{FILTERED}')",
    FILTERED: f"outcome = '{FILTERED}'",
    LOADED: f"outcome = '{LOADED}'",
}


def feed_filter_sql(feed: Feed) -> str:
    """Return a SQL predicate that is true for usable measurements and is never null."""
    if feed == RADIO:
        return fields.is_in_service("failure_description")
    return f"(NOT {fields.is_unused_port('far_end_tid')})"


def row_outcome(feed: Feed) -> str:
    """Return SQL that classifies a raw row as ``loaded``, ``filtered``, or by its invalid field."""
    is_invalid_address = (
        addresses.is_undecodable("object_address") if feed == RADIO else "false"
    )
    return f"""
        CASE
          WHEN NOT {feed_filter_sql(feed)} THEN '{FILTERED}'
          WHEN {is_invalid_address} THEN 'address'
          WHEN NOT {clock.is_valid_time("time_text", feed.time_format)} THEN 'time'
          WHEN {fields.is_non_empty(feed.level)} AND NOT {fields.is_valid_level(feed.level)} THEN 'level'
          ELSE '{LOADED}'
        END"""


def filter_radio(rows: DataFrame) -> DataFrame:
    """Keep the radio rows that report no fault."""
    return rows.filter(feed_filter_sql(RADIO))


def filter_rf(rows: DataFrame) -> DataFrame:
    """Drop RF rows for unused ports. Keep all rows if the ``far_end_tid`` column is missing."""
    return rows.filter(feed_filter_sql(RF)) if "far_end_tid" in rows.columns else rows


def _drop_unused_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.drop(*feed.dropped, *(HEADER_NAMES[column] for column in feed.dropped))


def project_radio(rows: DataFrame) -> DataFrame:
    """Drop the collector name, shelf position and log counter columns."""
    return _drop_unused_columns(rows, RADIO)


def project_rf(rows: DataFrame) -> DataFrame:
    """Drop the shelf position, log counter, mean level and fault description columns."""
    return _drop_unused_columns(rows, RF)


def with_datetime_key(rows: DataFrame) -> DataFrame:
    """Prepend a copy of ``time_text`` as ``datetime_key``; ``cast_fact_columns`` parses it."""
    return rows.selectExpr("time_text AS datetime_key", "*")


def with_network_sid(rows: DataFrame) -> DataFrame:
    """Put the element's surrogate key in front as ``network_sid``."""
    return rows.selectExpr(
        f"{fields.network_sid('ne_alias', 'ne_type')} AS network_sid", "*"
    )


def with_link(rows: DataFrame) -> DataFrame:
    """Add the ``link`` parsed from the radio address, or null if the address cannot be decoded."""
    return rows.selectExpr(
        "*", with_pushdown_barrier(link=addresses.parse_radio_link("object_address"))
    )


def with_tid(rows: DataFrame) -> DataFrame:
    """Add ``tid``, the terminal that recorded the radio reading."""
    return rows.withColumn(
        "tid", F.expr(addresses.extract_near_terminal("object_address"))
    )


def with_far_end_tid(rows: DataFrame) -> DataFrame:
    """Add ``far_end_tid``, the terminal at the other end of the radio link."""
    return rows.withColumn(
        "far_end_tid", F.expr(addresses.extract_far_terminal("object_address"))
    )


def explode_slots(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``slot`` of its link, with a 1-based ``slot_no``.

    A row without a link produces a single row with a null slot.
    """
    explode_sql = (
        f"posexplode_outer({addresses.extract_link_slots('link')}) AS (slot_no, slot)"
    )
    return rows.selectExpr("*", explode_sql).withColumn(
        "slot_no", F.expr("coalesce(slot_no, 0) + 1")
    )


def with_radio_port(rows: DataFrame) -> DataFrame:
    """Add the ``port`` extracted from the radio link."""
    return rows.withColumn("port", F.expr(addresses.extract_link_port("link")))


def with_rf_slot(rows: DataFrame) -> DataFrame:
    """Add the ``slot`` extracted from the RF address."""
    return rows.withColumn("slot", F.expr(addresses.extract_rf_slot("object_address")))


def with_rf_port(rows: DataFrame) -> DataFrame:
    """Add the ``port`` extracted from the RF address."""
    return rows.withColumn("port", F.expr(addresses.extract_rf_port("object_address")))


def decode_radio(rows: DataFrame) -> DataFrame:
    """Decode radio addresses into link, terminals and port, with one row per slot."""
    return (
        rows.transform(with_link)
        .transform(with_tid)
        .transform(with_far_end_tid)
        .transform(explode_slots)
        .transform(with_radio_port)
    )


def decode_rf(rows: DataFrame) -> DataFrame:
    """Decode RF addresses into slot and port."""
    return rows.transform(with_rf_slot).transform(with_rf_port)


def enrich(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add keys, drop unused columns and decode addresses. Expects already filtered rows."""
    keyed_df = rows.transform(with_datetime_key).transform(with_network_sid)
    if feed == RADIO:
        return keyed_df.transform(project_radio).transform(decode_radio)
    return keyed_df.transform(project_rf).transform(decode_rf)


def clean_radio(raw_df: DataFrame) -> DataFrame:
    """Filter and enrich radio rows. Values remain strings, and unknown columns pass through."""
    decodable_df = filter_radio(raw_df).filter(
        f"NOT {addresses.is_undecodable('object_address')}"
    )
    return enrich(decodable_df, RADIO)


def clean_rf(raw_df: DataFrame) -> DataFrame:
    """Filter and enrich RF rows. Values remain strings, and unknown columns pass through."""
    return enrich(filter_rf(raw_df), RF)


def cast_fact_columns(
    cleaned_df: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Select and cast the fact columns, mapping ``''`` to null; append ``passthrough_columns``."""
    typed_exprs = {
        "network_sid": "network_sid",
        "datetime_key": clock.parse_validated_time("datetime_key", feed.time_format),
        feed.level: fields.parse_validated_level(feed.level),
    }
    return cleaned_df.selectExpr(
        *(
            f"{typed_exprs.get(column) or fields.empty_to_null(column)} AS {column}"
            for column in (*feed.fact_columns, "source_file")
        ),
        *passthrough_columns,
    )


def classify_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each raw row's ``outcome``; see ``row_outcome``."""
    return raw_df.selectExpr("*", with_pushdown_barrier(outcome=row_outcome(feed)))


def select_loaded_facts(
    classified_df: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return typed facts for the classified rows that are neither filtered out nor quarantined."""
    return cast_fact_columns(
        enrich(classified_df.filter(OUTCOME_CONDITIONS[LOADED]), feed),
        feed,
        *passthrough_columns,
    )


def classify_and_pack_bad_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each raw row's ``outcome`` and pack a full copy of each bad row into struct ``apart``.

    This lets downstream steps drop the columns that are only needed for the quarantine.
    """
    return raw_df.selectExpr("*", f"{row_outcome(feed)} AS outcome").selectExpr(
        "*", f"IF({OUTCOME_CONDITIONS['quarantined']}, struct(*), NULL) AS apart"
    )


def select_facts_and_bad_rows(
    classified_df: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return loaded facts plus one row per bad row, given ``classify_and_pack_bad_rows`` output."""
    rows = classified_df.filter(f"NOT {OUTCOME_CONDITIONS[FILTERED]}").selectExpr(
        "* EXCEPT (object_address)",
        "IF(apart IS NULL, object_address, NULL) AS object_address",
    )
    return cast_fact_columns(enrich(rows, feed), feed, *passthrough_columns, "apart")


def select_bad_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows that pass the feed's filter but fail validation, with the ``reason``."""
    return classified_df.filter(OUTCOME_CONDITIONS["quarantined"]).withColumnRenamed(
        "outcome", "reason"
    )


def to_facts(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert a raw feed table to typed facts, keeping ``line_id`` and ``arrived_at``."""
    return select_loaded_facts(
        classify_rows(raw_df, feed), feed, "line_id", "arrived_at"
    )
