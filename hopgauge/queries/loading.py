"""Queries that clean rows, and load and maintain the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgauge.feeds import FEEDS, RADIO, RF, Feed, case_by_feed
from hopgauge.functions import files, named_columns
from hopgauge.operators import cleaning
from hopgauge.operators.readings import EVENT_DATE, union_feeds
from hopgauge.plans.compaction import compact_store, summarize_fact_layout
from hopgauge.plans.facts import append_facts, load_facts, read_facts, scan_table
from hopgauge.plans.history import build_version_log
from hopgauge.plans.ingest import IngestOptions, backfill
from hopgauge.plans.latest_readings import read_latest_readings, upsert_readings
from hopgauge.queries import inputs
from hopgauge.session import new_scratch_path
from hopgauge.sources.replay import (
    build_arrival_wave_filters,
    iter_facts_by_arrival_date,
    restore_files,
    iter_version_waves,
)
from hopgauge.sources.tables import read_feed, read_landing_files
from hopgauge.store import Snapshot
from hopgauge.store.tables import FACTS
from hopgauge.streaming.drills import replay_with_restart
from hopgauge.streaming.landing import watch_landing

_ADDRESS = "coalesce(object_address, '') AS object_address"


def decode_radio_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct radio address into link, terminals, slots and port."""
    addresses = read_feed(spark, folder, RADIO).selectExpr(_ADDRESS).distinct()
    return cleaning.decode_radio(addresses).select(
        "object_address", "slot_no", *RADIO.decoded
    )


def decode_rf_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct RF address into slot and port, and count its rows."""
    df = read_feed(spark, folder, RF).selectExpr(_ADDRESS)
    addresses = df.groupBy("object_address").agg(*named_columns(n_rows="count(*)"))
    return cleaning.decode_rf(addresses).select("object_address", *RF.decoded, "n_rows")


def clean_radio(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the radio rows, derive their keys and parse addresses, keeping values as strings."""
    cleaned = cleaning.clean_radio(read_feed(spark, folder, RADIO))
    return cleaned.select(*RADIO.fact_columns, "line_id")


def clean_rf(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the RF rows, derive their keys and parse addresses, keeping values as strings."""
    return cleaning.clean_rf(read_feed(spark, folder, RF)).select(
        *RF.fact_columns, "line_id"
    )


def load_radio_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw radio rows into their fact table, one fact per slot, and return it."""
    return _load_feed_facts(spark, folder, RADIO)


def load_rf_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw RF rows into their fact table and return it."""
    return _load_feed_facts(spark, folder, RF)


def _load_feed_facts(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    raw = read_feed(spark, folder, feed)
    store = inputs.create_store(spark)
    store.load_once(f"{feed.name} table", lambda load: load_facts(load, {feed: raw}))
    facts = scan_table(store, FACTS[feed].name)
    return facts.select(*feed.fact_columns, "source_file", "line_id")


def ingest_radio_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the radio files from a landing folder into their fact table and return it."""
    return _ingest_feed_files(spark, folder, RADIO)


def ingest_rf_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the RF files from a landing folder into their fact table and return it."""
    return _ingest_feed_files(spark, folder, RF)


def _ingest_feed_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    store = inputs.create_store(spark)
    options = IngestOptions(
        staged_folder=new_scratch_path(spark, "staged"), feeds=[feed]
    )
    backfill(store, inputs.restore_landing_folder(spark, folder), options)
    facts = scan_table(store, FACTS[feed].name)
    return facts.select(*feed.fact_columns, "source_file", "delivery_id", "line_no")


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a file stream mid-batch, restart it, and count the facts per file."""
    store = inputs.create_store(spark)
    replay_with_restart(
        store, read_landing_files(spark, folder), new_scratch_path(spark, "landing")
    )
    return (
        _read_all_facts(store.snapshot())
        .groupBy("feed", "source_file", "event_date", "delivery_id")
        .agg(*named_columns(n_facts="count(*)", max_level="max(level)"))
    )


def reload_overwritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Watch a flat folder whose files are overwritten, and log what each version changed."""
    store = inputs.create_store(spark)
    landing_path = new_scratch_path(spark, "landing")
    options = IngestOptions(staged_folder=new_scratch_path(spark, "staged"))
    for batch in iter_version_waves(read_landing_files(spark, folder)):
        restore_files(batch, landing_path, stamped=False)
        watch_landing(store, landing_path, options, continuous=False).awaitTermination()
    unescaped_name = F.expr(files.unescape_name("source_file"))
    return build_version_log(store.snapshot()).withColumn("source_file", unescaped_name)


def compact_fact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts by arrival date, compact them, and compare file layouts before and after."""
    store = inputs.create_store(spark)
    for facts in iter_facts_by_arrival_date(inputs.read_raw_feeds(spark, folder)):
        with store.load() as load:
            append_facts(load, facts)
    before = store.snapshot()
    compact_store(store)
    after = store.snapshot()

    key = ["feed", "event_date"]
    aggregations = {
        "n_facts": "count(*)",
        "n_source_files": "count(DISTINCT source_file)",
        "min_level": "min(level)",
        "max_level": "max(level)",
    }
    old_layout = union_feeds(
        {feed: summarize_fact_layout(before, feed) for feed in FEEDS}
    )
    new_layout = union_feeds(
        {feed: summarize_fact_layout(after, feed) for feed in FEEDS}
    )
    return (
        _read_all_facts(after)
        .groupBy(*key)
        .agg(*named_columns(**aggregations))
        .join(old_layout.selectExpr(*key, "n_loads", "n_files AS files_before"), key)
        .join(new_layout.selectExpr(*key, "n_files AS files_after"), key)
        .select(*key, "n_loads", *aggregations, "files_before", "files_after")
    )


def _read_all_facts(snapshot: Snapshot) -> DataFrame:
    facts = union_feeds({feed: read_facts(snapshot, feed) for feed in FEEDS})
    return facts.selectExpr(
        "*", EVENT_DATE, f"{case_by_feed(lambda feed: feed.level)} AS level"
    )


def upsert_latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the radio rows in batches, keeping the latest version of each reading."""
    store = inputs.create_store(spark)
    radio = read_feed(spark, folder, RADIO)
    for batch_no, batch_filter in enumerate(
        build_arrival_wave_filters([radio], "line_id", 2)
    ):
        upsert_readings(store, radio.filter(batch_filter), f"wave {batch_no}")
    return read_latest_readings(store)
