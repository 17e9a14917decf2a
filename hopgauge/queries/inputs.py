"""Inputs and working folders shared by several queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hopgauge.feeds import FEEDS, RADIO, RF, Feed
from hopgauge.operators.cleaning import to_facts
from hopgauge.operators.deliveries import check_headers, route_feed
from hopgauge.operators.pairing import join_peak_levels
from hopgauge.operators.readings import extract_input_powers, extract_receive_levels
from hopgauge.session import new_scratch_path
from hopgauge.sources.replay import restore_files
from hopgauge.sources.tables import read_feed, read_landing_files
from hopgauge.store import Store

# Start of the last day in the input tables. Queries hold it out as late-arriving or test data.
LAST_DAY = datetime(2024, 3, 11)


def read_raw_feeds(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    """Read the raw table of each feed."""
    return {feed: read_feed(spark, folder, feed) for feed in FEEDS}


def read_rf_and_radio_facts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read both raw feeds and clean them into facts on the fly."""
    raw = read_raw_feeds(spark, folder)
    return to_facts(raw[RF], RF), to_facts(raw[RADIO], RADIO)


def read_peak_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the joined RF and radio peak levels from which rollups are built."""
    return join_peak_levels(*read_rf_and_radio_facts(spark, folder))


def levels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the receive level time series from the radio feed."""
    return extract_receive_levels(read_feed(spark, folder, RADIO))


def read_input_powers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid input power readings from the RF feed."""
    return extract_input_powers(read_feed(spark, folder, RF))


def read_checked_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived deliveries of both feeds and validate their headers."""
    return check_headers(route_feed(read_landing_files(spark, folder)))


def restore_landing_folder(spark: SparkSession, folder: str) -> str:
    """Restore all archived deliveries as files in a new landing folder and return its path."""
    landing_path = new_scratch_path(spark, "landing")
    restore_files(read_landing_files(spark, folder), landing_path)
    return landing_path


def create_store(spark: SparkSession) -> Store:
    """Create an empty store at a new scratch path."""
    return Store(spark, new_scratch_path(spark, "store"))
