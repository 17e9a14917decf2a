"""Queries on network inventory and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgauge.analytics import inventory, sketches, topology
from hopgauge.feeds import RADIO, RF
from hopgauge.operators.readings import union_feeds
from hopgauge.queries import inputs
from hopgauge.sources.tables import read_feed


def element_directory(spark: SparkSession, folder: str) -> DataFrame:
    """List every network element with its surrogate key and when it was seen."""
    return inventory.element_directory(
        union_feeds(inputs.read_raw_feeds(spark, folder))
    )


def element_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store each element's equipment type history (SCD Type 2) to trace upgrades and rollbacks."""
    store = inputs.create_store(spark)
    with store.load() as load:
        load.replace(
            inventory.TYPE_HISTORY,
            inventory.build_type_history(read_feed(spark, folder, RF)),
        )
    return store.read(inventory.TYPE_HISTORY)


def far_end_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List every change in the far end reported by an RF port."""
    return inventory.far_end_changes(read_feed(spark, folder, RF))


def approx_active_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the active RF ports per day, week and month from stored daily sketches."""
    store = inputs.create_store(spark)
    with store.load() as load:
        sketches.upsert_port_sketches(load, inputs.read_input_powers(spark, folder))
    return sketches.estimate_active_ports(store.read(sketches.PORT_SKETCHES))


def link_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the radio links and flag those monitored from only one end."""
    return topology.link_inventory(read_feed(spark, folder, RADIO))


def network_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each terminal to its connected component (island)."""
    return topology.find_islands(_read_terminal_graph(spark, folder))


def hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each terminal's shortest path to the hub of its connected component."""
    return topology.compute_hops_from_hub(_read_terminal_graph(spark, folder))


def spur_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Find the terminals without ring protection, and where their spur joins the core."""
    return topology.classify_spur_terminals(_read_terminal_graph(spark, folder))


def single_link_failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find links that are single points of failure and count the terminals that depend on each."""
    return topology.find_critical_links(_read_terminal_graph(spark, folder))


def hub_reachability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count per day how often faults isolated a terminal from its hub or a ring protected it."""
    return topology.compute_hub_reachability(read_feed(spark, folder, RADIO))


def fade_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster adjacent links that fade in the same hour, to tell weather from isolated faults."""
    return topology.fade_clusters(inputs.levels(spark, folder))


def _read_terminal_graph(spark: SparkSession, folder: str) -> DataFrame:
    return topology.build_terminal_graph(read_feed(spark, folder, RADIO))
