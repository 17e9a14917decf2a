"""Data quality queries on the completeness and consistency of the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgauge.analytics import feed_audit, inventory, matching, settling
from hopgauge.feeds import RADIO, RF
from hopgauge.operators.readings import union_feeds
from hopgauge.queries import inputs


def feed_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each feed's filter keeps and drops per element type, including warnings."""
    return feed_audit.audit_feed_filters(
        union_feeds(inputs.read_raw_feeds(spark, folder))
    )


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing, padded, malformed and distinct values of every raw field."""
    raw = inputs.read_raw_feeds(spark, folder)
    return union_feeds(
        {feed: feed_audit.profile_columns(raw[feed], feed) for feed in raw}
    )


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the arrival latency of readings to determine when a day's rollup is stable."""
    return feed_audit.arrival_lateness(
        union_feeds(inputs.read_raw_feeds(spark, folder))
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List the 15-minute intervals in which a monitored address reported no data."""
    return feed_audit.reporting_gaps(union_feeds(inputs.read_raw_feeds(spark, folder)))


def unmatched_facts(spark: SparkSession, folder: str) -> DataFrame:
    """List facts left out of the rollups for having no match in the other feed, with the reason."""
    return matching.unmatched_facts(*inputs.read_rf_and_radio_facts(spark, folder))


def join_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the join coverage between the two feeds per element and day."""
    return matching.compute_daily_coverage(
        *inputs.read_rf_and_radio_facts(spark, folder)
    )


def port_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find the slots that fail to join because the feeds decode different ports for them."""
    return matching.find_port_mismatches(*inputs.read_rf_and_radio_facts(spark, folder))


def match_nearest_time(spark: SparkSession, folder: str) -> DataFrame:
    """Match each RF fact to the radio fact nearest in time, to tolerate clock skew."""
    return matching.match_nearest_time(*inputs.read_rf_and_radio_facts(spark, folder))


def element_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find elements whose type differs between the feeds, which the rollups would not reveal."""
    raw = inputs.read_raw_feeds(spark, folder)
    return inventory.find_type_conflicts(raw[RF], raw[RADIO])


def far_end_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find ports whose joined readings report different far ends, which may indicate two links."""
    return inventory.far_end_conflicts(*inputs.read_rf_and_radio_facts(spark, folder))


def alias_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map misspelt aliases, whose rows miss their element's rollup, to the canonical spelling."""
    return inventory.find_alias_variants(
        union_feeds(inputs.read_raw_feeds(spark, folder))
    )


def rollup_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each hourly rollup row stabilised and how far earlier versions overstated it."""
    return settling.compute_hourly_revisions(
        *inputs.read_rf_and_radio_facts(spark, folder)
    )
