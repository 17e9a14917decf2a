"""Queries that replay the feed tables through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgauge.queries import inputs
from hopgauge.session import new_scratch_path
from hopgauge.sources.tables import read_feed
from hopgauge.streaming import alarms, pairs, ports
from hopgauge.streaming.row_jobs import StreamingJob


def stream_join_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Join the feeds incrementally, even if one side arrives days after the other."""
    return _replay_stream(spark, folder, pairs.PAIRING_JOB)


def stream_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the hourly rollup incrementally, updating past hours for late-arriving rows."""
    return _replay_stream(spark, folder, pairs.HOURLY_ROLLUP_JOB)


def stream_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate RF readings, dropping resent copies and keeping corrections."""
    return _replay_stream(spark, folder, ports.DEDUPLICATION_JOB)


def stream_latest_input_power(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status table with the latest input power for each RF port."""
    return _replay_stream(spark, folder, ports.LATEST_INPUT_POWER_JOB)


def stream_low_power_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain one alarm per element and incident of input power below -70 dBm."""
    return _replay_stream(spark, folder, alarms.LOW_POWER_ALARMS_JOB)


def stream_silent_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Track the elements that have not reported on a feed for over an hour."""
    return _replay_stream(spark, folder, alarms.SILENT_ELEMENTS_JOB)


def stream_sliding_failure_share(spark: SparkSession, folder: str) -> DataFrame:
    """Track each element type's failure rate over a one-hour window that slides every 15 minutes."""
    return _replay_stream(spark, folder, alarms.SLIDING_FAILURE_RATE_JOB)


def _replay_stream(spark: SparkSession, folder: str, job: StreamingJob) -> DataFrame:
    store = inputs.create_store(spark)
    raw_by_feed = {feed: read_feed(spark, folder, feed) for feed in job.feeds}
    job.replay(store, new_scratch_path(spark, "inbox"), raw_by_feed)
    return store.read(job.table)
