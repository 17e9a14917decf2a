"""Streaming jobs that deduplicate RF port readings and track each port's latest status."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.feeds import RF
from hopgauge.functions import fields, named_columns
from hopgauge.operators.lookups import prefilter_by_keys
from hopgauge.operators.readings import ELEMENT_TYPE, SERIES_KEY, extract_input_powers
from hopgauge.plans.merging import (
    collect_distinct_dates,
    collect_distinct_hours,
    upsert,
)
from hopgauge.session import cached
from hopgauge.store import Load, Table
from hopgauge.streaming.row_jobs import StreamingJob

DISTINCT_READINGS_TABLE = Table(
    "distinct_rf_readings",
    {
        "ne_alias": "string",
        "object_address": "string",
        "datetime_key": "timestamp_ntz",
        "rf_input_power": "double",
    },
    "datetime_key",
    by_hour=True,
)

PORT_STATUS_TABLE = Table(
    "port_status",
    {
        "ne_alias": "string",
        "object_address": "string",
        "datetime_key": "timestamp_ntz",
        "line_id": "bigint",
        "rf_input_power": "double",
        "ne_type": "string",
        "far_end_tid": "string",
        "n_readings": "bigint",
    },
)


def _select_port_readings(rf: DataFrame) -> DataFrame:
    return extract_input_powers(rf.filter(fields.is_non_empty(*SERIES_KEY)))


def reading_identities(rf: DataFrame) -> DataFrame:
    """Select the deduplication key. A corrected power value counts as a new reading."""
    return _select_port_readings(rf).selectExpr(
        *SERIES_KEY, "datetime_key", "level_dbm AS rf_input_power"
    )


def append_first_occurrences(load: Load, batch: DataFrame) -> None:
    """Append readings not already in the table. Duplicates can only occur in the same hour."""
    with cached(batch):
        dates = collect_distinct_dates(batch, "datetime_key")
        hours = collect_distinct_hours(batch, "datetime_key")
        existing_df = load.read(DISTINCT_READINGS_TABLE, dates, hours)
        candidates_df = prefilter_by_keys(
            existing_df, batch, batch.count(), [*SERIES_KEY, "datetime_key"]
        )
        load.append(
            DISTINCT_READINGS_TABLE,
            batch.distinct().join(candidates_df, batch.columns, "left_anti"),
        )


def newest_per_port(rf: DataFrame) -> DataFrame:
    """Return each port's latest reading by event time, along with its reading count."""
    latest_expr = f"""max(struct(
        datetime_key, arrived_at, line_id, level_dbm AS rf_input_power, {ELEMENT_TYPE},
        {fields.empty_to_null("far_end_tid")} AS far_end_tid))"""
    ports_df = (
        _select_port_readings(rf)
        .groupBy(*SERIES_KEY)
        .agg(*named_columns(newest=latest_expr, n_readings="count(*)"))
    )
    return ports_df.selectExpr(*SERIES_KEY, "newest.*", "n_readings")


def update_port_status(load: Load, changed: DataFrame) -> None:
    """Upsert the status of the ports that changed in a batch."""
    upsert(load, PORT_STATUS_TABLE, changed, SERIES_KEY)


DEDUPLICATION_JOB = StreamingJob(
    DISTINCT_READINGS_TABLE, (RF,), reading_identities, append_first_occurrences
)
LATEST_INPUT_POWER_JOB = StreamingJob(
    PORT_STATUS_TABLE, (RF,), newest_per_port, update_port_status
)
