"""Streaming alerts for the operations centre: low power, silent elements and failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.feeds import FEEDS, RADIO, RF
from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.readings import (
    ELEMENT_TYPE,
    extract_input_powers,
    filter_valid_timestamps,
)
from hopgauge.operators.spans import to_spans, merge_spans, split_at_midnight
from hopgauge.plans.merging import collect_distinct_dates, merge_by_date, upsert
from hopgauge.session import cached
from hopgauge.store import Load, Table
from hopgauge.streaming.row_jobs import StreamingJob

LOW_POWER_THRESHOLD_DBM = -70
ALARM_GAP_SECONDS = 30 * clock.MINUTE
SILENCE_THRESHOLD_SECONDS = clock.HOUR
WINDOW_SECONDS = clock.HOUR
SLIDE_SECONDS = clock.QUARTER_HOUR

ALARMS_TABLE = Table(
    "low_power_alarms",
    {
        "ne_alias": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "n_readings": "bigint",
        "min_power": "double",
    },
    "ended_at",
)

_LAST_SEEN_SCHEMA = {
    "feed": "string",
    "ne_alias": "string",
    "last_seen": "timestamp_ntz",
}
LAST_SEEN_TABLE = Table("last_seen", _LAST_SEEN_SCHEMA)
SILENT_ELEMENTS_TABLE = Table(
    "silent_elements", _LAST_SEEN_SCHEMA | {"silent_seconds": "bigint"}
)

FAILURE_RATES_TABLE = Table(
    "failure_shares",
    {
        "span_start": "timestamp_ntz",
        "ne_type": "string",
        "n_rows": "bigint",
        "n_failed": "bigint",
        "failed_share": "double",
    },
    "span_start",
)

_ALARM_AGGREGATIONS = {"n_readings": "sum", "min_power": "min"}


def low_readings(rf: DataFrame) -> DataFrame:
    """Return readings with a non-empty element alias and input power below the threshold."""
    low_power_df = extract_input_powers(rf).filter(
        f"level_dbm < {LOW_POWER_THRESHOLD_DBM} AND {fields.is_non_empty('ne_alias')}"
    )
    return low_power_df.select("ne_alias", "datetime_key", "level_dbm")


def merge_alarms(load: Load, low: DataFrame) -> None:
    """Sessionize low-power readings into alarms, creating, extending or merging them as needed."""
    with cached(low):
        dates = collect_distinct_dates(low, "datetime_key")
        if not dates:
            return
        dates |= _find_candidate_alarm_partitions(load, dates)
        per_timestamp_df = low.groupBy("ne_alias", "datetime_key").agg(
            *named_columns(n_readings="count(*)", min_power="min(level_dbm)")
        )
        existing_df = split_at_midnight(
            load.read(ALARMS_TABLE, dates), ["ne_alias"], **_ALARM_AGGREGATIONS
        )
        spans_df = existing_df.unionByName(
            to_spans(per_timestamp_df, ["ne_alias"], *_ALARM_AGGREGATIONS)
        )
        alarms_df = merge_spans(
            spans_df, ["ne_alias"], ALARM_GAP_SECONDS, **_ALARM_AGGREGATIONS
        )
        load.replace(ALARMS_TABLE, alarms_df, dates)


def _find_candidate_alarm_partitions(load: Load, dates: set[str]) -> set[str]:
    """Return the partitions with an alarm that a reading on one of ``dates`` could belong to."""
    stored_dates = load.dates(ALARMS_TABLE)
    if not stored_dates:
        return set()
    previous_date = max(
        (date for date in stored_dates if date < min(dates)), default=""
    )
    lower_bound = clock.to_date(clock.add_seconds("started_at", -ALARM_GAP_SECONDS))
    upper_bound = clock.to_date(clock.add_seconds("ended_at", ALARM_GAP_SECONDS))
    date_literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    candidates_df = load.read(
        ALARMS_TABLE, {date for date in stored_dates if date >= previous_date}
    )
    overlapping_df = candidates_df.filter(
        f"exists(array({date_literals}), day -> {lower_bound} <= day AND day <= {upper_bound})"
    )
    return collect_distinct_dates(overlapping_df, "ended_at")


def last_signs_of_life(rows: DataFrame) -> DataFrame:
    """Return the last-seen timestamp for each feed and element."""
    valid_df = filter_valid_timestamps(rows.filter(fields.is_non_empty("ne_alias")))
    return valid_df.groupBy("feed", "ne_alias").agg(
        *named_columns(last_seen="max(datetime_key)")
    )


def list_silent_elements(load: Load, changed: DataFrame) -> None:
    """Recompute silent elements against the latest event time overall, not the wall clock."""
    last_seen_df = upsert(load, LAST_SEEN_TABLE, changed, ["feed", "ne_alias"]).read()
    last_seen_seconds = clock.to_epoch_seconds("last_seen")
    max_event_seconds = last_seen_df.selectExpr(
        f"coalesce(max({last_seen_seconds}), 0)"
    ).first()[0]
    silence_df = last_seen_df.selectExpr(
        "*", f"{max_event_seconds}L - {last_seen_seconds} AS silent_seconds"
    )
    load.replace(
        SILENT_ELEMENTS_TABLE,
        silence_df.filter(f"silent_seconds > {SILENCE_THRESHOLD_SECONDS}"),
    )


def fault_flags(radio: DataFrame) -> DataFrame:
    """Select the 15-minute bucket, element type and failure flag of rows with a valid timestamp."""
    return filter_valid_timestamps(radio).selectExpr(
        f"{clock.floor_time('datetime_key', SLIDE_SECONDS)} AS period",
        ELEMENT_TYPE,
        f"{fields.is_fault('failure_description')} AS is_failed",
    )


def add_to_sliding_spans(load: Load, flags: DataFrame) -> None:
    """Add a batch to the sliding window counts, pre-aggregating to avoid exploding raw rows."""
    period_counts_df = flags.groupBy("period", "ne_type").agg(
        *named_columns(n_rows="count(*)", n_failed="count_if(is_failed)")
    )
    offset_expr = f"explode(sequence(0, {WINDOW_SECONDS - SLIDE_SECONDS}, {SLIDE_SECONDS})) AS offset"
    window_counts_df = period_counts_df.selectExpr("*", offset_expr).selectExpr(
        f"{clock.add_seconds('period', '-offset')} AS span_start",
        "ne_type",
        "n_rows",
        "n_failed",
    )
    merge_by_date(load, FAILURE_RATES_TABLE, window_counts_df, _aggregate_window_counts)


def _aggregate_window_counts(spans: DataFrame) -> DataFrame:
    return spans.groupBy("span_start", "ne_type").agg(
        *named_columns(
            n_rows="sum(n_rows)",
            n_failed="sum(n_failed)",
            failed_share="sum(n_failed) / sum(n_rows)",
        )
    )


LOW_POWER_ALARMS_JOB = StreamingJob(ALARMS_TABLE, (RF,), low_readings, merge_alarms)
SILENT_ELEMENTS_JOB = StreamingJob(
    SILENT_ELEMENTS_TABLE, FEEDS, last_signs_of_life, list_silent_elements
)
SLIDING_FAILURE_RATE_JOB = StreamingJob(
    FAILURE_RATES_TABLE, (RADIO,), fault_flags, add_to_sliding_spans
)
