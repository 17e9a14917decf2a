"""Fault analyses on the raw radio feed, since fault rows are excluded from the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.ordered import with_cumulative_aggregates
from hopgauge.operators.readings import (
    ELEMENT_TYPE,
    EVENT_DATE,
    SERIES_KEY,
    filter_series_rows,
)

IS_FAULT = fields.is_fault("failure_description")


def compute_daily_availability(radio: DataFrame) -> DataFrame:
    """Compute the fraction of reported periods without any fault, per element and day."""
    return (
        filter_series_rows(radio)
        .groupBy(*SERIES_KEY, "datetime_key")
        .agg(*named_columns(is_failed=f"any({IS_FAULT})"))
        .selectExpr("*", EVENT_DATE)
        .groupBy("event_date", "ne_alias")
        .agg(
            *named_columns(
                n_periods="count(*)",
                n_failed="count_if(is_failed)",
                availability="count_if(NOT is_failed) / count(*)",
                n_addresses_hit="count(DISTINCT IF(is_failed, object_address, NULL))",
            )
        )
    )


def outage_episodes(radio: DataFrame) -> DataFrame:
    """Find runs of failed periods per series, with their first cause and time to repair.

    A reporting gap does not end an outage, so failed periods are grouped by the timestamp of the
    next fault-free period.
    """
    first_fault = f"min(struct(line_id, failure_description)) FILTER (WHERE {IS_FAULT})"
    periods = (
        filter_series_rows(radio)
        .groupBy(*SERIES_KEY, "datetime_key")
        .agg(*named_columns(cause=f"({first_fault}).failure_description"))
        .selectExpr("*", f"-{clock.to_epoch_seconds('datetime_key')} AS backwards")
    )
    periods_with_recovery = with_cumulative_aggregates(
        periods,
        SERIES_KEY,
        ["backwards"],
        block=f"backwards DIV {clock.DAY}",
        aggregates={"recovered_at": ("min", "IF(cause IS NULL, datetime_key, NULL)")},
    )
    return (
        periods_with_recovery.filter("cause IS NOT NULL")
        .groupBy(*SERIES_KEY, "recovered_at")
        .agg(
            *named_columns(
                started_at="min(datetime_key)",
                n_periods="count(*)",
                first_cause="min_by(cause, datetime_key)",
            )
        )
        .selectExpr(
            "* EXCEPT (recovered_at)",
            "recovered_at",
            f"{clock.seconds_between('started_at', 'recovered_at')} AS repair_seconds",
        )
    )


def rank_fault_causes(radio: DataFrame) -> DataFrame:
    """Rank fault descriptions by frequency per element type, with their cumulative share.

    Descriptions are free text with potentially high cardinality, so the ranking is distributed too.
    """
    normalized_cause = fields.ascii_lower("failure_description")
    cause_counts = (
        radio.filter(IS_FAULT)
        .selectExpr(ELEMENT_TYPE, f"{normalized_cause} AS cause", "ne_alias")
        .groupBy("ne_type", "cause")
        .agg(
            *named_columns(
                n_rows="count(*)", n_elements="count(DISTINCT nullif(ne_alias, ''))"
            )
        )
    )
    ranked = with_cumulative_aggregates(
        cause_counts.selectExpr("*", "-n_rows AS rarity"),
        ["ne_type"],
        ["rarity", "cause"],
        block=None,
        aggregates={"n_causes_above": ("sum", "1L"), "n_rows_above": ("sum", "n_rows")},
        totals={"n_all": "n_rows_above"},
    )
    return ranked.selectExpr(
        *cause_counts.columns,
        "int(coalesce(n_causes_above, 0) + 1) AS rank_no",
        "(coalesce(n_rows_above, 0) + n_rows) / n_all AS cumulative_share",
    )
