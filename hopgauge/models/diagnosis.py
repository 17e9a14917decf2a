"""Root cause diagnosis for weak links. Each cause has a distinct signature in the two feeds.

weather
    Deep fades seen at both ends, or also on a neighbouring link in the same hour.
equipment_fault
    Faults, or fades at one end only, in hours not attributed to weather.
misalignment
    The receive level is persistently much lower at one end than at the other.
ageing
    The daily median level declines steadily, and the RF feed confirms the decline.
sensor_drift
    The two feeds' readings of the same port diverge.

Fades and faults are measured over the link's worst 24-hour window, and slopes over its worst week,
so healthy history does not dilute them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hopgauge.analytics.faults import IS_FAULT
from hopgauge.analytics.levels import FADE_DEPTH_DB
from hopgauge.feeds import RADIO, RF
from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.cleaning import to_facts
from hopgauge.operators.lookups import look_up, look_up_salted
from hopgauge.operators.ordered import assign_overlapping_day_blocks
from hopgauge.operators.pairing import JOIN_KEY, with_input_power
from hopgauge.operators.readings import (
    EVENT_DATE,
    LINK_KEY,
    SERIES_KEY,
    extract_link_rows,
    filter_series_rows,
)
from hopgauge.session import materialized, run_concurrently

# Maps each cause to its evidence column and the minimum value at which it is reported.
THRESHOLDS = {
    "weather": ("weather_hours", 2),
    "equipment_fault": ("fault_hours", 3),
    "misalignment": ("end_gap_db", 4.0),
    "ageing": ("decay_db_per_day", 0.2),
    "sensor_drift": ("drift_db_per_day", 0.2),
}

_MIN_HOURS_PER_DAY = 12
_TREND_DAYS = 7
_MIN_TREND_DAYS = 3
_MIN_TREND_FIT = 0.8


def compute_link_evidence(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Compute the evidence columns for every link from the raw feeds. Null means unknown."""
    hourly, offsets = run_concurrently(
        radio.sparkSession,
        lambda: materialized(_aggregate_series_hourly(radio)),
        lambda: materialized(_compute_daily_offsets(rf, radio)),
    )
    daily = (
        hourly.selectExpr("*", EVENT_DATE)
        .groupBy(*LINK_KEY, "is_end_a", *SERIES_KEY, "event_date")
        .agg(*named_columns(n_hours="count(peak)", level="median(peak)"))
    )
    trends = materialized(
        _compute_series_trends(daily.join(offsets, [*SERIES_KEY, "event_date"], "left"))
    )
    return _compute_worst_day_indicators(hourly, trends).join(
        _compute_long_term_indicators(trends), LINK_KEY
    )


def diagnose(
    evidence: DataFrame, thresholds: Mapping[str, tuple[str, float]] = THRESHOLDS
) -> DataFrame:
    """Return the links whose evidence reaches any threshold, with the most severe ``cause``.

    ``severity`` is the ratio of that evidence to its threshold. ``other_causes`` lists the
    remaining causes that reach their thresholds, in descending order of severity.
    """
    scores = ", ".join(
        f"struct({column} / {threshold} AS severity, '{cause}' AS cause)"
        for cause, (column, threshold) in thresholds.items()
    )
    findings = (
        f"sort_array(filter(array({scores}), score -> score.severity >= 1), false)"
    )
    return (
        evidence.selectExpr("*", f"{findings} AS findings")
        .filter("size(findings) > 0")
        .selectExpr(
            *LINK_KEY,
            "findings[0].cause AS cause",
            "findings[0].severity AS severity",
            "array_join(slice(findings.cause, 2, size(findings)), ',') AS other_causes",
            "n_hours",
            *(column for column, _ in thresholds.values()),
        )
    )


def _aggregate_series_hourly(radio: DataFrame) -> DataFrame:
    in_service = fields.is_in_service("failure_description")
    level = f"IF({in_service}, {fields.try_parse_level('max_rx_level')}, NULL)"
    readings = filter_series_rows(radio).selectExpr(
        *SERIES_KEY,
        f"{clock.floor_time('datetime_key', clock.HOUR)} AS datetime_key",
        f"{level} AS level",
        f"{IS_FAULT} AS is_fault",
    )
    aggregates = named_columns(
        peak="max(level)", trough="min(level)", has_fault="any(is_fault)"
    )
    return extract_link_rows(
        readings.groupBy(*SERIES_KEY, "datetime_key").agg(*aggregates)
    )


def _compute_daily_offsets(rf: DataFrame, radio: DataFrame) -> DataFrame:
    """Compute each series' daily offset: its receive level minus the input power of its ports."""
    level_cols = [RADIO.level, RF.level]
    # One repartition serves all three aggregations and avoids shuffling partial percentile state.
    return (
        with_input_power(to_facts(rf, RF), to_facts(radio, RADIO))
        .selectExpr(*JOIN_KEY, "object_address", *level_cols, EVENT_DATE)
        .repartition(*SERIES_KEY, "event_date")
        .groupBy(*JOIN_KEY, "object_address", "event_date")
        .agg(*named_columns(**{column: f"max({column})" for column in level_cols}))
        .groupBy(*SERIES_KEY, "event_date", "slot")
        .agg(
            *named_columns(
                offset="percentile_approx(max_rx_level - rf_input_power, 0.5)"
            )
        )
        .groupBy(*SERIES_KEY, "event_date")
        .agg(*named_columns(offset="avg(offset)"))
    )


def _compute_series_trends(daily: DataFrame) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(SERIES_KEY)}, is_measured"
    week_window = f"OVER ({partition_clause} ORDER BY event_date ROWS {_TREND_DAYS - 1} PRECEDING)"

    def build_slope_expr(value_expr: str) -> str:
        """Build SQL for the rolling regression slope, which is 0 if the fit is poor.

        It covers a full week of days with enough data, or all such days if there are fewer.
        """
        regr_suffix = f"({value_expr}, unix_date(event_date)) {week_window}"
        n_days = f"least(count({value_expr}) OVER ({partition_clause}), {_TREND_DAYS})"
        return f"""
            CASE WHEN is_measured AND regr_count{regr_suffix} >= greatest({n_days}, {_MIN_TREND_DAYS})
              THEN IF(regr_r2{regr_suffix} >= {_MIN_TREND_FIT}, regr_slope{regr_suffix}, 0)
            END"""

    rolling_slopes = daily.selectExpr(
        "*", f"n_hours >= {_MIN_HOURS_PER_DAY} AS is_measured"
    ).selectExpr(
        "*",
        f"0 - greatest({build_slope_expr('level')}, {build_slope_expr('level - offset')}) AS decay",
        f"abs({build_slope_expr('offset')}) AS drift",
    )
    return rolling_slopes.groupBy(*LINK_KEY, "is_end_a", *SERIES_KEY).agg(
        *named_columns(
            weight="sum(n_hours)",
            usual_peak="percentile_approx(level, 0.5)",
            decay="max(decay)",
            drift="max(drift)",
        )
    )


def _compute_long_term_indicators(trends: DataFrame) -> DataFrame:
    def build_baseline_expr(end_condition: str) -> str:
        filter_clause = (
            f"FILTER (WHERE {end_condition} AND weight >= {_MIN_HOURS_PER_DAY})"
        )
        return f"(max(struct(weight, usual_peak)) {filter_clause}).usual_peak"

    return trends.groupBy(*LINK_KEY).agg(
        *named_columns(
            end_gap_db=f"abs({build_baseline_expr('is_end_a')} - {build_baseline_expr('NOT is_end_a')})",
            decay_db_per_day="max(decay)",
            drift_db_per_day="max(drift)",
        )
    )


def _compute_worst_day_indicators(hourly: DataFrame, trends: DataFrame) -> DataFrame:
    is_fading = f"coalesce(usual_peak - trough >= {FADE_DEPTH_DB}, false)"
    n_fading_ends = (
        f"int(any({is_fading} AND is_end_a)) + int(any({is_fading} AND NOT is_end_a))"
    )
    link_hours = (
        look_up_salted(
            hourly, trends.select(*SERIES_KEY, "usual_peak"), SERIES_KEY, "datetime_key"
        )
        .groupBy(*LINK_KEY, "datetime_key")
        .agg(*named_columns(n_fading_ends=n_fading_ends, has_fault="any(has_fault)"))
    )
    # Count fading links per terminal to detect fading neighbours without a link-to-link self-join.
    terminal_fades = (
        link_hours.filter("n_fading_ends > 0")
        .selectExpr("datetime_key", "explode(array(tid_a, tid_b)) AS tid")
        .groupBy("datetime_key", "tid")
        .agg(*named_columns(is_wet="count(*) > 1"))
    )
    for end_col in LINK_KEY:
        end_fades = terminal_fades.toDF("datetime_key", end_col, f"{end_col}_wet")
        link_hours = look_up(link_hours, end_fades, ["datetime_key", end_col], "left")
    is_weather = (
        "(n_fading_ends = 2 OR n_fading_ends = 1 AND (tid_a_wet OR tid_b_wet) <=> true)"
    )
    is_fault = f"(has_fault OR n_fading_ends > 0) AND NOT {is_weather}"
    epoch_hour = clock.to_epoch_hours("datetime_key")
    day_window = f"OVER (PARTITION BY {', '.join(LINK_KEY)}, block ORDER BY {epoch_hour} RANGE 23 PRECEDING)"
    return (
        assign_overlapping_day_blocks(link_hours, look_back=23 * clock.HOUR)
        .selectExpr(
            "*",
            f"count_if({is_weather}) {day_window} AS n_wet",
            f"count_if({is_fault}) {day_window} AS n_faulty",
        )
        .filter("is_own")
        .groupBy(*LINK_KEY)
        .agg(
            *named_columns(
                n_hours="count(*)",
                weather_hours="max(n_wet)",
                fault_hours="max(n_faulty)",
            )
        )
    )
