"""Queries on signal levels, deviations and faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopgauge.analytics import deviation, faults, levels, sketches
from hopgauge.feeds import RADIO
from hopgauge.operators.rollups import rollup_daily, rollup_hourly
from hopgauge.queries import inputs
from hopgauge.sources.tables import read_feed


def worst_deviation_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten elements by signal level deviation per day and element type."""
    return deviation.rank_elements_by_deviation(
        rollup_daily(inputs.read_peak_levels(spark, folder))
    )


def deviation_breach_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes where an element's deviation exceeds 3 dB for three or more consecutive hours."""
    return deviation.find_breach_episodes(
        rollup_hourly(inputs.read_peak_levels(spark, folder))
    )


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the day-over-day change in each element's peak levels and deviation."""
    return deviation.compute_day_over_day_changes(
        rollup_daily(inputs.read_peak_levels(spark, folder))
    )


def fade_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals where a link end's receive level is 10 dB or more below its normal level."""
    return levels.fade_events(inputs.levels(spark, folder))


def link_fade_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fade margin each link end needs to cover 90%, 99% and 100% of its readings."""
    return levels.compute_fade_margins(inputs.levels(spark, folder))


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate receive levels across gaps of up to 75 minutes, for charts and models."""
    return levels.fill_short_gaps(inputs.levels(spark, folder))


def level_baseline_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag receive levels that are outliers against the link end's trailing 24-hour baseline."""
    return levels.find_baseline_anomalies(inputs.levels(spark, folder))


def level_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monthly linear trend to each link end's receive level to detect gradual degradation."""
    return levels.compute_monthly_trend(inputs.levels(spark, folder))


def link_direction_asymmetry(spark: SparkSession, folder: str) -> DataFrame:
    """Compare receive levels at both ends of each link; asymmetry suggests a faulty end."""
    return levels.compute_direction_asymmetry(read_feed(spark, folder, RADIO))


def input_power_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative distribution of input power per element type, for margin planning."""
    return levels.compute_power_distribution(inputs.read_input_powers(spark, folder))


def approx_input_power_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate four percentiles of input power per day and element type."""
    return sketches.estimate_power_percentiles(inputs.read_input_powers(spark, folder))


def availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each element's daily availability as the fault-free fraction of reported periods."""
    return faults.compute_daily_availability(read_feed(spark, folder, RADIO))


def outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each link end's faults into outages, with the initial cause and time to repair."""
    return faults.outage_episodes(read_feed(spark, folder, RADIO))


def failure_cause_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each element type's fault causes by the number of readings lost."""
    return faults.rank_fault_causes(read_feed(spark, folder, RADIO))


def frequent_failing_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate in a single pass which elements account for a significant share of all faults."""
    return sketches.find_frequently_failing_elements(read_feed(spark, folder, RADIO))
