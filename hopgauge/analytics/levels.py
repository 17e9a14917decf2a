"""Time series analyses of signal levels. ``levels`` is the output of ``extract_receive_levels``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.feeds import RADIO
from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.ordered import (
    assign_overlapping_day_blocks,
    with_cumulative_aggregates,
)
from hopgauge.operators.readings import (
    ELEMENT_TYPE,
    EVENT_DATE,
    LINK_KEY,
    SERIES_KEY,
    extract_measurements,
    extract_link_rows,
    quantiles_db,
    with_fade_depth,
)
from hopgauge.operators.spans import to_spans, merge_spans

FADE_DEPTH_DB = 10
MIN_BASELINE_READINGS = 24
MIN_BASELINE_SPREAD_DB = 0.5
MIN_TREND_READINGS = 96
_FLAT_SLOPE_TOLERANCE = 1e-9


def fade_events(levels: DataFrame, depth_db: float = FADE_DEPTH_DB) -> DataFrame:
    """Find intervals in which a series is at least ``depth_db`` below its normal level."""
    faded = with_fade_depth(levels).filter(f"depth >= {depth_db}")
    spans = to_spans(
        faded, SERIES_KEY, "1L AS n_readings", "normal_level", "level_dbm AS min_level"
    )
    return merge_spans(
        spans,
        SERIES_KEY,
        clock.QUARTER_HOUR,
        n_readings="sum",
        normal_level="max",
        min_level="min",
    )


def compute_fade_margins(levels: DataFrame) -> DataFrame:
    """Compute the dB margins below a series' median that cover 90%, 99% and 100% of readings."""
    tail_percentiles = {"p10": 10, "p1": 1, "p0": 0}
    quantiles = quantiles_db(
        levels,
        SERIES_KEY,
        "level_dbm",
        list(tail_percentiles),
        normal_level=50,
        **tail_percentiles,
    )
    margins = {"margin_90_db": "p10", "margin_99_db": "p1", "margin_100_db": "p0"}
    return quantiles.selectExpr(
        *SERIES_KEY,
        "n_readings",
        "normal_level",
        *(
            f"normal_level - {percentile} AS {name}"
            for name, percentile in margins.items()
        ),
    )


def fill_short_gaps(levels: DataFrame, max_gap: int = 75 * clock.MINUTE) -> DataFrame:
    """Add linearly interpolated quarter-hour readings in gaps of at most ``max_gap`` seconds."""
    step = clock.QUARTER_HOUR
    window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, block ORDER BY datetime_key)"
    segments = assign_overlapping_day_blocks(levels, look_back=max_gap).selectExpr(
        "*",
        f"{clock.to_epoch_seconds('datetime_key')} AS t1",
        f"{clock.to_epoch_seconds(f'lag(datetime_key) {window}')} AS t0",
        f"lag(level_dbm) {window} AS level0",
    )
    first_grid_time = f"t0 - pmod(t0, {step}) + {step}"
    output_times = f"""IF(t1 - t0 <= {max_gap} AND {first_grid_time} < t1,
                   array_append(sequence({first_grid_time}, t1 - 1, {step}), t1),
                   array(t1))"""
    interpolated_level = "level0 + (level_dbm - level0) * (t - t0) / (t1 - t0)"
    return (
        segments.filter("is_own")
        .selectExpr("*", f"explode({output_times}) AS t")
        .selectExpr(
            *SERIES_KEY,
            f"{clock.from_epoch_seconds('t')} AS datetime_key",
            f"IF(t < t1, {interpolated_level}, level_dbm) AS level_dbm",
            "t < t1 AS is_filled",
        )
    )


def with_baseline(levels: DataFrame) -> DataFrame:
    """Add ``n_baseline``, ``baseline_mean`` and ``baseline_spread`` over the previous 24 hours.

    The window is split into the current day up to the reading's time of day, and the previous day
    from that time on. Both parts are running aggregates, so the cost per reading does not grow with
    the sampling rate as it would in a sliding frame. Each partition holds two days of one series.
    """
    event_date = clock.to_date("datetime_key")
    replicated = levels.selectExpr(
        "*",
        f"datetime_key - {clock.floor_time('datetime_key', clock.DAY)} AS _clock",
        f"stack(2, {event_date}, true, date_add({event_date}, 1), false) AS (_block, _is_own)",
    )
    partition_by = f"PARTITION BY {', '.join(SERIES_KEY)}, _block"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def build_moment_exprs(suffix: int, condition: str, order_by: str) -> list[str]:
        windowed_levels = f"(IF({condition}, level_dbm, NULL)) OVER ({partition_by} ORDER BY {order_by} {frame})"
        return [
            f"count{windowed_levels} AS n{suffix}",
            f"coalesce(avg{windowed_levels}, 0) AS mean{suffix}",
            f"coalesce(var_pop{windowed_levels}, 0) AS var{suffix}",
        ]

    partial_stats = replicated.selectExpr(
        "*",
        *build_moment_exprs(1, "_is_own", "_clock"),
        *build_moment_exprs(2, "NOT _is_own", "_clock DESC, _is_own"),
    )
    sum_of_squares = (
        "n1 * var1 + n2 * var2 + try_divide(n1 * n2, n1 + n2) * pow(mean1 - mean2, 2)"
    )
    stddev = f"sqrt(try_divide({sum_of_squares}, n1 + n2 - 1))"
    return partial_stats.filter("_is_own").selectExpr(
        *levels.columns,
        "n1 + n2 AS n_baseline",
        "try_divide(n1 * mean1 + n2 * mean2, n1 + n2) AS baseline_mean",
        f"greatest({stddev}, {MIN_BASELINE_SPREAD_DB}D) AS baseline_spread",
    )


def find_baseline_anomalies(levels: DataFrame, max_score: float = 4) -> DataFrame:
    """Find readings whose absolute z-score against the previous 24 hours exceeds ``max_score``."""
    return (
        with_baseline(levels)
        .filter(f"n_baseline >= {MIN_BASELINE_READINGS}")
        .selectExpr("*", "(level_dbm - baseline_mean) / baseline_spread AS score")
        .filter(f"{fields.round_float_error('abs(score)')} > {max_score}")
    )


def compute_monthly_trend(levels: DataFrame) -> DataFrame:
    """Fit a least-squares trend of level over time per series and month, to detect degradation."""
    event_date = clock.to_date("datetime_key")
    month_start = f"date_sub({event_date}, day({event_date}) - 1)"
    elapsed_seconds = clock.seconds_between(
        f"CAST({month_start} AS TIMESTAMP_NTZ)", "datetime_key"
    )
    fitted = (
        levels.selectExpr(
            "*",
            f"{month_start} AS month_start",
            f"{elapsed_seconds} / {clock.DAY} AS days",
        )
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            *named_columns(
                n_readings="count(*)",
                mean_level="avg(level_dbm)",
                slope="regr_slope(level_dbm, days)",
                days_past_mean="max(days) - avg(days)",
            )
        )
    )
    return fitted.filter(f"n_readings >= {MIN_TREND_READINGS}").selectExpr(
        "* EXCEPT (slope, days_past_mean)",
        f"IF(abs(slope) < {_FLAT_SLOPE_TOLERANCE}, 0D, slope) AS slope_db_per_day",
        "mean_level + slope * days_past_mean AS fitted_last",
    )


def compute_direction_asymmetry(radio: DataFrame) -> DataFrame:
    """Compute the difference in simultaneous receive levels between a link's two ends, per day."""
    return (
        extract_link_rows(extract_measurements(radio, RADIO))
        .groupBy(*LINK_KEY, "datetime_key")
        .agg(
            *named_columns(
                level_a="max(level_dbm) FILTER (WHERE is_end_a)",
                level_b="max(level_dbm) FILTER (WHERE NOT is_end_a)",
            )
        )
        .filter("level_a IS NOT NULL AND level_b IS NOT NULL")
        .selectExpr("*", EVENT_DATE)
        .groupBy(*LINK_KEY, "event_date")
        .agg(
            *named_columns(
                n_times="count(*)",
                mean_level_a="avg(level_a)",
                mean_level_b="avg(level_b)",
                mean_gap="avg(abs(level_a - level_b))",
                max_gap="max(abs(level_a - level_b))",
            )
        )
    )


def compute_power_distribution(powers: DataFrame) -> DataFrame:
    """Compute the CDF of the output of ``extract_input_powers`` per element type, in 1 dB bins."""
    histogram = (
        powers.selectExpr(ELEMENT_TYPE, "floor(level_dbm) AS bin_dbm")
        .groupBy("ne_type", "bin_dbm")
        .agg(*named_columns(n_readings="count(*)"))
    )
    cumulative_counts = with_cumulative_aggregates(
        histogram,
        ["ne_type"],
        ["bin_dbm"],
        block="bin_dbm DIV 10000",
        aggregates={"n_below": ("sum", "n_readings")},
        totals={"n_all": "n_below"},
    )
    cumulative_share = "(coalesce(n_below, 0) + n_readings) / n_all"
    return cumulative_counts.selectExpr(
        *histogram.columns, f"{cumulative_share} AS cumulative_share"
    )
