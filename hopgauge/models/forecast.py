"""A day-ahead forecast of each link end's hourly peak receive level.

The forecast is a level plus a daily seasonal component. The level is an exponentially weighted
average of daily medians, so it tracks ageing. The seasonal component is the median, over all days,
of each hour's deviation from its daily median, so it captures a recurring dip but is robust to a
single day of rain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hopgauge.functions import clock, fields, named_columns
from hopgauge.operators.readings import SERIES_KEY
from hopgauge.session import materialized

MIN_PEAKS = 24

_HOURS_PER_DAY = 24
_PREVIOUS_DAY_WEIGHT = 0.3
_SEASONAL_SHRINKAGE_DAYS = (
    0.5  # Shrinks seasonality towards zero when history is short.
)


def forecast_next_day(levels: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the 24 hours from ``cutoff`` for each series with enough history.

    ``cutoff`` must be on the hour. Each row has ``forecast_dbm``, the observed peak ``actual_dbm``
    where known, and the last peak before the cutoff as the baseline ``naive_dbm``.
    """
    start = clock.time_literal(cutoff)
    hour_no = f"floor({clock.seconds_between(start, 'datetime_key')} / {clock.HOUR})"
    peaks = levels.groupBy(*SERIES_KEY, *named_columns(hour_no=hour_no)).agg(
        *named_columns(peak="max(level_dbm)")
    )
    peaks = materialized(
        peaks.filter(f"hour_no < {_HOURS_PER_DAY}")
        .selectExpr("*", f"floor(hour_no / {_HOURS_PER_DAY}) AS day_no")
        .selectExpr(
            "*",
            f"median(peak) OVER (PARTITION BY {', '.join(SERIES_KEY)}, day_no) AS typical",
        )
    )

    weight = f"pow({_PREVIOUS_DAY_WEIGHT}, -day_no)"
    smoothed_levels = (
        peaks.filter("hour_no < 0")
        .groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_peaks="count(*)",
                naive_dbm="max_by(peak, hour_no)",
                level=f"try_divide(sum({weight} * typical), sum({weight}))",
            )
        )
        .filter(f"n_peaks >= {MIN_PEAKS}")
    )
    n_days = "count_if(hour_no < 0)"
    hourly_stats = peaks.groupBy(
        *SERIES_KEY, *named_columns(hour=f"pmod(hour_no, {_HOURS_PER_DAY})")
    ).agg(
        *named_columns(
            dip="percentile_approx(IF(hour_no < 0, typical - peak, NULL), 0.5)",
            trust=f"{n_days} / ({n_days} + {_SEASONAL_SHRINKAGE_DAYS}D)",
            actual_dbm="max(IF(hour_no >= 0, peak, NULL))",
        )
    )
    forecast = fields.round_float_error(
        "coalesce(level, naive_dbm) - coalesce(trust * dip, 0)"
    )
    return (
        smoothed_levels.selectExpr(
            "*", f"explode(sequence(0L, {_HOURS_PER_DAY - 1})) AS hour"
        )
        .join(hourly_stats, [*SERIES_KEY, "hour"], "left")
        .selectExpr(
            *SERIES_KEY,
            f"{clock.add_seconds(start, f'hour * {clock.HOUR}')} AS hour_start",
            f"{forecast} AS forecast_dbm",
            "actual_dbm",
            "naive_dbm",
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the naive last-peak baseline."""
    return forecasts.selectExpr(
        "count(actual_dbm) AS n_held_out",
        "avg(abs(forecast_dbm - actual_dbm)) AS mean_error_db",
        "avg(abs(naive_dbm - actual_dbm)) AS naive_mean_error_db",
    )
