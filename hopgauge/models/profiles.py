"""Cluster link ends by their daily receive level profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import named_columns
from hopgauge.operators.readings import SERIES_KEY, quantiles_db
from hopgauge.session import run_concurrently
from hopgauge.store import Table

CLUSTER_PROFILES = Table(
    "cluster_profiles",
    {"cluster_id": "int", "n_series": "bigint", "mean_profile": "array<double>"},
    rebalance=False,
)

_HOURS_PER_DAY = 24
_ALL_HOURS = -1
_KMEANS_RESTARTS = (
    4  # A single k-means run often wastes a cluster on one link with rain fade.
)


def build_daily_profiles(levels: DataFrame) -> DataFrame:
    """Compute hourly medians minus the overall median for each series with data in all 24 hours."""
    by_hour = levels.selectExpr(
        "*", f"explode(array(hour(datetime_key), {_ALL_HOURS})) AS hour"
    )
    medians = quantiles_db(by_hour, [*SERIES_KEY, "hour"], "level_dbm", level=50)
    overall_then_hourly_medians = "sort_array(collect_list(struct(hour, level))).level"
    return (
        medians.groupBy(*SERIES_KEY)
        .agg(
            *named_columns(
                n_readings="max(n_readings)", levels=overall_then_hourly_medians
            )
        )
        .filter(f"size(levels) = 1 + {_HOURS_PER_DAY}")
        .selectExpr(
            *SERIES_KEY,
            "n_readings",
            "levels[0] AS normal_level",
            f"transform(slice(levels, 2, {_HOURS_PER_DAY}), level -> level - levels[0]) AS profile",
        )
    )


def assign_clusters(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` by k-means. ``profiles`` is read repeatedly, so pass a saved table."""
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster_id")
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
        for seed in range(_KMEANS_RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute the size and mean profile of each cluster."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in range(_HOURS_PER_DAY))
    return clustered.groupBy("cluster_id").agg(
        *named_columns(n_series="count(*)", mean_profile=f"array({means})")
    )


def with_centroid_distance(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from ``centroids`` (one row per cluster)."""
    squared_diffs = (
        "zip_with(profile, mean_profile, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").selectExpr(
        *clustered.columns,
        f"sqrt(aggregate({squared_diffs}, 0D, (sum, x) -> sum + x)) AS distance",
    )
