"""Cluster cells by the shape of their day, such as office, residential or commuter."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.functions.sql import aliased_columns, with_columns
from stormcell.functions.times import hour_of_day
from stormcell.plans.masters.counters import DOWNLINK_MB
from stormcell.plans.measurements.keys import CELL_COLUMNS
from stormcell.workspace import cached, run_concurrently

HOURS_PER_DAY = 24
PROFILES_PER_TASK = 50_000


def build_hourly_profiles(periods: DataFrame) -> DataFrame:
    """For each cell measured at every hour of the day: its ``profile`` of hourly shares, its ``peak_hour``."""
    return (
        periods.filter(f"{DOWNLINK_MB} IS NOT NULL")
        .groupBy(*CELL_COLUMNS, *aliased_columns(hour=hour_of_day("begintime")))
        .agg(*aliased_columns(mean_mb=f"avg({DOWNLINK_MB})"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            *aliased_columns(
                means="sort_array(collect_list(struct(hour, mean_mb))).mean_mb"
            )
        )
        .selectExpr("*", "aggregate(means, 0D, (total, mb) -> total + mb) AS total")
        .filter(f"size(means) = {HOURS_PER_DAY} AND total > 0")
        .selectExpr(
            *CELL_COLUMNS,
            "int(array_position(means, array_max(means)) - 1) AS peak_hour",
            "transform(means, mb -> mb / total) AS profile",
        )
    )


def assign_clusters(
    profiles: DataFrame, n_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Add ``cluster_no`` by k-means, taking the best of ``restarts`` seeded runs.

    The seeding samples by partition, so the training rows are first put in an arrangement that depends
    only on their values. The same profiles then give the same clusters on any cluster of machines.
    """
    with cached(
        profiles.groupBy("profile").agg(*aliased_columns(n_cells="count(1)"))
    ) as shapes:
        n_shapes = shapes.count()
        if n_shapes <= n_clusters:
            numbered = with_columns(
                shapes, cluster_no="row_number() OVER (ORDER BY profile) - 1"
            )
            return profiles.join(numbered.drop("n_cells"), "profile")
        arranged = shapes.repartition(
            n_shapes // PROFILES_PER_TASK + 1, "profile"
        ).sortWithinPartitions("profile")
        with cached(
            arranged.withColumn("features", array_to_vector("profile"))
        ) as training:
            search = {
                "k": n_clusters,
                "weightCol": "n_cells",
                "initSteps": 3,
                "maxIter": 50,
            }
            fits = (
                partial(KMeans(seed=seed, **search).fit, training)
                for seed in range(restarts)
            )
            models = run_concurrently(profiles.sparkSession, *fits)
    best = min(
        models, key=lambda model: round(model.summary.trainingCost, 9)
    ).setPredictionCol("cluster_no")
    return best.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    ).drop("features")


def compute_centroids(assigned: DataFrame) -> DataFrame:
    """Each cluster's size and ``centre``, the mean profile of its members."""
    centre = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    return assigned.groupBy("cluster_no").agg(
        *aliased_columns(n_cells="count(1)", centre=f"array({centre})")
    )


def with_centroid_distances(assigned: DataFrame, centres: DataFrame) -> DataFrame:
    """Each cell's Euclidean distance from its centre. ``centres`` has one row per cluster."""
    squares = "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    return assigned.join(F.broadcast(centres), "cluster_no").selectExpr(
        *CELL_COLUMNS,
        "peak_hour",
        "cluster_no",
        f"sqrt(aggregate({squares}, 0D, (total, s) -> total + s)) AS distance",
    )
