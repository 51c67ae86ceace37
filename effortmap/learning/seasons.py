"""Cluster grid cells by the monthly distribution of their records."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.lineage import materialize_with_metrics

PROFILE_TABLE = "metrics.seasonal_profiles"

_MONTHS = range(1, 13)


def cluster_cells(
    clean: DataFrame, n_clusters: int = 4, count_threshold: int = 27
) -> DataFrame:
    """Assign a k-means ``cluster`` to each cell with more than ``count_threshold`` rows.

    Cells are clustered on ``profile``, the fraction of their rows in each calendar month.
    """
    shares = ", ".join(f"count_if(month = {month}) / count(*)" for month in _MONTHS)
    profiles, metrics = materialize_with_metrics(
        clean.groupBy("grid_cell")
        .agg(F.expr("count(*) AS observations"), F.expr(f"array({shares}) AS profile"))
        .filter(f"observations > {count_threshold}")
        .sortWithinPartitions("grid_cell")
        .withColumn("features", array_to_vector(F.col("profile"))),
        cells="count(*)",
    )
    if not metrics["cells"]:
        return profiles.withColumn("cluster", F.lit(0)).drop("features")
    k_means = KMeans(
        k=n_clusters, predictionCol="cluster", seed=1, maxIter=100, tol=1e-6
    )
    return k_means.fit(profiles).transform(profiles).drop("features")


def compute_mean_profiles(assignments: DataFrame) -> DataFrame:
    """Compute the cell count and unweighted mean profile of each cluster."""
    means = ", ".join(f"avg(profile[{month - 1}])" for month in _MONTHS)
    return assignments.groupBy("cluster").agg(
        F.expr("count(*) AS grid_cells"), F.expr(f"array({means}) AS mean_profile")
    )


def with_centroid_distances(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each cell with its cluster and Euclidean distance to the cluster's mean profile."""
    squared_distance = " + ".join(
        f"pow(profile[{m - 1}] - mean_profile[{m - 1}], 2)" for m in _MONTHS
    )
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        "grid_cell", "observations", "cluster", f"sqrt({squared_distance}) AS distance"
    )
