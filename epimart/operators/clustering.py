"""K-means clustering that reseeds empty clusters and measures distances to exact cluster means."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.errors import JobError
from epimart.functions.vectors import array_literal, array_to_columns, squared_distance
from epimart.session import map_concurrently

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100

# Centroids have converged once they move less than this in an iteration.
_TOLERANCE = 1e-5


def assign_clusters(
    df: DataFrame, vector_col: str, dimensions: int, k: int
) -> DataFrame:
    """Add each row's zero-based `cluster_id` and its `distance` to the cluster mean.

    `df` is scanned several times, so it should be materialized. MLlib does most of the work, but it
    samples its initial centroids and may return fewer than `k` when most rows are alike. Each
    missing cluster is then seeded with the row farthest from its centroid.
    """
    if df.isEmpty():
        return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    centroids = _fit_centroids(
        df.select(array_to_vector(vector_col).alias("features")), k
    )
    point = F.col(vector_col)

    def distance_to_centroid(cluster_centroids: np.ndarray) -> Column:
        return F.sqrt(
            squared_distance(
                point, F.get(array_literal(cluster_centroids), "cluster_id"), dimensions
            )
        )

    for _ in range(_MAX_ITERATIONS):
        squared_distances = F.array(
            *(squared_distance(point, array_literal(c), dimensions) for c in centroids)
        )
        nearest_cluster = (
            F.array_position(squared_distances, F.array_min(squared_distances)).cast(
                "int"
            )
            - 1
        )
        assigned_df = df.withColumn("cluster_id", nearest_cluster)
        cluster_stats_df = assigned_df.groupBy("cluster_id").agg(
            F.array(*map(F.avg, array_to_columns(point, dimensions))).alias("mean"),
            (F.min(point) != F.max(point)).alias("is_mixed"),
            F.max(F.struct(distance_to_centroid(centroids), point)).alias("farthest"),
        )
        nonempty_clusters = cluster_stats_df.collect()
        means = centroids.copy()
        for row in nonempty_clusters:
            means[row.cluster_id] = row.mean

        farthest_points = [row.farthest for row in nonempty_clusters if row.is_mixed]
        if len(nonempty_clusters) < k and farthest_points:
            centroids = np.array(
                [
                    *(row.mean for row in nonempty_clusters),
                    max(farthest_points)[vector_col],
                ]
            )
        elif np.abs(means - centroids).max() > _TOLERANCE:
            centroids = means
        else:
            return assigned_df.withColumn("distance", distance_to_centroid(means))
    raise JobError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _fit_centroids(features_df: DataFrame, k: int) -> np.ndarray:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE).fit(
            features_df
        )

    models = map_concurrently(features_df.sparkSession, _SEEDS, fit).values()
    return np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )
