"""k-means clustering that always runs to convergence and leaves no empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.operators.splits import SEED

MAX_ITERATIONS = 100
# Clustering has converged once at most this fraction of rows would be reassigned.
CONVERGENCE_TOLERANCE = 0.002

Point = Sequence[float]


def with_clusters(
    rows: DataFrame, features_col: str, k: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``cluster`` column by clustering the array column ``features_col``.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    MLlib may stop early or leave a cluster empty, so its result is checked and, if needed, refined
    from the cluster means, with the farthest point as an extra centroid. ``rows`` is read many
    times.
    """
    if rows.isEmpty():
        return rows.withColumn("cluster", F.lit(0))
    estimator = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS)
    model = estimator.fit(rows.select(array_to_vector(features_col).alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned_df = rows.withColumn(
            "cluster", _nearest_centroid(features_col, centroids)
        )
        clusters = (
            _summarize_clusters(assigned_df, features_col, centroids)
            .orderBy("cluster")
            .collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        farthest_points = [cluster.farthest for cluster in clusters if cluster.is_mixed]
        if len(new_centroids) < k and farthest_points:
            new_centroids.append(max(farthest_points).point)
        elif len(new_centroids) == len(centroids):
            is_reassigned = (
                _nearest_centroid(features_col, new_centroids) != F.col("cluster")
            ).cast("int")
            if (
                assigned_df.agg(F.avg(is_reassigned)).first()[0]
                <= CONVERGENCE_TOLERANCE
            ):
                return assigned_df
        centroids = new_centroids


def _summarize_clusters(
    assigned_df: DataFrame, features_col: str, centroids: Sequence[Point]
) -> DataFrame:
    distance = F.array_min(_centroid_distances(features_col, centroids))
    return assigned_df.groupBy("cluster").agg(
        F.array(
            *(F.avg(F.col(features_col)[axis]) for axis in range(len(centroids[0])))
        ).alias("mean"),
        F.max(
            F.struct(distance.alias("distance"), F.col(features_col).alias("point"))
        ).alias("farthest"),
        (F.min(features_col) != F.max(features_col)).alias("is_mixed"),
    )


def _nearest_centroid(features_col: str, centroids: Sequence[Point]) -> Column:
    distances = _centroid_distances(features_col, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroid_distances(features_col: str, centroids: Sequence[Point]) -> Column:
    squared_distances = (
        " + ".join(
            f"pow({features_col}[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(squared_distances)})")
