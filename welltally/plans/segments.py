"""K-means segmentation of wells by oil volume, lifting cost and gas-oil ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from welltally.operators.kmeans import with_clusters
from welltally.plans.gold import read_kpis
from welltally.sources.scratch import checkpoint

NUM_SEGMENTS = 5
# Maps each clustering feature to the KPI that it averages per well.
CLUSTERING_FEATURES = {
    "mean_oil_bbl": "oil_bbl",
    "mean_lifting_cost": "lifting_cost_usd_bbl",
    "mean_gor": "gor",
}
# A log-scale standard deviation below this is floating-point noise; the feature is treated as constant.
MIN_STDDEV = 1e-12


def segment_wells(kpis: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each well's features and ``segment``, numbered by ascending mean oil volume.

    Features span orders of magnitude, so they are log-transformed and standardised for clustering.
    """
    wells = checkpoint(
        kpis.filter(" AND ".join(f"{kpi} > 0" for kpi in CLUSTERING_FEATURES.values()))
        .groupBy("pozo_id")
        .agg(
            *(F.avg(kpi).alias(feature) for feature, kpi in CLUSTERING_FEATURES.items())
        )
    )
    log_stats = wells.selectExpr(
        *(
            f"struct(avg(ln({c})) AS mean, stddev_pop(ln({c})) AS spread) AS {c}"
            for c in CLUSTERING_FEATURES
        )
    ).first()
    feature_vector = F.array(
        *(
            _log_standardise(feature, log_stats[feature])
            for feature in CLUSTERING_FEATURES
        )
    )
    clustered = with_clusters(
        wells.withColumn("point", feature_vector), "point", segments
    )

    cluster_means = (
        clustered.groupBy("cluster").agg(F.avg("mean_oil_bbl").alias("oil")).collect()
    )
    clusters_by_oil = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (row.oil, row.cluster))
    ]
    segment = F.array_position(
        F.lit(clusters_by_oil).cast("array<int>"), F.col("cluster")
    )
    return clustered.select(
        "pozo_id", *CLUSTERING_FEATURES, segment.cast("int").alias("segment")
    )


def _log_standardise(feature: str, stats: Row) -> Column:
    if stats.spread is None or stats.spread < MIN_STDDEV:
        return F.lit(0.0)
    return (F.log(feature) - stats.mean) / stats.spread


def well_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all producing wells into five peer segments."""
    return segment_wells(read_kpis(spark, data_dir))
