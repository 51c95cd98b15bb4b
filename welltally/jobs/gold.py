"""Build the gold table and its downstream snapshot, views and features."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from welltally.operators.expectations import RuleObserver
from welltally.operators.layout import tile
from welltally.plans.dashboards import CARDS_VIEW, LAST_MONTHS_VIEW, VIEW_QUERIES
from welltally.plans.features import with_features
from welltally.plans.gold import KPI_RULES, compute_monthly_kpis, read_kpis
from welltally.plans.silver import dedup_shuffle_partitions
from welltally.quality_log import log_counts
from welltally.session import TIMESTAMP_STATS_CONF, temporary_conf_defaults
from welltally.sources.feeds import COSTS, FEEDS, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.tables import FEATURES, KPI_SNAPSHOT, KPIS, SILVER

TARGET_FILE_BYTES = 256 * 1024 * 1024


def write_kpis(lake: Lakehouse, kpis_df: DataFrame) -> None:
    """Overwrite the gold table and log rule counts observed during the write. No row is dropped."""
    observer = RuleObserver(kpis_df, KPI_RULES)
    lake.replace(KPIS, observer.rows)
    log_counts(lake, KPIS, observer.counts())


def rebuild_gold(lake: Lakehouse) -> None:
    """Recompute the gold table from the full silver tables."""
    write_kpis(lake, compute_monthly_kpis(*(lake.read(SILVER[feed]) for feed in FEEDS)))


def take_snapshot(lake: Lakehouse) -> None:
    """Copy gold to the snapshot table, which isolates dashboards and features from refreshes."""
    lake.replace(KPI_SNAPSHOT, lake.read(KPIS))


def compact_snapshot(lake: Lakehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the snapshot into files of about ``file_bytes``, clustered by both well and month."""
    num_files = max(1, ceil(lake.data_folder(KPI_SNAPSHOT).size() / file_bytes))
    with temporary_conf_defaults(lake.spark, TIMESTAMP_STATS_CONF):
        lake.replace(
            KPI_SNAPSHOT, tile(lake.read(KPI_SNAPSHOT), "pozo_id", "mes", num_files)
        )


def create_dashboard_view(lake: Lakehouse, view_name: str) -> DataFrame:
    """Create or replace a dashboard view over the snapshot."""
    return lake.create_view(view_name, VIEW_QUERIES[view_name], kpis=KPI_SNAPSHOT)


def rebuild_features(lake: Lakehouse) -> None:
    """Recompute the feature table from the snapshot."""
    lake.replace(FEATURES, with_features(lake.read(KPI_SNAPSHOT)))


def build_snapshot_from_archive(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse containing the KPI snapshot of the archived feeds."""
    lake = Lakehouse.scratch(spark)
    with dedup_shuffle_partitions(spark, data_dir, (PRODUCTION, COSTS)):
        lake.replace(KPI_SNAPSHOT, read_kpis(spark, data_dir, whole_months=True))
    return lake


def gold_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of monthly volumes, costs and KPIs per well from the archived feeds."""
    lake = Lakehouse.scratch(spark)
    write_kpis(lake, read_kpis(spark, data_dir))
    return lake.read(KPIS)


def gold_snapshot_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and compact the KPI snapshot, then read it back."""
    lake = build_snapshot_from_archive(spark, data_dir)
    compact_snapshot(lake)
    return lake.read(KPI_SNAPSHOT)


def last3_months_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of each well's three most recent months."""
    return create_dashboard_view(
        build_snapshot_from_archive(spark, data_dir), LAST_MONTHS_VIEW
    )


def kpi_cards_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of total oil, opex and margin by month."""
    return create_dashboard_view(
        build_snapshot_from_archive(spark, data_dir), CARDS_VIEW
    ).orderBy("mes")


def gold_features_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of lags, moving averages and volatility, with next-month labels."""
    lake = build_snapshot_from_archive(spark, data_dir)
    rebuild_features(lake)
    return lake.read(FEATURES)
