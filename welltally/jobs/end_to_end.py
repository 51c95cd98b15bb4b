"""End-to-end pipeline, from CSV landing folders to the forecast dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from welltally.concurrency import run_concurrently
from welltally.jobs.gold import (
    compact_snapshot,
    create_dashboard_view,
    rebuild_features,
    build_snapshot_from_archive,
    take_snapshot,
)
from welltally.jobs.medallion import refresh, replay_archive
from welltally.jobs.publishing import publish_latest_predictions
from welltally.models.run_log import DEFAULT_EXPERIMENT, RunLog
from welltally.models.scoring import score_oil, score_risk
from welltally.models.training import (
    OIL_FOREST,
    RISK_FOREST,
    ForestParams,
    train_oil_model,
    train_risk_model,
)
from welltally.plans.dashboards import OUTLOOK_QUERY, OUTLOOK_VIEW, VIEW_QUERIES
from welltally.plans.forecasts import join_same_month_actuals
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import Source
from welltally.sources.scratch import create_scratch_folder
from welltally.tables import KPI_SNAPSHOT, PREDICTIONS, RISK


def publish_gold(lake: Lakehouse) -> None:
    """Snapshot and compact gold, and rebuild the views and features that read the snapshot."""
    take_snapshot(lake)
    compact_snapshot(lake)
    _rebuild_views_and_features(lake)


def _rebuild_views_and_features(lake: Lakehouse) -> None:
    for view in VIEW_QUERIES:
        create_dashboard_view(lake, view)
    rebuild_features(lake)


def score_and_publish(log: RunLog) -> None:
    """Forecast next month's oil with the best logged run and publish to the prediction history."""
    publish_latest_predictions(log.lake, score_oil(log))


def publish_outlook(
    lake: Lakehouse,
    experiment: str = DEFAULT_EXPERIMENT,
    oil_params: ForestParams = OIL_FOREST,
    risk_params: ForestParams = RISK_FOREST,
) -> DataFrame:
    """Train both models in ``experiment``, score with its best runs, and return the outlook view.

    The view joins each scored well's KPIs with its oil forecast and loss risk.
    """
    log = RunLog(lake, experiment)

    def train_and_score_oil() -> None:
        train_oil_model(log, oil_params)
        score_and_publish(log)

    def train_and_score_risk() -> None:
        train_risk_model(log, risk_params)
        score_risk(log)

    run_concurrently(lake.spark, (train_and_score_oil, train_and_score_risk))
    tables = {"kpis": KPI_SNAPSHOT, "predictions": PREDICTIONS, "risk": RISK}
    return lake.create_view(OUTLOOK_VIEW, OUTLOOK_QUERY, **tables)


def run_all(
    lake: Lakehouse,
    source: Source,
    oil_params: ForestParams = OIL_FOREST,
    risk_params: ForestParams = RISK_FOREST,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Run each stage on the previous stage's stored output and return the forecast dashboard.

    Each stage either resumes or overwrites its tables, so an interrupted run is safe to rerun.
    """
    refresh(lake, source)
    publish_gold(lake)
    publish_outlook(lake, experiment, oil_params, risk_params)
    return join_same_month_actuals(lake.read(PREDICTIONS), lake.read(KPI_SNAPSHOT))


def feeds_to_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feeds as CSV, run the pipeline and return the forecast dashboard."""
    source = create_scratch_folder(spark).path
    replay_archive(spark, data_dir, source)
    return run_all(Lakehouse.scratch(spark), source)


def well_outlook_dashboard(
    spark: SparkSession, data_dir: str, experiment: str = "outlook"
) -> DataFrame:
    """Return each well's latest KPIs, oil forecast and loss risk, using one experiment's models."""
    lake = build_snapshot_from_archive(spark, data_dir)
    _rebuild_views_and_features(lake)
    return publish_outlook(lake, experiment)
