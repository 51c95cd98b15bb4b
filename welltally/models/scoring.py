"""Batch scoring of the latest month with the best logged models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.errors import MissingInputError
from welltally.models.fitted import predict_oil, predict_risk
from welltally.models.run_log import RunLog
from welltally.models.training import (
    create_archive_experiment,
    train_oil_model,
    train_risk_model,
)
from welltally.plans.features import select_scorable_rows
from welltally.plans.forecasts import FORECAST, add_risk_rank
from welltally.plans.runs import (
    OIL_ARTIFACT,
    RISK_ARTIFACT,
    RISK_RUN_NAME,
    select_best_runs,
)
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import staged_table
from welltally.tables import FEATURES, PREDICTIONS, RISK, WELL_MONTH_KEY


def find_best_oil_run(log: RunLog) -> str:
    """Return the ID of the experiment's best regression run."""
    best_run = select_best_runs(log.runs()).first()
    if best_run is None:
        raise MissingInputError(
            f"There is no experiment {log.experiment}. Train a model first."
        )
    if best_run.run_id is None:
        raise MissingInputError(f"No finished run of {log.experiment} has an rmse.")
    return best_run.run_id


def find_best_risk_run(log: RunLog) -> str:
    """Return the ID of the classifier run with the highest AUC, breaking ties by latest start."""
    candidates_df = log.finished_runs(RISK_RUN_NAME).filter("auc IS NOT NULL")
    best_run = candidates_df.orderBy(
        F.desc("auc"), F.desc("start_time"), "run_id"
    ).first()
    if best_run is None:
        raise MissingInputError(f"No finished run of {log.experiment} has an auc.")
    return best_run.run_id


def score_oil(log: RunLog) -> str:
    """Overwrite the predictions table with next month's oil forecast and return the run ID used."""
    run_id = find_best_oil_run(log)
    model = log.load_model(run_id, OIL_ARTIFACT)
    scored_df = predict_oil(model, _load_scoring_rows(log.lake), FORECAST)
    log.lake.replace(
        PREDICTIONS, scored_df.withColumn("experiment", F.lit(log.experiment))
    )
    return run_id


def score_risk(log: RunLog) -> str:
    """Overwrite the risk table with each well's loss probability and return the run ID used."""
    run_id = find_best_risk_run(log)
    model = log.load_model(run_id, RISK_ARTIFACT)
    scored_df = predict_risk(model, _load_scoring_rows(log.lake), flag="at_risk")
    with staged_table(
        log.lake.spark, scored_df.select(*WELL_MONTH_KEY, "probability", "at_risk")
    ) as staged_df:
        ranked_df = add_risk_rank(staged_df, "probability")
        log.lake.replace(
            RISK, ranked_df.withColumn("experiment", F.lit(log.experiment))
        )
    return run_id


def _load_scoring_rows(lake: Lakehouse) -> DataFrame:
    features_df = lake.read(FEATURES)
    rows = select_scorable_rows(features_df)
    if rows.isEmpty():
        raise MissingInputError(
            "The feature table is empty."
            if features_df.isEmpty()
            else "No well has all of its features in the latest month."
        )
    return rows


def batch_score_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archived feeds, score with the logged model and return the predictions table."""
    log = create_archive_experiment(spark, data_dir)
    train_oil_model(log)
    score_oil(log)
    return log.lake.read(PREDICTIONS).drop("experiment")


def batch_score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archived feeds, score with the logged model and return the risk table."""
    log = create_archive_experiment(spark, data_dir)
    train_risk_model(log)
    score_risk(log)
    return log.lake.read(RISK).drop("risk_rank", "experiment")
