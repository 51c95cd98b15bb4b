"""Walk-forward backtest of monthly retraining: train on past data only and forecast a month ahead."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.functions.calendar import period_from_timestamp
from welltally.models.fitted import predict_oil
from welltally.models.run_log import RunLog
from welltally.models.training import (
    IS_TEST,
    IS_TRAIN,
    OIL_FOREST,
    ForestParams,
    create_archive_experiment,
    train_oil_model,
)
from welltally.plans.features import FEATURE_NAMES, OIL_LABEL, select_training_rows
from welltally.plans.runs import OIL_ARTIFACT
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import checkpoint
from welltally.tables import FEATURES, WELL_MONTH_KEY

# Use a separate experiment so that scoring never picks a model trained without the latest months.
BACKTEST_EXPERIMENT = "well_forecast_backtests"
NUM_CUTOFFS = 3


def backtest(
    lake: Lakehouse, cut_offs: int = NUM_CUTOFFS, size: ForestParams = OIL_FOREST
) -> DataFrame:
    """Forecast the last ``cut_offs`` labelled months, each with its own point-in-time model.

    Each model is trained only on rows whose label was known at its cutoff, and is logged as a run.
    If a finished run has the same training data and parameters, its model is reused.
    """
    label_period = F.lead("period").over(
        Window.partitionBy("pozo_id").orderBy("period")
    )
    features = lake.read(FEATURES).withColumn("period", period_from_timestamp("mes"))
    labelled_df = features.withColumn("label_period", label_period)
    rows = checkpoint(
        select_training_rows(labelled_df, "oil_bbl", "period", "label_period")
    )
    latest_periods = (
        rows.select("period").distinct().orderBy(F.desc("period")).take(cut_offs)
    )

    log = RunLog(lake, BACKTEST_EXPERIMENT)
    jobs = (
        partial(_backtest_cutoff, log, rows, row.period, size) for row in latest_periods
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(lake.spark, jobs),
        _empty_forecasts(rows),
    )


def _backtest_cutoff(
    log: RunLog, rows: DataFrame, cut_off: int, size: ForestParams
) -> DataFrame:
    is_label_known = F.col("label_period") <= cut_off
    is_cutoff_period = F.col("period") == cut_off
    split_df = rows.withColumn(
        "split", F.when(is_label_known, "train").when(is_cutoff_period, "test")
    )
    row_hash = F.xxhash64(*WELL_MONTH_KEY, *FEATURE_NAMES, OIL_LABEL)
    n_train, baseline, fingerprint = (
        split_df.filter(IS_TRAIN)
        .agg(F.count("*"), F.avg(OIL_LABEL), F.bit_xor(row_hash))
        .first()
    )
    if not n_train:
        return _empty_forecasts(rows)

    params = {"cut_off": cut_off, "train_fingerprint": fingerprint, **asdict(size)}
    params_filter = " AND ".join(
        f"params.{name} = '{value}'" for name, value in params.items()
    )
    if existing_run := log.finished_runs(size.run_name).filter(params_filter).first():
        model = log.load_model(existing_run.run_id, OIL_ARTIFACT)
    else:
        model = train_oil_model(log, size, split_df, params).model
    return _select_forecast_columns(
        predict_oil(model, split_df.filter(IS_TEST)), n_train, baseline
    )


def _select_forecast_columns(
    scored_df: DataFrame, n_train: int, baseline: float
) -> DataFrame:
    return scored_df.select(
        *WELL_MONTH_KEY,
        F.lit(n_train).cast("bigint").alias("n_train"),
        OIL_LABEL,
        F.lit(baseline).alias("baseline"),
        "prediction",
    )


def _empty_forecasts(rows: DataFrame) -> DataFrame:
    return _select_forecast_columns(
        rows.withColumn("prediction", F.lit(0.0)), 0, 0.0
    ).filter(F.lit(False))


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining on the archive's last three labelled months."""
    return backtest(create_archive_experiment(spark, data_dir).lake)
