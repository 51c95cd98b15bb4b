"""Train an oil forecast model and release it only if it beats the naive persistence baseline.

A monthly total confounds a well's production rate with downtime, missing readings, data entry
errors and month length. The median over producing days is robust to these, so the model multiplies
that rate by the number of days in the next month, and a regression learns what fraction of that
volume wells actually produce.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start, period_from_timestamp
from welltally.models.fitted import Model, predict_oil
from welltally.models.registry import ModelRegistry
from welltally.models.run_log import RunLog
from welltally.models.training import (
    IS_TEST,
    IS_TRAIN,
    count_train_rows,
    create_archive_experiment,
)
from welltally.operators.metrics import rmse
from welltally.plans.features import OIL_LABEL, select_training_rows
from welltally.plans.runs import OIL_ARTIFACT
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import OIL
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import checkpoint
from welltally.tables import FEATURES, WELL_MONTH_KEY

MODEL_NAME = "oil_next_month"
RUN_NAME = "rate_regression_oil_next"
# This model does not use the eight standard features, so batch scoring must never select its runs.
RELEASE_EXPERIMENT = "well_forecast_releases"
RATE_FEATURES = ("usual_bbl", "running_bbl", "recent_bbl")
TEST_MONTHS = 3
RUNNING_DAYS = 3
RECENT_DAYS = 10


def build_rate_features(production_df: DataFrame) -> DataFrame:
    """Project next month's oil volume at three daily rates for each silver well-month.

    Each rate uses only that month's data: the median over producing days, the same median if the
    well produced in the last ``RUNNING_DAYS`` days (otherwise 0), and the median over the last
    ``RECENT_DAYS`` days (falling back to the monthly median).
    """
    days_to_month_end = F.datediff(F.last_day("fecha"), "fecha")
    projected_volume = F.col("aceite_bbl") * F.day(F.last_day(F.add_months("fecha", 1)))
    median_volume = F.median(projected_volume)
    return (
        production_df.filter("fecha IS NOT NULL AND aceite_bbl > 0")
        .groupBy("pozo_id", month_start("fecha").alias("mes"))
        .agg(
            median_volume,
            F.when(F.min(days_to_month_end) < RUNNING_DAYS, median_volume).otherwise(0),
            F.coalesce(
                F.median(F.when(days_to_month_end < RECENT_DAYS, projected_volume)),
                median_volume,
            ),
        )
        .toDF(*WELL_MONTH_KEY, *RATE_FEATURES)
    )


def forecast_from_rates(model: Model, rows: DataFrame) -> DataFrame:
    """Add a non-negative ``prediction`` column to ``rows`` from :func:`build_rate_features`."""
    return predict_oil(model, rows).withColumn(
        "prediction", F.greatest("prediction", F.lit(0.0))
    )


def release_if_better(
    lake: Lakehouse, production_df: DataFrame, model_name: str = MODEL_NAME
) -> DataFrame:
    """Train on a time-based split and register the model if its test RMSE beats the baseline.

    Returns every row with the model and baseline forecasts and their RMSEs. If the model does not
    beat the baseline or the job is interrupted, the current version of ``model_name`` is unchanged.
    """
    rows = _split_by_time(lake.read(FEATURES), build_rate_features(production_df))
    n_train = count_train_rows(rows)
    log = RunLog(lake, RELEASE_EXPERIMENT)
    # Errors scale with well size. Without weights, a few outliers at large wells would dominate.
    weighted_df = rows.filter(IS_TRAIN).withColumn(
        "weight", 1 / (1 + F.col("usual_bbl"))
    )
    estimator = LinearRegression(
        labelCol=OIL_LABEL, weightCol="weight", fitIntercept=False
    )
    with log.start(
        RUN_NAME, {"inputs": ",".join(RATE_FEATURES), "test_months": TEST_MONTHS}
    ) as run:
        model = Model.fit(estimator, weighted_df, n_train, inputs=RATE_FEATURES)
        scored_df = forecast_from_rates(model, rows)
        rmse_df = scored_df.filter(IS_TEST).agg(
            rmse("prediction", OIL_LABEL), rmse("naive", OIL_LABEL)
        )
        run.metrics.update(zip(("rmse", "naive_rmse"), rmse_df.first()))
        log.save_model(run.run_id, OIL_ARTIFACT, model)
    if released := run.metrics["rmse"] < run.metrics["naive_rmse"]:
        ModelRegistry(lake, model_name).register(run.run_id, OIL_ARTIFACT)
    summary_cols = {
        key: F.lit(value)
        for key, value in {**run.metrics, "released": released}.items()
    }
    output_cols = (*WELL_MONTH_KEY, "split", OIL_LABEL, "naive", "prediction")
    return scored_df.select(*output_cols).withColumns(summary_cols)


def _split_by_time(features_df: DataFrame, rate_features_df: DataFrame) -> DataFrame:
    """Split complete rows by time, holding out the last ``TEST_MONTHS`` months for testing.

    Rows whose label comes from the latest month are excluded, as that month may be incomplete.
    """
    label_month = F.lead("mes").over(Window.partitionBy("pozo_id").orderBy("mes"))
    rows = checkpoint(
        select_training_rows(
            features_df.withColumn("label_month", label_month), "oil_bbl", "label_month"
        )
        .filter(F.col("label_month") < features_df.agg(F.max("mes")).scalar())
        .select(*WELL_MONTH_KEY, OIL_LABEL, F.col("oil_bbl").alias("naive"))
        .join(rate_features_df, list(WELL_MONTH_KEY), "left")
        .fillna(0.0, RATE_FEATURES)
        .withColumn("period", period_from_timestamp("mes"))
    )
    test_periods = (
        rows.select("period").distinct().orderBy(F.desc("period")).take(TEST_MONTHS)
    )
    is_test = F.col("period").isin([row.period for row in test_periods])
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def release_oil_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate-based and baseline oil forecasts, and whether the model was released."""
    lake = create_archive_experiment(spark, data_dir).lake
    return release_if_better(lake, read_silver_rows(spark, data_dir, OIL))
