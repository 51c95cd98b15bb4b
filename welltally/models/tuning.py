"""Grid search over random forest hyperparameters, logging runs for scoring to select from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.models.run_log import RunLog
from welltally.models.training import (
    IS_TEST,
    IS_TRAIN,
    ForestParams,
    create_archive_experiment,
    load_oil_split,
    train_oil_model,
)
from welltally.plans.features import OIL_LABEL

PARAM_GRID = tuple(
    ForestParams(trees, depth) for trees in (50, 400) for depth in (3, 6)
)


def run_grid_search(
    log: RunLog, param_grid: Sequence[ForestParams] = PARAM_GRID
) -> DataFrame:
    """Train and log each parameter combination on the same split, and compare their test RMSEs.

    The best run has the lowest RMSE. Ties are broken by fewer trees, then by lower depth.
    """
    rows = load_oil_split(log.lake)
    sorted_grid = sorted(
        param_grid, key=lambda params: (params.n_estimators, params.max_depth)
    )
    results = run_concurrently(
        log.lake.spark, (partial(train_oil_model, log, p, rows) for p in sorted_grid)
    )
    best_result = min(results, key=lambda result: result.metrics["rmse"])

    # The RMSE of predicting the training mean combines the test labels' stddev with the bias.
    train_labels, test_labels = (
        f"({OIL_LABEL}) FILTER (WHERE {cond})" for cond in (IS_TRAIN, IS_TEST)
    )
    baseline_sql = (
        f"hypot(stddev_pop{test_labels}, avg{test_labels} - avg{train_labels})"
    )
    n_rows, baseline_rmse = rows.selectExpr("count(*)", baseline_sql).first()

    runs_df = log.runs().filter(
        F.col("run_id").isin([result.run_id for result in results])
    )
    return runs_df.select(
        F.expr("int(params.n_estimators) AS n_estimators"),
        F.expr("int(params.max_depth) AS max_depth"),
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        "rmse",
        F.lit(baseline_rmse).alias("baseline_rmse"),
        (F.col("run_id") == best_result.run_id).alias("is_best"),
    )


def tune_oil_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test RMSE of four forest configurations and of a mean-prediction baseline."""
    return run_grid_search(create_archive_experiment(spark, data_dir))
