"""Training run summaries and selection of the best run for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.numeric import is_finite
from welltally.sources.archive import read_archive

FINISHED = "FINISHED"
OIL_RUN_NAME = "rf_regression_oil_next"
RISK_RUN_NAME = "rf_classification_risk"
OIL_ARTIFACT = "model_regression"
RISK_ARTIFACT = "model_classification"
METRICS = ("rmse", "auc", "f1")
FALLBACK_RUNS = 100


def summarise_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per run with each metric's latest finite value; ties go to the largest value."""
    latest_metrics = (
        metrics.filter(is_finite("metric_value"))
        .groupBy("run_id")
        .pivot("metric_name", list(METRICS))
        .agg(F.max(F.struct("logged_at", "metric_value")))
        .selectExpr(
            "run_id", *(f"{metric}.metric_value AS {metric}" for metric in METRICS)
        )
    )
    return runs.drop("end_time").join(latest_metrics, "run_id", "left")


def select_best_runs(
    summary: DataFrame, max_fallback_runs: int = FALLBACK_RUNS
) -> DataFrame:
    """Select the finished regression run with the lowest RMSE in each experiment.

    Runs named ``OIL_RUN_NAME`` take precedence. If none qualifies, fall back to the
    ``max_fallback_runs`` most recently started runs of any name. Ties are broken by the latest
    start time, then the smallest run ID.
    """
    finished = summary.filter(F.col("run_status") == FINISHED)
    newest_first = Window.partitionBy("experiment_id").orderBy(
        F.desc("start_time"), "run_id"
    )
    recent_runs = finished.withColumn("age", F.row_number().over(newest_first)).filter(
        F.col("age") <= max_fallback_runs
    )
    is_finished_oil_run = f"run_status = '{FINISHED}' AND run_name = '{OIL_RUN_NAME}'"
    return (
        _select_lowest_error_run(summary, is_finished_oil_run, "by_name")
        .join(
            _select_lowest_error_run(recent_runs, "true", "by_age"),
            "experiment_id",
            "left",
        )
        .withColumn("best", F.coalesce("by_name", "by_age"))
        .selectExpr(
            "experiment_id",
            """CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_age IS NOT NULL THEN 'fallback'
                    ELSE 'none' END AS chosen_by""",
            "best.run_id",
            "best.rmse",
            f"concat(best.artifact_path, '/{OIL_ARTIFACT}') AS model_path",
        )
    )


def _select_lowest_error_run(
    runs: DataFrame, condition: str, output_col: str
) -> DataFrame:
    sort_key = "struct(rmse, -unix_micros(start_time) AS age, run_id, artifact_path)"
    best = F.expr(f"min({sort_key}) FILTER (WHERE rmse IS NOT NULL AND {condition})")
    return runs.groupBy("experiment_id").agg(best.alias(output_col))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived run that each experiment would use for scoring."""
    runs, metrics = (
        read_archive(spark, data_dir, name) for name in ("model_runs", "run_metrics")
    )
    return select_best_runs(summarise_runs(runs, metrics))
