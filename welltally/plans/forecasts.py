"""Evaluation of issued forecasts and risk scores against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start_after
from welltally.functions.numeric import is_finite
from welltally.operators.metrics import (
    area_under_roc,
    confusion_matrix,
    is_flagged,
    rmse,
    roc_curve,
)
from welltally.operators.running import with_positions
from welltally.operators.salting import with_group_extreme
from welltally.plans.features import RISK_LABEL
from welltally.plans.gold import read_economics, read_month_economics, read_monthly_oil
from welltally.sources.archive import read_archive

FORECAST = "y_hat_oil_bbl_next"
SCORE_BANDS = 10


def select_oil_forecasts(issued: DataFrame) -> DataFrame:
    """Select the finite oil forecasts from ``issued``, in the prediction history schema."""
    return issued.filter(is_finite("forecast_bbl")).select(
        "pozo_id", "mes", F.col("forecast_bbl").alias(FORECAST), "run_id", "issued_at"
    )


def keep_latest_batches(
    forecasts: DataFrame, rivals: DataFrame | None = None
) -> DataFrame:
    """Keep each month's latest batch of ``forecasts``, unless ``rivals`` contains a later batch."""
    if rivals is not None:
        competing_batches = rivals.select("pozo_id", "mes", "run_id", "issued_at")
        forecasts = forecasts.unionByName(competing_batches, allowMissingColumns=True)
    # A well is in the month's latest batch if and only if that is also the well's latest batch.
    latest_per_well = forecasts.groupBy("pozo_id", "mes").agg(
        F.expr(f"max(struct(struct(issued_at, run_id) AS batch, {FORECAST})) AS own")
    )
    return (
        with_group_extreme(
            latest_per_well, "last", F.max, "own", by="mes", spread="pozo_id"
        )
        .filter(f"own.batch = last.batch AND own.{FORECAST} IS NOT NULL")
        .select(
            "pozo_id",
            "mes",
            f"own.{FORECAST}",
            "own.batch.run_id",
            "own.batch.issued_at",
        )
    )


def join_same_month_actuals(predictions: DataFrame, kpis: DataFrame) -> DataFrame:
    """Join each forecast to the actual oil volume of its origin month."""
    return (
        predictions.select("pozo_id", "mes", FORECAST)
        .join(kpis.select("pozo_id", "mes", "oil_bbl"), ["pozo_id", "mes"], "left")
        .selectExpr(
            "pozo_id",
            "mes",
            "oil_bbl AS real_oil_bbl",
            f"{FORECAST} AS pred_oil_bbl_next",
            f"{FORECAST} - oil_bbl AS error",
        )
        .orderBy("pozo_id", "mes")
    )


def join_target_month_actuals(predictions: DataFrame, kpis: DataFrame) -> DataFrame:
    """Join each forecast to the actual oil volume of its target month, the next calendar month."""
    actuals = kpis.selectExpr("pozo_id", "mes AS target_mes", "oil_bbl")
    return (
        predictions.select(
            "pozo_id", "mes", FORECAST, month_start_after("mes", 1).alias("target_mes")
        )
        .join(actuals, ["pozo_id", "target_mes"], "left")
        .selectExpr(
            "pozo_id",
            "mes",
            "target_mes",
            f"{FORECAST} AS pred_oil_bbl_next",
            "oil_bbl AS real_oil_bbl_next",
            f"{FORECAST} - oil_bbl AS error",
            f"CASE WHEN oil_bbl > 0 THEN 100 * ({FORECAST} - oil_bbl) / oil_bbl END AS error_pct",
        )
    )


def forecast_errors(issued: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compute each run's RMSE and bias against the oil volume of each well's next reported month."""
    return (
        _join_actuals(issued, "forecast_bbl", kpis, "oil_bbl")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_pairs"),
            rmse("forecast_bbl", "outcome").alias("rmse"),
            F.expr("avg(forecast_bbl - outcome) AS mean_error"),
        )
    )


def forecast_skill(issued: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compare each run's RMSE with a naive persistence baseline on the same well-months.

    The baseline repeats the current month's oil volume. ``skill`` is the relative reduction in
    RMSE; a negative value means the run is worse than the baseline.
    """
    return (
        _join_actuals(issued, "forecast_bbl", kpis, "oil_bbl")
        .filter("oil_bbl IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_pairs"),
            rmse("forecast_bbl", "outcome").alias("rmse"),
            rmse("oil_bbl", "outcome").alias("naive_rmse"),
        )
        .withColumn("skill", F.expr("1 - try_divide(rmse, naive_rmse)"))
    )


def labelled_risk_scores(issued: DataFrame, kpis: DataFrame) -> DataFrame:
    """Label each run's risk scores with whether the well's next margin was negative."""
    with_actuals = _join_actuals(issued, "risk_score", kpis, "margen_usd")
    return with_actuals.selectExpr(
        "run_id", "risk_score", f"int(outcome < 0) AS {RISK_LABEL}"
    )


def sweep_thresholds(scores: DataFrame) -> DataFrame:
    """Compute precision and recall of :func:`labelled_risk_scores` with each score as the threshold."""
    return roc_curve(scores, "risk_score", RISK_LABEL, ["run_id"]).selectExpr(
        "run_id",
        "threshold",
        "positives_running AS tp",
        "negatives_running AS fp",
        "positives_running / (positives_running + negatives_running) AS flag_precision",
        "try_divide(positives_running, positives_total) AS flag_recall",
    )


def calibration_curve(scores: DataFrame, num_bins: int = SCORE_BANDS) -> DataFrame:
    """Compute mean score and observed loss rate per equal-width bin of :func:`labelled_risk_scores`."""
    bin_start = F.expr(
        f"least(greatest(floor(risk_score * {num_bins}), 0), {num_bins - 1}) / {num_bins}"
    )
    return scores.groupBy("run_id", bin_start.alias("band_start")).agg(
        F.count("*").alias("n_pairs"),
        F.avg("risk_score").alias("mean_score"),
        F.avg(RISK_LABEL).alias("loss_share"),
    )


def latest_risk_scores(issued: DataFrame) -> DataFrame:
    """Return each well's most recently issued risk score for the latest scored month."""
    scores = issued.filter(is_finite("risk_score"))
    return (
        scores.filter(F.col("mes") == scores.agg(F.max("mes")).scalar())
        .groupBy("pozo_id", "mes")
        .agg(F.expr("max_by(risk_score, struct(issued_at, run_id)) AS risk_score"))
    )


def add_risk_rank(wells: DataFrame, score_col: str) -> DataFrame:
    """Add ``risk_rank``: 1 plus the number of ``wells`` with a higher ``score_col``."""
    numbered = with_positions(wells, [F.desc(score_col), "pozo_id"])
    ranked = with_group_extreme(
        numbered, "risk_rank", F.min, "position", by=score_col, spread="pozo_id"
    )
    return ranked.select(*wells.columns, "risk_rank")


def get_flagged_wells(scores: DataFrame, kpis: DataFrame) -> DataFrame:
    """Return the wells flagged by ``risk_score``, with their risk rank and that month's KPIs."""
    kpi_cols = ("oil_bbl", "lifting_cost_usd_bbl", "margen_usd")
    return (
        add_risk_rank(scores.filter(is_flagged("risk_score")), "risk_score")
        .join(kpis, ["pozo_id", "mes"], "left")
        .select("pozo_id", "mes", "risk_score", "risk_rank", *kpi_cols)
    )


def _join_actuals(
    issued: DataFrame, prediction_col: str, kpis: DataFrame, actual_col: str
) -> DataFrame:
    """Join each run's latest prediction per well-month to its ``outcome``.

    The outcome is the value of ``actual_col`` in the well's next KPI row.
    """
    latest_predictions = (
        issued.filter(is_finite(prediction_col))
        .groupBy("run_id", "pozo_id", "mes")
        .agg(F.max_by(prediction_col, "issued_at").alias(prediction_col))
    )
    outcome = F.lead(actual_col).over(Window.partitionBy("pozo_id").orderBy("mes"))
    outcomes = kpis.select("pozo_id", "mes", actual_col, outcome.alias("outcome"))
    return latest_predictions.join(
        outcomes.filter("outcome IS NOT NULL"), ["pozo_id", "mes"]
    )


def _read_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, "issued_forecasts")


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_risk_scores(
        _read_issued(spark, data_dir), read_economics(spark, data_dir)
    )


def real_vs_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published forecasts with the actual oil volume of their origin month."""
    published = keep_latest_batches(select_oil_forecasts(_read_issued(spark, data_dir)))
    return join_same_month_actuals(published, read_monthly_oil(spark, data_dir))


def real_vs_prediction_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published forecasts with the actual oil volume of their target month."""
    published = keep_latest_batches(select_oil_forecasts(_read_issued(spark, data_dir)))
    return join_target_month_actuals(published, read_monthly_oil(spark, data_dir))


def wells_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk dashboard: the wells most recently flagged for a negative margin."""
    scores = latest_risk_scores(_read_issued(spark, data_dir))
    month_micros = F.lit(scores.agg(F.unix_micros(F.max("mes"))).first()[0]).cast(
        "bigint"
    )
    return get_flagged_wells(
        scores, read_month_economics(spark, data_dir, F.timestamp_micros(month_micros))
    )


def forecast_rmse_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RMSE and bias of each run's oil forecasts."""
    return forecast_errors(
        _read_issued(spark, data_dir), read_monthly_oil(spark, data_dir)
    )


def forecast_skill_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skill of each run's oil forecasts relative to a persistence baseline."""
    return forecast_skill(
        _read_issued(spark, data_dir), read_monthly_oil(spark, data_dir)
    )


def risk_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ROC AUC of each run's risk scores."""
    return area_under_roc(
        _read_risk_scores(spark, data_dir), "risk_score", RISK_LABEL, ["run_id"]
    )


def risk_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix of each run's risk scores."""
    return confusion_matrix(
        _read_risk_scores(spark, data_dir), "risk_score", RISK_LABEL, ["run_id"]
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's precision and recall at every threshold."""
    return sweep_thresholds(_read_risk_scores(spark, data_dir))


def risk_calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calibration curve of each run's risk scores."""
    return calibration_curve(_read_risk_scores(spark, data_dir))
