"""Prediction intervals for the oil forecast at a chosen coverage level.

Uses split conformal prediction (Lei et al., "Distribution-free predictive inference for
regression", 2018): the model's residuals on held-out rows determine the interval width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.models.fitted import predict_oil
from welltally.models.training import (
    IS_TEST,
    TrainingResult,
    create_archive_experiment,
    train_oil_model,
)
from welltally.plans.features import OIL_LABEL, select_scorable_rows
from welltally.plans.forecasts import FORECAST
from welltally.tables import FEATURES, WELL_MONTH_KEY

COVERAGE = 0.9
QUANTILE_ERROR = 0.0001
# Residuals grow with well size, so normalize them by the forecast, with a floor of one barrel.
RESIDUAL_SCALE = f"greatest(abs({FORECAST}), 1)"


def forecast_with_intervals(
    training_result: TrainingResult, df: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Add the forecast and its prediction interval, ``low_bbl`` to ``high_bbl``, to ``df``."""
    calibration_df = training_result.rows.filter(IS_TEST)
    quantile_level = min(1.0, coverage * (1 + 1 / calibration_df.count()))
    residuals_df = predict_oil(
        training_result.model, calibration_df, FORECAST
    ).selectExpr(f"abs({OIL_LABEL} - {FORECAST}) / {RESIDUAL_SCALE} AS miss")
    half_width = residuals_df.approxQuantile("miss", [quantile_level], QUANTILE_ERROR)[
        0
    ] * F.expr(RESIDUAL_SCALE)
    return predict_oil(training_result.model, df, FORECAST).withColumns(
        {
            "low_bbl": F.col(FORECAST) - half_width,
            "high_bbl": F.col(FORECAST) + half_width,
        }
    )


def oil_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's oil for every scorable well, with a 90% prediction interval."""
    run_log = create_archive_experiment(spark, data_dir)
    wells = select_scorable_rows(run_log.lake.read(FEATURES))
    intervals_df = forecast_with_intervals(train_oil_model(run_log), wells)
    return intervals_df.select(*WELL_MONTH_KEY, FORECAST, "low_bbl", "high_bbl")
