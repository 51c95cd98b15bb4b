"""Recursive multi-step forecasting, where each month's forecast is fed back in as history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start_after
from welltally.models.fitted import Model, predict_oil
from welltally.models.training import create_archive_experiment, train_oil_model
from welltally.plans.features import HISTORY_ROWS, LAGS, select_scorable_rows
from welltally.tables import FEATURES

HORIZON_MONTHS = 6


def forecast_recursively(
    model: Model, features: DataFrame, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast oil production for each scorable well over the next ``months`` months.

    Each well's recent history and forecasts are kept as columns, so all steps run in one stage.
    """
    well_window = Window.partitionBy("pozo_id").orderBy("mes")
    lag_cols = {
        f"oil_{n}_ago": F.lag("oil_bbl", n).over(well_window)
        for n in range(HISTORY_ROWS - 1)
    }
    wells = select_scorable_rows(features.withColumns(lag_cols), *lag_cols)
    history_cols, step_structs = list(lag_cols), []
    for horizon in range(1, months + 1):
        if horizon > 1:
            wells = _recompute_oil_features(wells, history_cols)
        forecast_col = f"oil_in_{horizon}"
        ma3_col = f"ma3_at_{horizon}"
        wells = predict_oil(
            model, wells.withColumn(ma3_col, F.col("oil_bbl_ma3")), forecast_col
        )
        history_cols.insert(0, forecast_col)
        step_structs.append(
            f"({horizon} AS horizon, {ma3_col} AS input_ma3, {forecast_col} AS y_hat_oil_bbl)"
        )
    return wells.selectExpr(
        "pozo_id", "mes", f"inline(array({', '.join(step_structs)}))"
    ).select(
        "pozo_id",
        "horizon",
        month_start_after("mes", "horizon").alias("target_mes"),
        "input_ma3",
        "y_hat_oil_bbl",
    )


def _recompute_oil_features(wells: DataFrame, history_cols: Sequence[str]) -> DataFrame:
    """Recompute the six oil features from ``history_cols``, which are ordered newest first.

    A scorable well may have null oil for its latest month. The model does not accept nulls, so when
    that month becomes a lag feature it is imputed with the three-month moving average.
    """
    last_three = history_cols[:3]
    squared_deviations = [
        f"pow({col_name} - oil_bbl_ma3, 2)" for col_name in last_three
    ]
    feature_exprs = {
        **{
            f"oil_bbl_lag{lag}": f"coalesce({history_cols[lag]}, oil_bbl_ma3)"
            for lag in LAGS
        },
        "oil_bbl_ma6": _mean_sql(history_cols[:HISTORY_ROWS]),
        "oil_bbl_std3": f"sqrt({_mean_sql(squared_deviations, degrees_lost=1)})",
    }
    ma3_df = wells.withColumn("oil_bbl_ma3", F.expr(_mean_sql(last_three)))
    return ma3_df.withColumns(
        {name: F.expr(expr) for name, expr in feature_exprs.items()}
    )


def _mean_sql(exprs: Sequence[str], degrees_lost: int = 0) -> str:
    """Build SQL for the mean of the non-null ``exprs``, dividing by ``count - degrees_lost``."""
    total = " + ".join(f"coalesce({expr}, 0)" for expr in exprs)
    count = " + ".join(f"int({expr} IS NOT NULL)" for expr in exprs)
    return f"({total}) / ({count} - {degrees_lost})"


def recursive_oil_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of oil production for every scorable well in the archived feeds."""
    run_log = create_archive_experiment(spark, data_dir)
    return forecast_recursively(
        train_oil_model(run_log).model, run_log.lake.read(FEATURES)
    )
