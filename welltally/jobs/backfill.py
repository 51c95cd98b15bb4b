"""Point-in-time model features as of each month's close, so late data cannot leak into backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.calendar import day_start, month_start, to_utc_date
from welltally.plans.audits import DAYS_UNTIL_CLOSE
from welltally.plans.features import (
    FEATURE_NAMES,
    HAS_ALL_FEATURES,
    HISTORY_ROWS,
    with_features,
)
from welltally.plans.gold import (
    KPI_COLUMNS,
    aggregate_monthly_totals,
    union_daily_records,
)
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import OPEX, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.tables import FEATURE_HISTORY, WELL_MONTH_KEY

MEASURES = ("aceite_bbl", "gas_m3", "opex_usd")
KPI_NAMES = ("oil_bbl", "opex_usd", "lifting_cost_usd_bbl", "gor")


def compute_features_at_close(
    production_df: DataFrame,
    costs_df: DataFrame,
    days_until_close: int = DAYS_UNTIL_CLOSE,
) -> DataFrame:
    """Compute features as of the close for each well-month that had a reading by then.

    Silver keeps the first delivery of each key, so any past state of silver equals the current one
    minus the rows that landed later. Daily rows are therefore pre-aggregated once, by month and by
    the first close that included them, rather than rescanned for every close.
    """
    first_close = F.trunc(
        F.date_sub(to_utc_date("landed_at"), days_until_close), "month"
    )
    partial_totals_df = (
        union_daily_records(production_df, costs_df, "landed_at")
        .groupBy(
            "pozo_id",
            F.trunc("fecha", "month").alias("fecha"),
            first_close.alias("known"),
        )
        .agg(
            F.bool_or("is_reading").alias("is_reading"),
            *(F.sum(m).alias(m) for m in MEASURES),
        )
    )
    # Treat each (well, close month) pair as a separate well to reuse the KPI and feature logic.
    as_of_key = F.struct(F.col("pozo_id").alias("well"), "month")
    totals_df = aggregate_monthly_totals(
        _explode_by_close_month(partial_totals_df).withColumn("pozo_id", as_of_key)
    )
    kpis = [kpi for kpi in KPI_COLUMNS if kpi.name in KPI_NAMES]
    unrounded_df = totals_df.selectExpr("*", *(kpi.exact() for kpi in kpis))
    return (
        with_features(
            unrounded_df.select(*WELL_MONTH_KEY, *(kpi.stored() for kpi in kpis)),
            FEATURE_NAMES,
        )
        .filter(F.col("mes") == month_start("pozo_id.month"))
        .select(
            F.col("pozo_id.well").alias("pozo_id"),
            "mes",
            day_start(f"last_day(pozo_id.month) + {days_until_close + 1}").alias(
                "closed_at"
            ),
            "oil_bbl",
            "opex_usd",
            *FEATURE_NAMES,
            F.expr(HAS_ALL_FEATURES).alias("scorable"),
        )
    )


def _explode_by_close_month(partial_totals_df: DataFrame) -> DataFrame:
    """Repeat each partial total for every close ``month`` that includes it and may look back to it.

    A month reported by its own close has a row at every later close, so the feature lookback never
    spans more than ``HISTORY_ROWS`` such months. This keeps the cost linear in a well's age.
    """
    on_time_month = F.expr("CASE WHEN is_reading AND known <= fecha THEN fecha END")
    close_months = F.sort_array(
        F.collect_set(on_time_month).over(Window.partitionBy("pozo_id"))
    )
    later_closes = F.expr("filter(closes, month -> fecha IS NULL OR month >= fecha)")
    return (
        partial_totals_df.withColumn("closes", close_months)
        .withColumn("month", F.explode(F.slice(later_closes, 1, HISTORY_ROWS)))
        .filter("known <= month")
    )


def rebuild_feature_history(
    lake: Lakehouse, production_df: DataFrame, costs_df: DataFrame
) -> None:
    """Recompute and overwrite the feature history for all closes from the given silver rows."""
    lake.replace(FEATURE_HISTORY, compute_features_at_close(production_df, costs_df))


def point_in_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the features available for scoring each well at each month's close."""
    lake = Lakehouse.scratch(spark)
    production_df, costs_df = (
        read_silver_rows(spark, data_dir, feed) for feed in (PRODUCTION, OPEX)
    )
    rebuild_feature_history(lake, production_df, costs_df)
    return lake.read(FEATURE_HISTORY)
