"""Decline curve analysis: oil decline rates, water cut trends and economic limits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions import huber
from welltally.functions.calendar import to_utc_date
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import OIL, OPEX, PRICES, PRODUCTION

MIN_POINTS = 30
# Readings dated more than this many days before they landed are attributed to a clock reset.
MAX_DELAY_DAYS = 365
# Log-oil residuals above this (about 10%) are penalized linearly instead of quadratically.
HUBER_DELTA = 0.1
MIN_DAILY_DECLINE = 1e-6
DAYS_PER_YEAR = 365

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(huber)


def fit_decline(production: DataFrame) -> DataFrame:
    """Fit an exponential decline curve per well by least squares on log daily oil."""
    well_stats = _aggregate_per_well(
        production,
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
        F.avg("day").alias("mean_day"),
        F.avg("log_oil").alias("mean_log_oil"),
        F.regr_slope("log_oil", "day").alias("slope"),
    )
    return well_stats.selectExpr(
        "pozo_id",
        "n_days",
        "first_fecha",
        "last_fecha",
        "exp(mean_log_oil + slope * (unix_date(first_fecha) - mean_day)) AS start_rate_bbl",
        "exp(mean_log_oil + slope * (unix_date(last_fecha) - mean_day)) AS end_rate_bbl",
        "0 - expm1(slope) AS daily_decline",
    )


def fit_robust_decline(production: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Like :func:`fit_decline`, but with Huber loss for robustness to partial days and typos.

    Silver has one row per well and day, so a well's points fit in a small array even if its meter
    sends many duplicates. Each well is fitted within one task, which takes a single shuffle instead
    of one per iteration.
    """

    @F.pandas_udf("start_rate_bbl double, end_rate_bbl double")
    def fit_rates(days: pd.Series, log_oils: pd.Series) -> pd.DataFrame:
        log_endpoints = [
            huber.fit_huber_line(x, y, delta) for x, y in zip(days, log_oils)
        ]
        return pd.DataFrame(
            np.exp(log_endpoints), columns=["start_rate_bbl", "end_rate_bbl"]
        )

    points = F.expr("sort_array(collect_list(struct(day, log_oil))) AS points")
    well_points = _aggregate_per_well(production, points)
    fitted_df = well_points.withColumn(
        "rates", fit_rates("points.day", "points.log_oil")
    )
    return fitted_df.select("pozo_id", "n_days", "rates.*")


def fit_water_cut(production: DataFrame) -> DataFrame:
    """Compute each well's overall water cut (water / total liquids) and its linear trend.

    A steep rise signals water breakthrough before the lost oil shows in the margin. All days with
    liquids and no negative volume are included, even water-only days. Days without a plausible date
    are excluded from the trend only, which is null if fewer than two days remain.
    """
    valid_df = production.where(
        "aceite_bbl >= 0 AND agua_bbl >= 0 AND aceite_bbl + agua_bbl > 0"
    )
    well_stats = (
        valid_df.withColumn("day", F.when(_has_plausible_date(), F.unix_date("fecha")))
        .withColumn("cut", F.expr("agua_bbl / (agua_bbl + aceite_bbl)"))
        .groupBy("pozo_id")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("sum(agua_bbl) / sum(agua_bbl + aceite_bbl) AS water_cut"),
            F.expr("regr_slope(cut, day) AS slope"),
            F.expr(
                "regr_avgy(cut, day) + regr_slope(cut, day) * (max(day) - avg(day)) AS end_cut"
            ),
        )
    )
    return well_stats.selectExpr(
        "pozo_id",
        "n_days",
        "water_cut",
        "CASE WHEN end_cut < 0 THEN 0 WHEN end_cut > 1 THEN 1 ELSE end_cut END AS end_water_cut",
        f"{DAYS_PER_YEAR} * slope AS yearly_rise",
    )


def project_to_limit(
    curves: DataFrame, costs: DataFrame, prices: DataFrame
) -> DataFrame:
    """Extrapolate each decline curve to the oil rate that just covers opex at the latest price."""
    valid_prices = prices.where("fecha IS NOT NULL AND precio_usd_bbl > 0")
    latest_price = valid_prices.agg(F.max_by("precio_usd_bbl", "fecha")).scalar()
    avg_opex = (
        costs.where("fecha IS NOT NULL")
        .groupBy("pozo_id")
        .agg(F.avg("opex_usd").alias("opex"))
    )

    def build_remaining_expr(numerator: str) -> str:
        return f"""CASE WHEN end_rate_bbl <= limit_rate_bbl THEN 0
                        WHEN limit_rate_bbl > 0 AND daily_decline >= {MIN_DAILY_DECLINE}
                        THEN {numerator} / -log1p(-daily_decline) END"""

    return (
        curves.join(avg_opex, "pozo_id", "left")
        .withColumn("limit_rate_bbl", F.col("opex") / latest_price)
        .selectExpr(
            "pozo_id",
            "limit_rate_bbl",
            f"{build_remaining_expr('ln(end_rate_bbl / limit_rate_bbl)')} AS days_left",
            f"{build_remaining_expr('(end_rate_bbl - limit_rate_bbl)')} AS remaining_bbl",
        )
    )


def _has_plausible_date() -> Column:
    return F.datediff(to_utc_date("landed_at"), "fecha").between(0, MAX_DELAY_DAYS)


def _aggregate_per_well(production: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate producing days with plausible dates per well, requiring at least ``MIN_POINTS``."""
    return (
        production.where((F.col("aceite_bbl") > 0) & _has_plausible_date())
        .selectExpr("*", "unix_date(fecha) AS day", "ln(aceite_bbl) AS log_oil")
        .groupBy("pozo_id")
        .agg(F.count("*").alias("n_days"), *aggregates)
        .where(F.col("n_days") >= MIN_POINTS)
    )


def decline_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exponential decline fit for each well."""
    return fit_decline(read_silver_rows(spark, data_dir, OIL))


def robust_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outlier-resistant exponential decline fit for each well."""
    return fit_robust_decline(read_silver_rows(spark, data_dir, OIL))


def water_cut_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's water cut and its yearly rate of increase."""
    return fit_water_cut(read_silver_rows(spark, data_dir, PRODUCTION))


def economic_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and barrels remaining until each well's revenue no longer covers opex."""
    costs, prices = (read_silver_rows(spark, data_dir, feed) for feed in (OPEX, PRICES))
    return project_to_limit(decline_curve_fit(spark, data_dir), costs, prices)
