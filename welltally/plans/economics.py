"""Well profitability analyses: loss streaks, payback, rates of return and price scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.functions.calendar import month_index
from welltally.functions.numeric import round_half_away
from welltally.plans.gold import sum_by_well_month, read_economics, join_monthly_price
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import PRICES, PRODUCTION
from welltally.sources.scratch import checkpoint

SCENARIO_PRICES = (40, 60, 80, 100)
PRICE_FLOOR = 40
# Each iteration resolves one bit of the rate, and 1 + rate has only 52 mantissa bits as a double.
BISECTION_ITERATIONS = 52


def find_loss_streaks(kpis: DataFrame) -> DataFrame:
    """Return each well's streaks of consecutive calendar months with a negative margin."""
    margins = checkpoint(
        kpis.filter("mes IS NOT NULL").select("pozo_id", "mes", "margen_usd")
    )
    # Gaps and islands: month index minus row number is constant within a streak.
    streak_id = month_index("mes") - F.row_number().over(
        Window.partitionBy("pozo_id").orderBy("mes")
    )
    return (
        margins.filter("margen_usd < 0")
        .withColumn("streak", streak_id)
        .groupBy("pozo_id", "streak")
        .agg(
            F.min("mes").alias("first_mes"),
            F.max("mes").alias("last_mes"),
            F.count("*").alias("n_months"),
            F.sum("margen_usd").alias("total_margen_usd"),
        )
        .withColumn("ongoing", F.col("last_mes") == margins.agg(F.max("mes")).scalar())
        .drop("streak")
    )


def explain_margin_changes(kpis: DataFrame) -> DataFrame:
    """Decompose each month-over-month margin change into volume, price and opex effects.

    The volume effect uses the previous month's price and the price effect uses the current month's
    volume, so that the effects sum to the total change.
    """
    kpi_struct = F.struct(
        "month", "oil_bbl", "precio_usd_bbl", "opex_usd", "margen_usd"
    )
    return (
        kpis.filter("margen_usd IS NOT NULL")
        .withColumn("month", month_index("mes"))
        .withColumn(
            "before",
            F.lag(kpi_struct).over(Window.partitionBy("pozo_id").orderBy("mes")),
        )
        .filter("month = before.month + 1")
        .selectExpr(
            "pozo_id",
            "mes",
            "margen_usd - before.margen_usd AS margin_change_usd",
            "(oil_bbl - before.oil_bbl) * before.precio_usd_bbl AS volume_effect_usd",
            "(precio_usd_bbl - before.precio_usd_bbl) * oil_bbl AS price_effect_usd",
            "before.opex_usd - opex_usd AS opex_effect_usd",
        )
    )


def with_cash_flow(kpis: DataFrame) -> DataFrame:
    """Drop rows with no month and add ``cash_flow``: margin minus capex, treating nulls as 0."""
    cash_flow = F.expr("coalesce(margen_usd, 0) - coalesce(capex_usd, 0)")
    return kpis.filter("mes IS NOT NULL").withColumn("cash_flow", cash_flow)


def find_payback(kpis: DataFrame) -> DataFrame:
    """Return each well's final and lowest cumulative cash balance and its payback month.

    The payback month is the first month from which the balance stays non-negative.
    """
    running_window = Window.partitionBy("pozo_id").orderBy("mes")
    deficit_month = F.when(F.col("balance") < 0, F.col("mes"))
    return (
        with_cash_flow(kpis)
        .withColumn("balance", F.round(F.sum("cash_flow").over(running_window), 2))
        .withColumn(
            "last_debt", F.max(deficit_month).over(Window.partitionBy("pozo_id"))
        )
        .groupBy("pozo_id")
        .agg(
            F.max_by("balance", "mes").alias("final_balance_usd"),
            F.min("balance").alias("lowest_balance_usd"),
            F.expr(
                "min(mes) FILTER (WHERE last_debt IS NULL OR mes > last_debt) AS payback_mes"
            ),
            F.expr("count_if(margen_usd IS NULL) AS months_without_margin"),
        )
    )


def solve_rate_of_return(kpis: DataFrame) -> DataFrame:
    """Compute each well's monthly internal rate of return (IRR), if bracketed by 0 and 1.

    A well has one cash flow per month, so they fit in an array. The bisection runs as a single
    expression over that array, with no extra jobs or shuffles regardless of the iteration count.
    """
    well_cash_flows = (
        with_cash_flow(kpis)
        .withColumn("month", month_index("mes"))
        .groupBy("pozo_id")
        .agg(
            F.round(F.sum("cash_flow"), 2).alias("net_cash_usd"),
            F.expr(
                "sort_array(collect_list(struct(month, cash_flow)) FILTER (WHERE cash_flow != 0))"
            ).alias("flows"),
        )
    )
    is_bracketed = (F.col("net_cash_usd") > 0) & (_net_present_value(F.lit(1.0)) < 0)
    irr = F.aggregate(
        F.expr(
            f"transform(sequence(1, {BISECTION_ITERATIONS}), halving -> pow(0.5, halving))"
        ),
        F.lit(0.0),
        lambda low, step: F.when(
            _net_present_value(low + step) > 0, low + step
        ).otherwise(low),
    )
    return well_cash_flows.withColumn("monthly_return", F.when(is_bracketed, irr)).drop(
        "flows"
    )


def _net_present_value(rate: Column) -> Column:
    first_month = F.expr("get(flows, 0).month")
    return F.aggregate(
        "flows",
        F.lit(0.0),
        lambda acc, flow: acc
        + flow["cash_flow"] / F.pow(1 + rate, flow["month"] - first_month),
    )


def simulate_price_scenarios(
    kpis: DataFrame, prices: Sequence[int] = SCENARIO_PRICES
) -> DataFrame:
    """Return the total margin and number of loss-making wells per month and scenario oil price."""
    revenue_expr = "scenario_price * oil_bbl"
    margin = round_half_away(
        f"({revenue_expr} - opex_usd)", 2, f"abs({revenue_expr}) + abs(opex_usd)"
    )
    return (
        kpis.filter("oil_bbl IS NOT NULL AND opex_usd IS NOT NULL")
        .withColumn("scenario_price", F.explode(F.lit(sorted(set(prices)))))
        .withColumn("margin", margin)
        .groupBy("mes", "scenario_price")
        .agg(
            F.count("*").alias("n_wells"),
            F.sum("margin").alias("total_margen_usd"),
            F.expr("count_if(margin < 0) AS loss_wells"),
            F.expr("sum(if(margin < 0, oil_bbl, 0)) AS loss_oil_bbl"),
        )
    )


def floored_revenue(
    production: DataFrame, prices: DataFrame, price_floor: float = PRICE_FLOOR
) -> DataFrame:
    """Compute monthly volumes and revenue with a price floor and daily volumes floored at 0."""
    daily_df = production.filter("fecha IS NOT NULL").withColumns(
        {
            "floored": F.least(*PRODUCTION.measures) < 0,
            **{measure: _clip_lower(measure, 0) for measure in PRODUCTION.measures},
        }
    )
    monthly_df = sum_by_well_month(
        daily_df, F.count_if("floored").alias("floored_days")
    )
    floored_price = _clip_lower("precio_usd_bbl", price_floor)
    return join_monthly_price(monthly_df, prices).select(
        "pozo_id",
        "mes",
        "oil_bbl",
        "gas_m3",
        "agua_bbl",
        "floored_days",
        floored_price.alias("precio_usd_bbl"),
        (floored_price * F.col("oil_bbl")).alias("ingreso_usd"),
    )


def _clip_lower(col_name: str, floor: float) -> Column:
    """Clip values below ``floor``. Unlike ``greatest``, this preserves nulls."""
    return F.expr(f"if({col_name} < {floor}, {floor}, {col_name})")


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of loss-making months, which identify shut-in candidates."""
    return find_loss_streaks(read_economics(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly margin changes broken down into volume, price and opex effects."""
    return explain_margin_changes(read_economics(spark, data_dir))


def capex_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month in which each well permanently recovered its capex."""
    return find_payback(read_economics(spark, data_dir, with_capex=True))


def well_rate_of_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's monthly IRR: the discount rate at which its margins equal its capex."""
    return solve_rate_of_return(read_economics(spark, data_dir, with_capex=True))


def price_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margins and losses at 40, 60, 80 and 100 USD per barrel."""
    return simulate_price_scenarios(read_economics(spark, data_dir))


def floored_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with volumes floored at 0 and the price at 40 USD."""
    production, prices = (
        read_silver_rows(spark, data_dir, feed) for feed in (PRODUCTION, PRICES)
    )
    return floored_revenue(production, prices)
