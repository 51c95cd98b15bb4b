"""Convert planned costs to the cost feed's schema and compare them with actual costs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.plans.gold import sum_by_well_month
from welltally.plans.silver import read_silver_rows
from welltally.sources.archive import read_archive
from welltally.sources.feeds import COSTS

DEFAULT_END_DAY = date(2025, 12, 18)


def with_plan_date_ranges(plan: DataFrame, end_day: date) -> DataFrame:
    """Derive each plan line's well ID and ``last_day`` (month end, capped at ``end_day``)."""
    return plan.filter(F.col("fecha") <= end_day).select(
        F.expr(
            "CASE WHEN well_no IS NOT NULL THEN format_string('W%02d', well_no) END AS pozo_id"
        ),
        "fecha",
        F.least(F.last_day("fecha"), F.lit(end_day)).alias("last_day"),
        "opex_usd",
        "capex_usd",
    )


def expand_to_days(plan: DataFrame, end_day: date) -> DataFrame:
    """Explode each plan line into one row per day. Amounts are already daily and are copied."""
    daily_df = with_plan_date_ranges(plan, end_day).withColumn(
        "day", F.explode(F.sequence("fecha", "last_day"))
    )
    return daily_df.selectExpr(
        "pozo_id", "string(day) AS fecha", "opex_usd", "capex_usd"
    )


def get_effective_plan_lines(plan: DataFrame, revisions: DataFrame) -> DataFrame:
    """Deduplicate plan lines by well and start date, keeping the latest saved line intact.

    Save times come from ``revisions``, the planning tool's log. Lines missing from the log are
    treated as the oldest. Ties are broken by highest opex, then highest capex.
    """
    line_cols = ["well_no", "fecha", *COSTS.measures]
    latest_revision = F.max(F.struct("revised_at", *COSTS.measures)).alias("latest")
    return (
        plan.withColumn("is_planned", F.lit(True))
        .unionByName(revisions, allowMissingColumns=True)
        .filter("well_no IS NOT NULL")
        .groupBy(line_cols)
        .agg(
            F.max("revised_at").alias("revised_at"),
            F.bool_or("is_planned").alias("is_planned"),
        )
        .filter("is_planned")
        .groupBy("well_no", "fecha")
        .agg(latest_revision)
        .select("well_no", "fecha", *(f"latest.{cost}" for cost in COSTS.measures))
    )


def aggregate_plan_by_month(plan: DataFrame, end_day: date) -> DataFrame:
    """Sum planned costs per well and month without exploding the lines into daily rows.

    Each line from :func:`get_effective_plan_lines` applies until the well's next line starts.
    """
    next_start = "lead(fecha) OVER (PARTITION BY pozo_id ORDER BY fecha)"
    effective_days = f"datediff(least({next_start}, date_add(last_day, 1)), fecha)"
    amount_exprs = (f"{cost} * {effective_days} AS {cost}" for cost in COSTS.measures)
    return sum_by_well_month(
        with_plan_date_ranges(plan, end_day).selectExpr(
            "pozo_id", "fecha", *amount_exprs
        )
    )


def compare_with_plan(costs: DataFrame, plan: DataFrame, end_day: date) -> DataFrame:
    """Compare planned and actual costs up to ``end_day`` for every well-month that has either."""
    actual_df = sum_by_well_month(
        costs.filter(F.col("pozo_id").isNotNull() & (F.col("fecha") <= end_day))
    )
    planned_df = aggregate_plan_by_month(plan, end_day).withColumnsRenamed(
        {cost: f"planned_{cost}" for cost in COSTS.measures}
    )
    amount_exprs = (
        expr
        for cost in COSTS.measures
        for expr in (
            f"planned_{cost}",
            cost,
            f"{cost} - planned_{cost} AS excess_{cost}",
        )
    )
    return planned_df.join(actual_df, ["pozo_id", "mes"], "full").selectExpr(
        "pozo_id", "mes", *amount_exprs
    )


def cost_plan_to_daily(
    spark: SparkSession, data_dir: str, end_day: date = DEFAULT_END_DAY
) -> DataFrame:
    """Return the archived cost plan as daily rows up to ``end_day``."""
    return expand_to_days(read_archive(spark, data_dir, "cost_plan"), end_day)


def cost_plan_variance(
    spark: SparkSession, data_dir: str, end_day: date = DEFAULT_END_DAY
) -> DataFrame:
    """Return the variance of actual against planned costs per well and month."""
    table_names = ("cost_plan", "cost_plan_revisions")
    plan = get_effective_plan_lines(
        *(read_archive(spark, data_dir, name) for name in table_names)
    )
    return compare_with_plan(read_silver_rows(spark, data_dir, COSTS), plan, end_day)
