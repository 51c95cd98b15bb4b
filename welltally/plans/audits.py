"""Data quality audits: file lineage, feed completeness and records excluded from the KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import day_start, month_start_after, to_utc_date
from welltally.operators.dedupe import delivery_sort_key, keep_first_delivery
from welltally.plans.gold import sum_by_well_month, join_monthly_price
from welltally.plans.silver import (
    parse_valid_lines,
    parse_lines,
    read_silver_rows,
    read_valid_lines,
    build_reported_day_bitmap,
)
from welltally.sources.archive import read_archive
from welltally.sources.feeds import COSTS, FEEDS, OIL, PRICES, PRODUCTION, Feed
from welltally.sources.scratch import checkpoint

GRID_MONTHS_BACK = 18
DAYS_UNTIL_CLOSE = 5


def summarize_file_lineage(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows of each source file that were dropped, superseded or kept in silver."""
    valid_condition = " AND ".join(
        [
            "true",
            *(
                rule.condition
                for rule in feed.bronze_rules
                if rule.on_failure == "drop"
            ),
        ]
    )
    file_stats = (
        parse_lines(raw_lines, feed)
        .groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("rows_in"),
            F.expr(f"count_if({valid_condition}) AS rows_admitted"),
            F.min("fecha").alias("first_fecha"),
            F.max("fecha").alias("last_fecha"),
        )
    )
    # Measures only break ties within a file, so they don't affect which file's row is kept.
    deduplicated_df = keep_first_delivery(
        parse_valid_lines(raw_lines, feed), feed.keys, measures=()
    )
    kept_counts = deduplicated_df.groupBy("source_file").agg(F.count("*").alias("kept"))
    return file_stats.join(kept_counts, "source_file", "left").selectExpr(
        f"'{feed.name}' AS feed",
        "source_file",
        "landed_at",
        "rows_in",
        "rows_in - rows_admitted AS rows_dropped",
        "rows_admitted - coalesce(kept, 0) AS rows_superseded",
        "coalesce(kept, 0) AS rows_kept",
        "first_fecha",
        "last_fecha",
    )


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Return well-days with conflicting duplicates, with the kept, min and max oil volumes."""
    versions = readings.groupBy(*PRODUCTION.fields).agg(
        F.count("*").alias("copies"),
        F.expr(f"min({delivery_sort_key(PRODUCTION.measures)}) AS earliest"),
    )
    daily_stats = versions.groupBy(*PRODUCTION.keys).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min_by("aceite_bbl", "earliest").alias("kept_oil_bbl"),
        F.min("aceite_bbl").alias("min_oil_bbl"),
        F.max("aceite_bbl").alias("max_oil_bbl"),
    )
    return daily_stats.filter("n_versions > 1")


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return the date ranges with no readings between each well's first and last reading."""
    # Only the first and last day of each run of reported days in a month can border a gap.
    run_boundaries = (
        build_reported_day_bitmap(readings)
        .withColumn("month", to_utc_date("mes"))
        .withColumn("edge_bits", F.expr("day_bits & ~(day_bits << 1 & day_bits >> 1)"))
        .selectExpr(
            "*",
            "explode(filter(sequence(0, 30), d -> getbit(edge_bits, d) = 1)) AS day",
        )
        .selectExpr(
            "pozo_id",
            "date_add(month, day) AS fecha",
            "getbit(day_bits, day + 1) = 0 AS closes_run",
        )
    )
    return (
        run_boundaries.selectExpr(
            "*", "lead(fecha) OVER (PARTITION BY pozo_id ORDER BY fecha) AS resumed"
        )
        .filter("closes_run AND datediff(resumed, fecha) > 1")
        .selectExpr(
            "pozo_id",
            "date_add(fecha, 1) AS gap_start",
            "date_sub(resumed, 1) AS gap_end",
            "datediff(resumed, fecha) - 1 AS missing_days",
        )
    )


def coverage_grid(
    readings: DataFrame,
    costs: DataFrame,
    prices: DataFrame,
    months_back: int = GRID_MONTHS_BACK,
) -> DataFrame:
    """Report production, cost and price coverage for every well and month.

    The grid spans the latest production month and the ``months_back`` months before it.
    """
    day_count = "bigint(bit_count(day_bits))"
    production_days = build_reported_day_bitmap(readings).selectExpr(
        "pozo_id", "mes", f"{day_count} AS production_days"
    )
    cost_days = build_reported_day_bitmap(costs).selectExpr(
        "pozo_id", "mes", f"{day_count} AS cost_days"
    )
    coverage_df = checkpoint(
        production_days.join(
            cost_days.filter("pozo_id IS NOT NULL"), ["pozo_id", "mes"], "full"
        )
    )
    latest_month = coverage_df.filter("production_days > 0").agg(F.max("mes")).scalar()
    grid_df = (
        coverage_df.select("pozo_id")
        .distinct()
        .withColumn("latest", latest_month)
        .filter("latest IS NOT NULL")
        .withColumn("offset", F.expr(f"explode(sequence({-months_back}, 0))"))
        .select("pozo_id", month_start_after("latest", "offset").alias("mes"))
    )
    return join_monthly_price(
        grid_df.join(coverage_df, ["pozo_id", "mes"], "left"), prices
    ).selectExpr(
        "pozo_id",
        "mes",
        "coalesce(production_days, 0) AS production_days",
        "coalesce(cost_days, 0) AS cost_days",
        "precio_usd_bbl IS NOT NULL AS has_price",
    )


def find_restatements(
    production: DataFrame, prices: DataFrame, days_until_close: int = DAYS_UNTIL_CLOSE
) -> DataFrame:
    """Return well-months with readings that arrived after close, and the oil and revenue added."""
    close_time = day_start(f"date_add(last_day(fecha), {days_until_close + 1})")
    monthly_df = sum_by_well_month(
        production.withColumn("late", F.col("landed_at") >= close_time),
        F.expr("count_if(late) AS late_days"),
        F.expr("sum(aceite_bbl) FILTER (WHERE NOT late) AS oil_at_close_bbl"),
        F.expr("sum(aceite_bbl) FILTER (WHERE late) AS late_oil_bbl"),
    )
    return join_monthly_price(monthly_df.filter("late_days > 0"), prices).selectExpr(
        "pozo_id",
        "mes",
        "late_days",
        "oil_at_close_bbl",
        "late_oil_bbl",
        "late_oil_bbl * precio_usd_bbl AS late_revenue_usd",
    )


def find_unmatched_costs(costs: DataFrame, readings: DataFrame) -> DataFrame:
    """Return monthly costs that have no matching KPI row, with the reason."""
    # collect_set stays small: it holds at most one entry per calendar month for each well.
    production_months = (
        build_reported_day_bitmap(readings)
        .groupBy("pozo_id")
        .agg(F.collect_set("mes").alias("months"))
    )
    reason_expr = """
        CASE WHEN pozo_id IS NULL THEN 'no_well'
             WHEN mes IS NULL THEN 'no_date'
             WHEN months IS NULL THEN 'unknown_well'
             WHEN NOT array_contains(months, mes) THEN 'no_production' END AS reason
    """
    return (
        sum_by_well_month(costs, F.count("*").alias("cost_days"))
        .join(production_months, "pozo_id", "left")
        .selectExpr("pozo_id", "mes", reason_expr, "cost_days", "opex_usd", "capex_usd")
        .filter("reason IS NOT NULL")
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped, superseded and kept row counts for every source file of the three feeds."""
    summaries = (
        summarize_file_lineage(read_archive(spark, data_dir, f.archive), f)
        for f in FEEDS
    )
    return reduce(DataFrame.unionByName, summaries)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-days where deduplication discards a reading with different values."""
    return find_conflicts(read_valid_lines(spark, data_dir, PRODUCTION))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each well's readings, which cause its monthly totals to be understated."""
    return find_gaps(read_valid_lines(spark, data_dir, PRODUCTION))


def well_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production, cost and price coverage per well-month in the reporting period."""
    readings, costs = (
        read_valid_lines(spark, data_dir, feed) for feed in (PRODUCTION, COSTS)
    )
    return coverage_grid(readings, costs, read_silver_rows(spark, data_dir, PRICES))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed months that were restated by late-arriving readings."""
    return find_restatements(
        read_silver_rows(spark, data_dir, OIL),
        read_silver_rows(spark, data_dir, PRICES),
    )


def unmatched_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the costs excluded from the KPI table."""
    costs = read_silver_rows(spark, data_dir, COSTS)
    return find_unmatched_costs(costs, read_valid_lines(spark, data_dir, PRODUCTION))
