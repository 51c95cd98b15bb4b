"""Approximate statistics from fixed-size sketches, for monitoring feeds too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start
from welltally.plans.gold import read_kpis
from welltally.plans.silver import read_valid_lines
from welltally.sources.feeds import PRODUCTION

# 2**14 hashes per sketch: exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_BITS = 14
QUANTILE_KPIS = ("lifting_cost_usd_bbl", "gor", "rentabilidad_pct")
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.0275


def estimate_reporting_counts(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct wells and well-days per month.

    The row with a null month holds the grand total. A theta sketch keeps the smallest hashes it has
    seen, so duplicates and row order do not affect the estimate, and the monthly sketches merge
    into the overall one without a second pass.
    """
    monthly_sketches = (
        readings.groupBy(month_start("fecha").alias("mes"))
        .agg(
            F.count("fecha").alias("rows"),
            F.theta_sketch_agg("pozo_id", SKETCH_BITS).alias("wells"),
            F.theta_sketch_agg(F.xxhash64("pozo_id", "fecha"), SKETCH_BITS).alias(
                "well_days"
            ),
        )
        .filter("rows > 0")
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS)).alias(
            f"approx_{sketch}"
        )
        for sketch in ("wells", "well_days")
    )
    overall = monthly_sketches.agg(
        F.expr("coalesce(sum(rows), 0) AS n_rows"), *estimates
    )
    monthly = monthly_sketches.selectExpr(
        "mes",
        "rows AS n_rows",
        "theta_sketch_estimate(wells) AS approx_wells",
        "theta_sketch_estimate(well_days) AS approx_well_days",
    )
    return monthly.unionByName(overall, allowMissingColumns=True)


def estimate_quantiles(kpis: DataFrame) -> DataFrame:
    """Estimate the monthly p10, p50 and p90 across wells for each KPI in ``QUANTILE_KPIS``."""
    return (
        kpis.unpivot("mes", list(QUANTILE_KPIS), "kpi", "value")
        .filter("mes IS NOT NULL AND value IS NOT NULL")
        .groupBy("mes", "kpi")
        .agg(
            F.count("*").alias("n_wells"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "mes", "kpi", "n_wells", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def find_heavy_hitters(
    readings: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the wells that account for at least ``share`` of all rows.

    Memory use depends only on ``share``. The first pass keeps 2/``share`` Misra-Gries counters,
    which are guaranteed to include every heavy hitter. The second pass counts only those candidates
    and puts all other wells in a single group.
    """
    wells = readings.select("pozo_id")
    candidates = wells.freqItems(["pozo_id"], share / 2).first()[0]
    candidate_id = F.when(F.col("pozo_id").isin(candidates), F.col("pozo_id"))
    return (
        wells.groupBy(candidate_id.alias("pozo_id"))
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", F.expr("sum(approx_rows) OVER ()"))
        .filter(f"pozo_id IS NOT NULL AND approx_rows >= {share} * total_rows")
    )


def approx_reporting_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wells and well-days per month in the raw feed, to gauge duplication."""
    return estimate_reporting_counts(read_valid_lines(spark, data_dir, PRODUCTION))


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the ratio KPIs whose means are sensitive to outliers."""
    return estimate_quantiles(read_kpis(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells that send a disproportionate share of the production feed's rows."""
    return find_heavy_hitters(read_valid_lines(spark, data_dir, PRODUCTION))
