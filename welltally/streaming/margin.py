"""Daily margins, written as soon as a day's production and costs have both arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start, period_from_timestamp
from welltally.operators.footprint import PartitionKeyFilter
from welltally.operators.placement import BalancedPartitioner
from welltally.operators.upsert import upsert
from welltally.plans.gold import get_monthly_prices, join_monthly_price
from welltally.plans.silver import read_silver_rows
from welltally.sources.feeds import COSTS, PRICES, PRODUCTION
from welltally.sources.lakehouse import Lakehouse
from welltally.streaming.runner import run_available_now
from welltally.streaming.silver import stream_archive_to_silver
from welltally.tables import DAILY_MARGIN, MARGIN_PRICES, SILVER, WELL_DAY_KEY

SOURCE_TABLES = (SILVER[PRODUCTION], SILVER[COSTS])


def compute_daily_margins(
    production: DataFrame,
    costs: DataFrame,
    prices: DataFrame,
    partitioner: BalancedPartitioner | None = None,
) -> DataFrame:
    """Compute the margin of each well-day present in both silver tables, at its monthly price."""
    oil_df = production.selectExpr(
        *WELL_DAY_KEY, "aceite_bbl", "landed_at AS complete_at"
    )
    opex_df = costs.selectExpr(*WELL_DAY_KEY, "opex_usd", "landed_at AS complete_at")
    combined_df = oil_df.unionByName(opex_df, allowMissingColumns=True)
    rows = combined_df.dropna(subset=WELL_DAY_KEY).withColumn("sides", F.lit(1))
    daily_df = (
        partitioner.reduce(rows, _join_production_and_costs)
        if partitioner
        else _join_production_and_costs(rows, WELL_DAY_KEY)
    )
    return _add_price_and_margin(
        daily_df.filter(F.col("sides") == len(SOURCE_TABLES)), prices
    )


def update_daily_margin(
    lake: Lakehouse, prices: DataFrame, files_per_batch: int | None = None
) -> None:
    """Upsert margins for the well-days written to either silver table since the last run.

    Months whose price has changed are repriced first, so a late quote also updates existing rows.
    Costs can lag production by any amount, so a stream-stream join could never evict its state.
    Instead, unmatched rows stay in their silver tables, where they are stored anyway.
    """

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        key_filter = PartitionKeyFilter(changes_df, DAILY_MARGIN)
        production, costs = (
            key_filter.narrow(lake.read(table)) for table in SOURCE_TABLES
        )
        margins = compute_daily_margins(
            production, costs, prices, BalancedPartitioner(changes_df, DAILY_MARGIN)
        )
        upsert(lake, DAILY_MARGIN, margins, within=key_filter, gathered=True)

    production_stream, costs_stream = (
        lake.stream(table, files_per_batch).select(*WELL_DAY_KEY, "period")
        for table in SOURCE_TABLES
    )
    _apply_price_changes(lake, prices)
    run_available_now(
        production_stream.union(costs_stream), lake, DAILY_MARGIN, process_batch
    )
    if not lake.exists(DAILY_MARGIN):
        margins = compute_daily_margins(*map(lake.read, SOURCE_TABLES), prices)
        lake.declare(DAILY_MARGIN, DAILY_MARGIN.partition.assign(margins).dtypes)


def _join_production_and_costs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows by key. Keys are unique per silver table, so ``max`` picks the only measure."""
    aggregates = (
        F.max(name).alias(name) for name in ("aceite_bbl", "opex_usd", "complete_at")
    )
    return rows.groupBy(*keys).agg(F.sum("sides").alias("sides"), *aggregates)


def _add_price_and_margin(daily_df: DataFrame, prices: DataFrame) -> DataFrame:
    return join_monthly_price(
        daily_df.withColumn("mes", month_start("fecha")), prices
    ).selectExpr(
        *WELL_DAY_KEY,
        "aceite_bbl",
        "opex_usd",
        "precio_usd_bbl",
        "precio_usd_bbl * aceite_bbl - opex_usd AS margen_usd",
        "complete_at",
    )


def _apply_price_changes(lake: Lakehouse, prices: DataFrame) -> None:
    current_prices = get_monthly_prices(prices)
    if lake.exists(DAILY_MARGIN):
        lake.finish_rewrites(DAILY_MARGIN)
        lake.declare(MARGIN_PRICES, current_prices.dtypes)
        applied_prices = lake.read(MARGIN_PRICES).toDF("mes", "applied")
        changed_prices = current_prices.join(applied_prices, "mes", "full").filter(
            "NOT applied <=> precio_usd_bbl"
        )
        if not (
            periods := changed_prices.agg(
                F.collect_set(period_from_timestamp("mes"))
            ).first()[0]
        ):
            return
        daily_df = (
            lake.read(DAILY_MARGIN)
            .filter(F.col("period").isin(periods))
            .drop("precio_usd_bbl")
        )
        lake.rewrite_partitions(
            DAILY_MARGIN,
            DAILY_MARGIN.partition.assign(_add_price_and_margin(daily_df, prices)),
        )
    lake.replace(MARGIN_PRICES, current_prices)


def stream_daily_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived production and cost feeds and return the daily margins."""
    lake = stream_archive_to_silver(spark, data_dir, PRODUCTION, COSTS)
    update_daily_margin(lake, read_silver_rows(spark, data_dir, PRICES))
    return lake.read(DAILY_MARGIN).drop("period")
