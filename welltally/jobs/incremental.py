"""Update the monthly KPIs incrementally on each load, without rescanning the daily history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.functions.calendar import period_from_date
from welltally.jobs.medallion import iter_archived_loads
from welltally.operators.footprint import PartitionKeyFilter, KeyBloomFilter
from welltally.operators.upsert import overwrite_rows
from welltally.plans.gold import (
    MONTHLY_SUMS,
    CUMULATIVE_COLUMNS,
    derive_kpis,
    aggregate_monthly_totals,
    union_daily_records,
)
from welltally.sources.feeds import COSTS, FEEDS, PRICES, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import staged_table
from welltally.streaming.silver import merge_into_silver
from welltally.tables import (
    BY_MONTH,
    INCREMENTAL_KPIS,
    SILVER,
    WELL_MONTH_KEY,
    WELL_PERIOD_KEY,
)

MONTHLY_LOAD_CUTOFFS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (10, 11, 12)
)


def apply_load(lake: Lakehouse, batch_id: int, load: Mapping[Feed, DataFrame]) -> None:
    """Merge one load of raw lines into silver, then upsert the affected KPI rows.

    New readings or costs affect their well-month and the well's running totals in later months;
    only those wells' rows are shuffled. A new price does not affect running totals, so only its
    month is repriced. Reapplying a load is idempotent, even after an interrupted run.
    """
    merge_tasks = (
        partial(merge_into_silver, lake, feed, load[feed], batch_id) for feed in FEEDS
    )
    readings_df, costs_df, prices_df = run_concurrently(lake.spark, merge_tasks)
    if not lake.exists(INCREMENTAL_KPIS):
        totals_df = _totals(lake.read(SILVER[PRODUCTION]), lake.read(SILVER[COSTS]))
        lake.append(INCREMENTAL_KPIS, _build_kpi_rows(lake, totals_df))
        return
    lake.finish_rewrites(INCREMENTAL_KPIS)
    _update_well_kpis(
        lake,
        readings_df.select(*WELL_PERIOD_KEY).union(costs_df.select(*WELL_PERIOD_KEY)),
    )
    _reprice_periods(
        lake, prices_df.agg(F.collect_set(period_from_date("fecha"))).first()[0]
    )


def _update_well_kpis(lake: Lakehouse, changed_keys_df: DataFrame) -> None:
    """Re-aggregate changed well-months from silver and reuse stored unrounded sums for the rest."""
    key_filter = PartitionKeyFilter(changed_keys_df, INCREMENTAL_KPIS, WELL_PERIOD_KEY)
    if not key_filter.partitions:
        return
    recomputed_df = _totals(
        *(key_filter.narrow(lake.read(SILVER[feed])) for feed in (PRODUCTION, COSTS))
    )
    existing_df = KeyBloomFilter(changed_keys_df, ["pozo_id"]).narrow(
        lake.read(INCREMENTAL_KPIS)
    )
    history_df = (
        BY_MONTH.assign(recomputed_df.withColumn("is_fresh", F.lit(True)))
        .unionByName(
            existing_df.select(
                *recomputed_df.columns, "period", F.lit(False).alias("is_fresh")
            )
        )
        .repartition("pozo_id")
        .groupBy(*WELL_MONTH_KEY, "period")
        .agg(
            F.max_by("totals", "is_fresh").alias("totals"),
            F.min("first_load").alias("first_load"),
            F.expr("min(period) FILTER (WHERE is_fresh) AS since"),
        )
        .withColumn("since", F.expr("min(since) OVER (PARTITION BY pozo_id)"))
    )
    affected_df = (
        _build_kpi_rows(lake, history_df, "period", "since")
        .filter("period >= since")
        .drop("since")
    )
    with staged_table(lake.spark, affected_df) as staged_df:
        overwrite_rows(lake, INCREMENTAL_KPIS, staged_df)


def _reprice_periods(lake: Lakehouse, periods: list[int]) -> None:
    if periods:
        existing_df = lake.read(INCREMENTAL_KPIS).filter(F.col("period").isin(periods))
        repriced_df = _build_kpi_rows(lake, existing_df, *CUMULATIVE_COLUMNS, "period")
        lake.rewrite_partitions(INCREMENTAL_KPIS, repriced_df)


def _totals(production_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    first_load = F.expr("int(min(batch_id) FILTER (WHERE is_reading)) AS first_load")
    sums_df = aggregate_monthly_totals(
        union_daily_records(production_df, costs_df, "batch_id"), first_load
    )
    totals_struct = F.struct(*MONTHLY_SUMS.values()).alias("totals")
    return sums_df.select(*WELL_MONTH_KEY, "first_load", totals_struct)


def _build_kpi_rows(
    lake: Lakehouse, totals_df: DataFrame, *extra_cols: str
) -> DataFrame:
    passthrough_cols = [*extra_cols, "first_load", "totals"]
    sums_df = totals_df.select(*WELL_MONTH_KEY, *passthrough_cols, "totals.*")
    return derive_kpis(sums_df, lake.read(SILVER[PRICES]), passthrough_cols)


def read_current_kpis(lake: Lakehouse) -> DataFrame:
    """Return the KPI rows as of the latest load, with the load in which each first appeared."""
    return lake.read(INCREMENTAL_KPIS).drop("totals", "period")


def gold_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = MONTHLY_LOAD_CUTOFFS,
) -> DataFrame:
    """Apply the archive as an initial load plus three monthly loads and return the KPI table."""
    lake = Lakehouse.scratch(spark)
    for batch_id, load in enumerate(iter_archived_loads(spark, data_dir, cutoffs)):
        apply_load(lake, batch_id, load)
    return read_current_kpis(lake)
