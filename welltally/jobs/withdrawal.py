"""Roll back faulty source files from bronze, silver and gold, as if they were never ingested."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.functions.calendar import period_from_date, period_from_timestamp
from welltally.jobs.gold import write_kpis
from welltally.jobs.medallion import refresh, replay_archive
from welltally.operators.dedupe import keep_first_delivery
from welltally.operators.footprint import PartitionKeyFilter, KeyBloomFilter
from welltally.operators.upsert import overwrite_rows, upsert
from welltally.plans.gold import (
    CUMULATIVE_COLUMNS,
    derive_kpis,
    compute_monthly_kpis,
    aggregate_monthly_totals,
    union_daily_records,
)
from welltally.plans.silver import parse_valid_lines
from welltally.quality_log import log_count_deltas
from welltally.sources.feeds import COSTS, FEEDS, PRICES, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.scratch import create_scratch_folder, staged_table
from welltally.streaming.runner import add_batch_id
from welltally.tables import (
    BRONZE,
    KPIS,
    SILVER,
    WELL_MONTH_KEY,
    WITHDRAWN,
    WITHDRAWN_FILES,
)

# Sentinel batch ID for the silver rows and log entries written by a repair.
REPAIR_BATCH_ID = -1
FAULTY_WEEK = tuple(datetime(2025, 8, day, tzinfo=timezone.utc) for day in (1, 8))


def withdraw_files(lake: Lakehouse, files: DataFrame) -> None:
    """Withdraw ``files`` (``feed``, ``source_file``) and repair the tables maintained by a refresh.

    Their bronze rows move to the withdrawn tables and are excluded from later refreshes. Each
    affected silver row is replaced by the best remaining delivery for its key, or deleted if there
    is none. Files stay marked as open until gold is repaired, so any later call resumes an
    interrupted run.
    """
    open_files = (
        files.select(*WITHDRAWN_FILES.keys)
        .distinct()
        .withColumn("is_open", F.lit(True))
    )
    upsert(lake, WITHDRAWN_FILES, open_files, on_match="old")
    if lake.read(WITHDRAWN_FILES).filter("is_open").isEmpty():
        return
    repair_tasks = (partial(_withdraw_from_feed, lake, feed) for feed in FEEDS)
    production, costs, prices = run_concurrently(lake.spark, repair_tasks)
    wells = production.select("pozo_id").union(costs.select("pozo_id"))
    _repair_gold(
        lake, wells, prices.agg(F.collect_set(period_from_date("fecha"))).first()[0]
    )
    lake.replace(
        WITHDRAWN_FILES, lake.read(WITHDRAWN_FILES).withColumn("is_open", F.lit(False))
    )


def find_files_landed_between(
    lake: Lakehouse, start: datetime, end: datetime
) -> DataFrame:
    """Return the source files with at least one bronze row that landed in ``[start, end)``."""
    in_range = (F.col("landed_at") >= start) & (F.col("landed_at") < end)
    files_by_feed = (
        lake.read(BRONZE[feed])
        .filter(in_range)
        .select(F.lit(feed.name).alias("feed"), "source_file")
        for feed in FEEDS
    )
    return reduce(DataFrame.union, files_by_feed).distinct()


def _withdraw_from_feed(lake: Lakehouse, feed: Feed) -> DataFrame:
    """Remove the feed's open files from bronze and silver, and return their parsed records."""
    open_files = lake.read(WITHDRAWN_FILES).filter(
        F.col("is_open") & (F.col("feed") == feed.name)
    )
    files = KeyBloomFilter(open_files, ["source_file"])
    _move_out_of_bronze(lake, feed, files)
    withdrawn_df = parse_valid_lines(files.matching(lake.read(WITHDRAWN[feed])), feed)
    _repair_silver(
        lake, feed, files, PartitionKeyFilter(withdrawn_df, SILVER[feed]).partitions
    )
    return withdrawn_df


def _move_out_of_bronze(lake: Lakehouse, feed: Feed, files: KeyBloomFilter) -> None:
    bronze_table = BRONZE[feed]
    withdrawn_table = WITHDRAWN[feed]
    lake.finish_rewrites(bronze_table)
    lake.declare(withdrawn_table, lake.read(bronze_table).dtypes)
    with staged_table(lake.spark, files.matching(lake.read(bronze_table))) as staged_df:
        key_filter = PartitionKeyFilter(staged_df, bronze_table, ["source_file"])
        if key_filter.partitions:
            # An interrupted run may have copied these files already, so avoid duplicating them.
            existing_df = key_filter.others(lake.read(withdrawn_table))
            lake.replace(
                withdrawn_table,
                existing_df.unionByName(staged_df, allowMissingColumns=True),
            )
            overwrite_rows(
                lake, bronze_table, staged_df.limit(0), instead_of=key_filter
            )


def _repair_silver(
    lake: Lakehouse, feed: Feed, files: KeyBloomFilter, periods: list[int]
) -> None:
    table = SILVER[feed]
    lake.finish_rewrites(table)
    silver_df = lake.read(table).filter(F.col("period").isin(periods))
    added_cols = feed.added_columns(silver_df.columns)
    with staged_table(
        lake.spark, files.matching(silver_df).select(*feed.keys)
    ) as affected_keys:
        remaining_df = parse_valid_lines(lake.read(BRONZE[feed]), feed, added_cols)
        candidates = KeyBloomFilter(affected_keys, feed.keys).matching(remaining_df)
        replacements = add_batch_id(
            keep_first_delivery(candidates, feed.keys, feed.measures, added_cols),
            REPAIR_BATCH_ID,
        )
        overwrite_rows(
            lake,
            table,
            replacements,
            instead_of=PartitionKeyFilter(affected_keys, table),
        )
    log_count_deltas(lake, table, feed.silver_rules, REPAIR_BATCH_ID, periods)


def _repair_gold(
    lake: Lakehouse, wells: DataFrame, repriced_periods: list[int]
) -> None:
    """Recompute KPIs for ``wells`` and for months with a withdrawn price; keep all other rows."""
    well_filter = KeyBloomFilter(wells, ["pozo_id"])
    prices = lake.read(SILVER[PRICES])
    daily_dfs = [lake.read(SILVER[feed]) for feed in (PRODUCTION, COSTS)]
    other_kpis = well_filter.others(lake.read(KPIS))
    if repriced_periods:
        is_repriced = period_from_timestamp("mes").isin(repriced_periods)
        totals = aggregate_monthly_totals(
            union_daily_records(
                *(df.filter(F.col("period").isin(repriced_periods)) for df in daily_dfs)
            )
        )
        cumulative_df = other_kpis.filter(is_repriced).select(
            *WELL_MONTH_KEY, *CUMULATIVE_COLUMNS
        )
        repriced_kpis = derive_kpis(
            totals.join(cumulative_df, list(WELL_MONTH_KEY)), prices, CUMULATIVE_COLUMNS
        )
        other_kpis = other_kpis.filter(
            ~is_repriced | F.col("mes").isNull()
        ).unionByName(repriced_kpis)
    # The exact key match may shuffle, so apply it after aggregating the daily records.
    recomputed_kpis = well_filter.matching(
        compute_monthly_kpis(*map(well_filter.narrow, daily_dfs), prices)
    )
    write_kpis(lake, other_kpis.unionByName(recomputed_kpis))


def withdraw_deliveries(
    spark: SparkSession, data_dir: str, landed: tuple[datetime, datetime] = FAULTY_WEEK
) -> DataFrame:
    """Replay the archived feeds, withdraw files in the ``landed`` range and return gold KPIs."""
    lake = Lakehouse.scratch(spark)
    source_dir = create_scratch_folder(spark).path
    replay_archive(spark, data_dir, source_dir)
    refresh(lake, source_dir)
    withdraw_files(lake, find_files_landed_between(lake, *landed))
    return lake.read(KPIS)
