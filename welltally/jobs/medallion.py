"""Medallion refresh: load the three CSV feeds through bronze and silver into gold."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.functions.calendar import month_start
from welltally.functions.parsing import parse_number
from welltally.jobs.gold import rebuild_gold
from welltally.plans.gold import MONTHLY_SUMS
from welltally.sources.archive import (
    DEFAULT_LOAD_CUTOFFS,
    read_archive,
    read_uploads,
    split_into_loads,
)
from welltally.sources.feeds import FEEDS, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import Source, write_landing_lines, write_landing_uploads
from welltally.sources.scratch import create_scratch_folder
from welltally.streaming.bronze import update_bronze
from welltally.streaming.silver import update_silver
from welltally.tables import BRONZE, KPIS, SILVER, WELL_MONTH_KEY


def refresh(
    lake: Lakehouse, source: Source, files_per_batch: int | None = None
) -> None:
    """Ingest new files from ``source`` into the ``lake`` schema and rebuild gold.

    The feeds are loaded into bronze and silver concurrently, and gold is rebuilt once all three
    finish. Rerun after an interruption or whenever more files have landed.
    """

    def ingest_feed(feed: Feed) -> None:
        update_bronze(lake, feed, source, files_per_batch)
        update_silver(lake, feed, lake.stream(BRONZE[feed], files_per_batch))

    run_concurrently(lake.spark, (partial(ingest_feed, feed) for feed in FEEDS))
    rebuild_gold(lake)


def compute_control_totals(lake: Lakehouse) -> DataFrame:
    """Return each table's row count and main measure total, for reconciling the layers."""
    measure_by_table = {
        **{BRONZE[feed]: parse_number(feed.measures[0]) for feed in FEEDS},
        **{SILVER[feed]: F.col(feed.measures[0]) for feed in FEEDS},
        KPIS: F.col("margen_usd"),
    }
    totals_dfs = (
        lake.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(lake.quality_mark(table)).cast("string").alias("quality"),
            F.count("*").alias("row_count"),
            F.sum(measure).alias("measure_total"),
        )
        for table, measure in measure_by_table.items()
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def compute_kpis_with_extra_columns(
    lake: Lakehouse, sum_col: str = "horas"
) -> DataFrame:
    """Join gold's volumes and financials with monthly aggregates of sender-added columns.

    ``new_values`` counts the non-null values in those columns. The ``sum_col`` column is parsed as
    a number and summed.
    """
    readings_df = lake.read(SILVER[PRODUCTION])
    added_cols = PRODUCTION.added_columns(readings_df.columns)
    amount = (
        parse_number(f"`{sum_col}`")
        if sum_col in added_cols
        else F.lit(None).cast("double")
    )
    monthly_df = readings_df.groupBy("pozo_id", month_start("fecha")).agg(
        sum(map(F.count, added_cols), F.lit(0).cast("bigint")), F.sum(amount)
    )
    join_condition = F.expr("pozo_id = well AND mes <=> month")
    output_cols = (
        *MONTHLY_SUMS.values(),
        "precio_usd_bbl",
        "margen_usd",
        "new_values",
        sum_col,
    )
    joined_df = lake.read(KPIS).join(
        monthly_df.toDF("well", "month", "new_values", sum_col), join_condition
    )
    return joined_df.select(*WELL_MONTH_KEY, *output_cols)


def iter_archived_loads(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ()
) -> Iterator[dict[Feed, DataFrame]]:
    """Iterate over the archived loads in arrival order, each mapping a feed to its raw lines."""
    feed_loads = (
        split_into_loads(read_archive(spark, data_dir, feed.archive), cutoffs)
        for feed in FEEDS
    )
    return (dict(zip(FEEDS, feed_dfs)) for feed_dfs in zip(*feed_loads))


def write_to_landing(
    spark: SparkSession, load: Mapping[Feed, DataFrame], source: Source
) -> None:
    """Append one load of raw lines, unchanged, to the landing folders of ``source``."""
    run_concurrently(
        spark, (partial(write_landing_lines, load[feed], source, feed) for feed in load)
    )


def replay_archive(spark: SparkSession, data_dir: str, source: Source) -> None:
    """Write the full archive to new landing folders, from which a schema can be rebuilt."""
    write_to_landing(spark, next(iter_archived_loads(spark, data_dir)), source)


def medallion_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_LOAD_CUTOFFS,
) -> DataFrame:
    """Replay the archive in loads, refreshing after each, and return the control totals."""
    lake = Lakehouse.scratch(spark)
    source = create_scratch_folder(spark).path
    for load in iter_archived_loads(spark, data_dir, cutoffs):
        write_to_landing(spark, load, source)
        refresh(lake, source)
    return compute_control_totals(lake)


def evolving_feeds_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the archived feeds, then from the contractors' uploads, and return the KPIs."""
    lake = Lakehouse.scratch(spark)
    source = create_scratch_folder(spark).path
    replay_archive(spark, data_dir, source)
    refresh(lake, source)
    write_landing_uploads(read_uploads(spark, data_dir), source)
    refresh(lake, source)
    return compute_kpis_with_extra_columns(lake)
