"""Silver layer: typed rows, deduplicated to each key's first delivery, with no lateness limit.

Keys can never expire, so streaming state would grow into a second copy of the table. Instead, each
batch is deduplicated against the table itself by merging it into the affected partitions. This also
lets an earlier delivery replace a stored row when files are read out of landing order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.concurrency import run_concurrently
from welltally.operators.dedupe import delivery_sort_key
from welltally.operators.placement import BalancedPartitioner
from welltally.operators.upsert import upsert
from welltally.plans.silver import build_silver_rows, parse_valid_lines
from welltally.quality_log import log_count_deltas
from welltally.sources.archive import stream_archive
from welltally.sources.feeds import METADATA_COLUMNS, COSTS, PRICES, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse
from welltally.streaming.runner import run_available_now, add_batch_id
from welltally.tables import SILVER


def merge_into_silver(
    lake: Lakehouse, feed: Feed, lines: DataFrame, batch_id: int
) -> DataFrame:
    """Merge raw ``lines`` into the feed's silver table and log the change in its rule counts.

    Columns added upstream are appended to the table schema as strings. Returns the stored rows
    written by this batch; replaying the batch returns the same rows.
    """
    table, periods = SILVER[feed], None
    added_columns = feed.added_columns(lines.columns)
    partitioner = BalancedPartitioner(parse_valid_lines(lines, feed), table)
    incoming_df = add_batch_id(
        build_silver_rows(lines, feed, added_columns, partitioner), batch_id
    )
    if lake.exists(table):
        lake.add_columns(table, [(name, "string") for name in added_columns])
        _upsert_earliest_records(lake, feed, incoming_df)
        periods = partitioner.periods
    else:
        upsert(lake, table, incoming_df, gathered=True)
    log_count_deltas(lake, table, feed.silver_rules, batch_id, periods)
    written_df = lake.read(table).filter(F.col("batch_id") == batch_id)
    return (
        written_df
        if periods is None
        else written_df.filter(F.col("period").isin(periods))
    )


def _upsert_earliest_records(
    lake: Lakehouse, feed: Feed, incoming_df: DataFrame
) -> None:
    table = SILVER[feed]
    added_columns = feed.added_columns(lake.read(table).columns)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in added_columns
        if name not in incoming_df.columns
    }
    new_sort_key, old_sort_key = (
        delivery_sort_key(feed.measures, alias, added_columns)
        for alias in ("new", "old")
    )
    upsert(
        lake,
        table,
        incoming_df.withColumns(missing_columns),
        f"if({new_sort_key} < {old_sort_key}, new, old)",
        gathered=True,
    )


def update_silver(lake: Lakehouse, feed: Feed, lines: DataFrame) -> None:
    """Update the feed's silver table from the stream of raw ``lines``."""
    table = SILVER[feed]
    run_available_now(
        lines.drop(*METADATA_COLUMNS),
        lake,
        table,
        partial(merge_into_silver, lake, feed),
    )
    if not lake.exists(table):
        lake.declare(
            table,
            table.partition.assign(add_batch_id(build_silver_rows(lines, feed))).dtypes,
        )


def stream_archive_to_silver(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> Lakehouse:
    """Stream the archived ``feeds`` into the silver tables of a new lakehouse and return it."""
    lake = Lakehouse.scratch(spark)
    update_tasks = (
        partial(
            update_silver, lake, feed, stream_archive(spark, data_dir, feed.archive)
        )
        for feed in feeds
    )
    run_concurrently(spark, update_tasks)
    return lake


def _build_silver_from_archive(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    return (
        stream_archive_to_silver(spark, data_dir, feed)
        .read(SILVER[feed])
        .select(*feed.columns)
    )


def silver_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reading delivered for each well and day."""
    return _build_silver_from_archive(spark, data_dir, PRODUCTION)


def silver_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cost line delivered for each well and day."""
    return _build_silver_from_archive(spark, data_dir, COSTS)


def silver_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first price quote delivered for each date."""
    return _build_silver_from_archive(spark, data_dir, PRICES)
