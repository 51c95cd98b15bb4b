"""Export the cleaned feeds as CSV folders that can be re-ingested."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from welltally.concurrency import run_concurrently
from welltally.errors import UnmanagedFolderError
from welltally.plans.silver import read_silver_rows, dedup_shuffle_partitions
from welltally.sources.feeds import FEEDS, Feed
from welltally.sources.files import HadoopPath
from welltally.sources.landing import get_feed_folder, read_feed_csv, write_feed_csv
from welltally.sources.scratch import create_scratch_folder

EXPORT_MARKER = "_EXPORT"


def export_feeds(
    spark: SparkSession, silver_dfs: Mapping[Feed, DataFrame], base_path: str
) -> None:
    """Write each feed to its own folder under ``base_path``, overwriting any previous export.

    Landing folders share this layout, so non-empty feed folders that were not created by an export
    raise ``UnmanagedFolderError``.
    """
    _write_export_marker(HadoopPath(spark, base_path))
    write_tasks = (
        partial(
            write_feed_csv, df.select(*feed.fields), base_path, feed, mode="overwrite"
        )
        for feed, df in silver_dfs.items()
    )
    run_concurrently(spark, write_tasks)


def read_export(spark: SparkSession, base_path: str) -> DataFrame:
    """Read and union the three exported folders, leaving dates as strings."""
    feed_dfs = (
        read_feed_csv(spark, base_path, feed).selectExpr(
            f"'{feed.name}' AS feed",
            *feed.keys,
            *(f"double({measure}) AS {measure}" for measure in feed.measures),
        )
        for feed in FEEDS
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feed_dfs
    )


def _write_export_marker(base_path: HadoopPath) -> None:
    if (base_path / EXPORT_MARKER).exists():
        return
    for folder in (
        get_feed_folder(base_path.spark, base_path.path, feed) for feed in FEEDS
    ):
        if folder.exists() and folder.any_data_file():
            raise UnmanagedFolderError(
                f"{folder.path} holds files that are not from an export."
            )
    base_path.publish(EXPORT_MARKER)


def landing_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver rows of the archived feeds to CSV and read them back."""
    base_path = create_scratch_folder(spark).path
    with dedup_shuffle_partitions(spark, data_dir, FEEDS):
        export_feeds(
            spark,
            {feed: read_silver_rows(spark, data_dir, feed) for feed in FEEDS},
            base_path,
        )
    return read_export(spark, base_path)
