"""Bronze layer: exactly-once ingestion of raw CSV lines, with values stored as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from welltally.operators.expectations import Rule, RuleObserver, enforce_rules
from welltally.plans.silver import parse_with_raw
from welltally.quality_log import log_counts
from welltally.sources.archive import read_archive
from welltally.sources.feeds import COSTS, PRICES, PRODUCTION, Feed
from welltally.sources.lakehouse import Lakehouse
from welltally.sources.landing import (
    Source,
    to_raw_rows,
    write_landing_lines,
    stream_feed_lines,
)
from welltally.sources.scratch import create_scratch_folder
from welltally.streaming.runner import run_available_now, add_batch_id
from welltally.tables import BRONZE, MALFORMED, WITHDRAWN_FILES

WELL_FORMED = Rule("well_formed", "fields IS NOT NULL", on_failure="drop")


def update_bronze(
    lake: Lakehouse, feed: Feed, source: Source, files_per_batch: int | None = None
) -> None:
    """Append the feed's new files in ``source`` to its bronze table, accounting for every line.

    Each file is parsed using its own header, and new columns are added to the table schema. Lines
    that do not match their header are quarantined and counted. The feed's ingestion rules are
    evaluated on the remaining lines and the counts are logged; lines that fail a drop rule are
    removed. Withdrawn files are excluded. Values are stored unmodified.
    """
    table = BRONZE[feed]

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        # The batch is re-read only if this first pass finds new columns or malformed lines.
        observation = Observation()
        observed_df = lines.observe(
            observation,
            F.collect_set(F.when(F.size("new_names") > 0, F.col("new_names"))).alias(
                "headers"
            ),
            F.expr("count(line) - count(fields) AS malformed"),
        )
        _store_rows(lake, feed, observed_df, batch_id)
        if new_columns := sorted(
            {name for header in observation.get["headers"] for name in header}
        ):
            _store_rows(lake, feed, lines, batch_id, new_columns)
        if observation.get["malformed"]:
            _quarantine_malformed_lines(lake, feed, lines, batch_id)

    stream = stream_feed_lines(lake.spark, source, feed, files_per_batch)
    lake.declare(table, add_batch_id(to_raw_rows(stream, feed)).dtypes)
    lake.finish_rewrites(table)
    run_available_now(stream, lake, table, process_batch)


def _store_rows(
    lake: Lakehouse,
    feed: Feed,
    lines: DataFrame,
    batch_id: int,
    new_columns: Sequence[str] = (),
) -> None:
    table = BRONZE[feed]
    raw_df = to_raw_rows(lines, feed, new_columns)
    lake.add_columns(table, raw_df.dtypes)
    if lake.exists(WITHDRAWN_FILES):
        withdrawn_df = lake.read(WITHDRAWN_FILES).filter(F.col("feed") == feed.name)
        raw_df = raw_df.join(withdrawn_df, "source_file", "anti")
    observer = RuleObserver(
        parse_with_raw(raw_df, feed.leading_measure_only()), feed.bronze_rules
    )
    valid_df = enforce_rules(observer.rows, feed.bronze_rules).select("raw.*")
    lake.replace_partitions(table, add_batch_id(valid_df, batch_id))
    if feed.bronze_rules:
        log_counts(lake, table, observer.counts(), batch_id)


def _quarantine_malformed_lines(
    lake: Lakehouse, feed: Feed, lines: DataFrame, batch_id: int
) -> None:
    observer = RuleObserver(lines.filter("line IS NOT NULL"), [WELL_FORMED])
    malformed_df = observer.rows.filter("fields IS NULL").select(
        "file_path", "landed_at", "line"
    )
    lake.replace_partitions(MALFORMED[feed], add_batch_id(malformed_df, batch_id))
    log_counts(lake, MALFORMED[feed], observer.counts(), batch_id)


def _ingest_archive(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    source = create_scratch_folder(spark).path
    write_landing_lines(read_archive(spark, data_dir, feed.archive), source, feed)
    update_bronze(lake, feed, source)
    return lake.read(BRONZE[feed]).drop("batch_id")


def bronze_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived production lines as CSV files and return the bronze table."""
    return _ingest_archive(spark, data_dir, PRODUCTION)


def bronze_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived cost lines as CSV files and return the bronze table."""
    return _ingest_archive(spark, data_dir, COSTS)


def bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived price quotes as CSV files and return the bronze table."""
    return _ingest_archive(spark, data_dir, PRICES)
