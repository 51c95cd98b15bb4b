"""Silver layer: parse, validate and deduplicate raw feed lines, for both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.functions.calendar import month_start
from welltally.functions.parsing import empty_to_null, parse_date, parse_number
from welltally.operators.dedupe import keep_first_delivery
from welltally.operators.expectations import enforce_rules
from welltally.operators.placement import BalancedPartitioner
from welltally.session import temporary_conf_defaults
from welltally.sources.archive import read_archive
from welltally.sources.feeds import LINEAGE_COLUMNS, Feed

KEY_PARSERS = {"pozo_id": empty_to_null, "fecha": parse_date}
SORTED_LINES_PER_TASK = 1_000_000


def parse_lines(
    lines: DataFrame, feed: Feed, keep: Sequence[Column | str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse raw lines into typed fields (null if unparseable), followed by the ``keep`` columns."""
    return lines.select(
        *(KEY_PARSERS[name](name).alias(name) for name in feed.keys),
        *(parse_number(name).alias(name) for name in feed.measures),
        *keep,
    )


def parse_with_raw(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse typed fields for validation, preserving the original line in the ``raw`` struct."""
    return parse_lines(
        lines, feed, keep=[F.struct(*lines.columns).alias("raw"), *LINEAGE_COLUMNS]
    )


def parse_valid_lines(
    lines: DataFrame, feed: Feed, added: Sequence[str] = ()
) -> DataFrame:
    """Parse ``lines`` and enforce the feed's bronze rules, without deduplicating.

    The ``added`` columns are passed through as strings.
    """
    return enforce_rules(
        parse_lines(lines, feed, keep=[*LINEAGE_COLUMNS, *added]), feed.bronze_rules
    )


def build_silver_rows(
    lines: DataFrame,
    feed: Feed,
    added: Sequence[str] = (),
    partitioner: BalancedPartitioner | None = None,
) -> DataFrame:
    """Build silver rows by keeping the first delivery of each key, using ``partitioner`` if given."""
    rows = parse_valid_lines(lines, feed, added)
    deduplicate = partial(keep_first_delivery, measures=feed.measures, added=added)
    return (
        partitioner.reduce(rows, deduplicate)
        if partitioner
        else deduplicate(rows, feed.keys)
    )


def drop_extra_columns(rows: DataFrame, feed: Feed, *passthrough: str) -> DataFrame:
    """Keep only the feed's fields and the ``passthrough`` columns.

    Extra columns added by senders could collide with another feed's column names.
    """
    return rows.select(
        *(name for name in feed.fields if name in rows.columns), *passthrough
    )


def build_reported_day_bitmap(rows: DataFrame) -> DataFrame:
    """Build a ``day_bits`` bitmap per well and month, with bit d-1 set if day d has a row.

    Duplicates set the same bit, so the input does not need to be deduplicated.
    """
    return rows.groupBy("pozo_id", month_start("fecha").alias("mes")).agg(
        F.expr("bit_or(shiftleft(1, day(fecha) - 1)) AS day_bits")
    )


def read_valid_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read an archived feed and apply :func:`parse_valid_lines`."""
    return parse_valid_lines(read_archive(spark, data_dir, feed.archive), feed)


def read_silver_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read an archived feed and build its silver rows."""
    return build_silver_rows(read_archive(spark, data_dir, feed.archive), feed)


def estimate_dedup_partitions(spark: SparkSession, data_dir: str, feed: Feed) -> int:
    """Estimate how many partitions an archived feed needs at ``SORTED_LINES_PER_TASK`` lines each."""
    return ceil(
        read_archive(spark, data_dir, feed.archive).count() / SORTED_LINES_PER_TASK
    )


def dedup_shuffle_partitions(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> AbstractContextManager[None]:
    """Return a context manager that sizes shuffles for :func:`read_silver_rows` on ``feeds``.

    Each partition is sorted in full. Adaptive query execution coalesces small partitions but cannot
    split those of an aggregation, so with a fixed partition count, task memory would grow with the
    feed.
    """
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        default_partitions,
        *(estimate_dedup_partitions(spark, data_dir, feed) for feed in feeds),
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    return temporary_conf_defaults(spark, {conf_key: str(num_partitions)})
