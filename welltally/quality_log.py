"""Data quality log: persisted pass and fail row counts for each rule."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from welltally.operators.expectations import Rule, count_rule_results
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.tables import QUALITY_LOG


def log_counts(
    lake: Lakehouse, table: Table, counts: DataFrame, batch_id: int | None = None
) -> None:
    """Log rule counts for one batch of ``table``, or for the full table if ``batch_id`` is None.

    Idempotent: logging the same batch or the full table again overwrites the previous entry.
    """
    counts = counts.withColumn("period", F.lit(None).cast("int"))
    entry_suffix = "whole" if batch_id is None else batch_id
    lake.replace_partitions(
        QUALITY_LOG,
        _build_log_entry(counts, table, batch_id, f"{table.name}-{entry_suffix}"),
    )


def log_count_deltas(
    lake: Lakehouse,
    table: Table,
    rules: Sequence[Rule],
    batch_id: int,
    periods: Sequence[int] | None = None,
) -> None:
    """Log the change in rule counts caused by a batch, for ``periods`` (default: all periods).

    The delta is the current count minus the logged total. Rows that the batch replaced are thus
    subtracted, retries are idempotent, and the log always sums to the stored table's counts.
    """
    group_cols = ("period", "rule_name", "on_failure")
    entry_prefix = f"{table.name}-changes-"
    period_filter = F.lit(True) if periods is None else F.col("period").isin(periods)
    counts = count_rule_results(
        lake.read(table).filter(period_filter), rules, by=["period"]
    )
    if lake.exists(QUALITY_LOG):
        logged_df = lake.read(QUALITY_LOG).filter(
            F.col("entry").startswith(entry_prefix) & period_filter
        )
        counts = (
            counts.union(logged_df.selectExpr(*group_cols, "-passed", "-failed"))
            .groupBy(*group_cols)
            .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
            .filter("passed != 0 OR failed != 0")
        )
    lake.replace_partitions(
        QUALITY_LOG,
        _build_log_entry(counts, table, batch_id, entry_prefix + uuid.uuid4().hex),
    )


def read_full_table_counts(lake: Lakehouse) -> DataFrame:
    """Return the rule counts from the latest full-table check of each table."""
    entries = lake.read(QUALITY_LOG).filter("batch_id IS NULL")
    return entries.select("table_name", "rule_name", "passed", "failed")


def read_ingested_counts(lake: Lakehouse) -> DataFrame:
    """Return the rule counts summed over all batches ingested into each streaming table."""
    entries = lake.read(QUALITY_LOG).filter("batch_id IS NOT NULL")
    return entries.groupBy("table_name", "rule_name").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )


def _build_log_entry(
    counts: DataFrame, table: Table, batch_id: int | None, entry_name: str
) -> DataFrame:
    return counts.select(
        F.lit(table.name).alias("table_name"),
        *("rule_name", "on_failure", "passed", "failed", "period"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.current_timestamp().alias("logged_at"),
        F.lit(entry_name).alias("entry"),
    )
