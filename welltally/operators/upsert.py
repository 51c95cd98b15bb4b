"""MERGE for Parquet tables that reads and writes only the affected partitions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from welltally.operators.footprint import (
    PartitionKeyFilter,
    KeyBloomFilter,
    prune_stored_rows,
)
from welltally.sources.lakehouse import Lakehouse, Table
from welltally.sources.scratch import staged_table


def upsert(
    lake: Lakehouse,
    table: Table,
    source_df: DataFrame,
    on_match: str = "new",
    within: PartitionKeyFilter | None = None,
    gathered: bool = False,
) -> None:
    """Insert new keys into ``table`` and update existing ones, using null-safe key comparison.

    ``source_df`` must be unique by key. ``on_match`` is a SQL expression over the structs ``new``
    and ``old`` that returns the row to keep. If it is idempotent, so is the upsert, even when
    retried after a partial failure.

    The target scan is pruned to the partitions and keys of ``source_df``. Pass a filter that covers
    them as ``within`` to avoid evaluating ``source_df`` just to build one. New keys are appended.
    Updated rows go to the table's ``revisions`` if it has any configured; otherwise their
    partitions are rewritten. Set ``gathered`` if ``source_df`` is already clustered by partition,
    so that only rows whose key may already exist are shuffled.
    """
    if not lake.exists(table):
        write = (
            partial(lake.append, gathered=gathered) if table.partition else lake.replace
        )
        write(table, source_df)
    elif table.partition is None:
        merged_df = _merge(source_df, lake.read(table), table, on_match, "full")
        lake.replace(table, merged_df.select("merged.*"))
    elif gathered:
        _upsert_with_revisions(lake, table, source_df, on_match, within)
    else:
        lake.finish_rewrites(table)
        target_df = (within or PartitionKeyFilter(source_df, table)).narrow(
            read_with_revisions(lake, table)
        )
        merged_df = _merge(
            table.partition.assign(source_df), target_df, table, on_match, "left"
        )
        _apply_changes(lake, table, merged_df)


def overwrite_rows(
    lake: Lakehouse,
    table: Table,
    df: DataFrame,
    instead_of: PartitionKeyFilter | None = None,
) -> None:
    """Write ``df``, replacing the rows with the same keys, or with any key in ``instead_of``.

    The remaining rows of the affected partitions are copied without a shuffle.
    """
    key_filter = instead_of or PartitionKeyFilter(df, table)
    if key_filter.partitions:
        passthrough_df, checked_df = key_filter.split_others(
            lake.read(table).filter(key_filter.in_partitions)
        )
        clustered_df = table.partition.gather(
            checked_df.unionByName(table.partition.assign(df))
        )
        lake.rewrite_partitions(
            table, passthrough_df.unionByName(clustered_df), key_filter.partitions
        )


def read_with_revisions(lake: Lakehouse, table: Table) -> DataFrame:
    """Read the table, returning the latest revision of each row (merge-on-read)."""
    if table.revisions is None or not lake.exists(table.revisions):
        return lake.read(table)
    revisions_df = lake.read(table.revisions)
    return (
        KeyBloomFilter(revisions_df, table.keys)
        .others(lake.read(table))
        .unionByName(revisions_df)
    )


def compact_revisions(lake: Lakehouse, table: Table) -> None:
    """Merge pending revisions into the base table, rewriting each affected partition once."""
    if lake.exists(table.revisions):
        lake.finish_rewrites(table)
        revisions_df = lake.read(table.revisions)
        overwrite_rows(lake, table, revisions_df)
        lake.replace(table.revisions, revisions_df.limit(0))


def _upsert_with_revisions(
    lake: Lakehouse,
    table: Table,
    source_df: DataFrame,
    on_match: str,
    within: PartitionKeyFilter | None,
) -> None:
    lake.finish_rewrites(table)
    with staged_table(lake.spark, table.partition.assign(source_df)) as batch_df:
        current_df = read_with_revisions(lake, table)
        pruned_df = (
            within.narrow(current_df)
            if within
            else prune_stored_rows(batch_df, current_df, table)
        )
        with staged_table(lake.spark, pruned_df) as target_df:
            new_df, maybe_matched_df = KeyBloomFilter(target_df, table.keys).split(
                batch_df
            )
            lake.append(table, new_df.select(*target_df.columns), gathered=True)
            _apply_changes(
                lake,
                table,
                _merge(maybe_matched_df, target_df, table, on_match, "left"),
            )


def _apply_changes(lake: Lakehouse, table: Table, merged_df: DataFrame) -> None:
    metrics, is_new = Observation(), F.col("is_new")
    changes_df = (
        merged_df.filter("merged IS DISTINCT FROM old")
        .selectExpr("merged", "old IS NULL AS is_new")
        .observe(
            metrics,
            F.count_if(is_new).alias("new"),
            F.count_if(~is_new).alias("changed"),
        )
    )
    with staged_table(lake.spark, changes_df) as staged_df:
        updates_df = staged_df.filter("NOT is_new").select("merged.*")
        if metrics.get["changed"] and table.revisions:
            upsert(lake, table.revisions, updates_df)
        elif metrics.get["changed"]:
            overwrite_rows(lake, table, updates_df)
        if metrics.get["new"]:
            lake.append(table, staged_df.filter("is_new").select("merged.*"))


def _merge(
    source_df: DataFrame, target_df: DataFrame, table: Table, on_match: str, how: str
) -> DataFrame:
    row_struct = F.struct(*target_df.columns)
    new_df = source_df.select(row_struct.alias("new"))
    old_df = target_df.select(row_struct.alias("old"))
    return new_df.join(old_df, _same_key(table), how).selectExpr(
        "old",
        f"CASE WHEN old IS NULL THEN new WHEN new IS NULL THEN old ELSE {on_match} END AS merged",
    )


def _same_key(table: Table) -> Column:
    return F.expr(" AND ".join(f"new.{key} <=> old.{key}" for key in table.keys))
