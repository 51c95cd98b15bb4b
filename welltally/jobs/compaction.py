"""Compaction of the small files that accumulate in a partitioned table across batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from welltally.sources.lakehouse import Lakehouse, Table

SMALL_FILE_BYTES = 8 * 1024 * 1024
MAX_SMALL_FILES = 16


def compact_partitions(
    lake: Lakehouse, table: Table, max_small_files: int = MAX_SMALL_FILES
) -> None:
    """Rewrite the partitions that have more than ``max_small_files`` small files.

    Compaction writes to the table, so run it between loads. Downstream streams reprocess the
    rewritten partitions, which leaves their output unchanged.
    """
    lake.finish_rewrites(table)
    df = lake.read(table)
    partition_col = table.partition.column
    small_files_df = df.filter(F.col("_metadata.file_size") < SMALL_FILE_BYTES)
    fragmented_df = (
        small_files_df.groupBy(partition_col)
        .agg(F.count_distinct("_metadata.file_name").alias("files"))
        .filter(F.col("files") > max_small_files)
    )
    if partitions := fragmented_df.agg(F.collect_set(partition_col)).first()[0]:
        compacted_df = df.filter(F.col(partition_col).isin(partitions)).hint(
            "rebalance", partition_col
        )
        lake.rewrite_partitions(table, compacted_df)
