"""Running sums and row numbers over groups that are too large for one task.

A window function sorts each group in a single task. To avoid that skew, rows are range-partitioned
instead. Each partition runs its own window and adds the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltally.sources.scratch import checkpoint


def with_running_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<col>_running`` and ``<col>_total`` for each of ``value_cols``, grouped by ``by``.

    ``order_by`` must be unique within a group. Values and group keys must not be null.
    """
    # Range bounds are sampled, so checkpoint to give both consumers below the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = ["_range", *by]
    subtotals = partitioned_df.groupBy(range_keys).agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )

    # These windows process one row per range, regardless of group size.
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("_range")
    offsets = subtotals.select(
        *range_keys,
        *(
            (F.sum(c).over(offset_window) - F.col(c)).alias(f"{c}_running")
            for c in value_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
    )

    local_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"{c}_running": F.col(f"{c}_running") + F.sum(c).over(local_window)
        for c in value_cols
    }
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumns(running_sums)
        .drop("_range")
    )


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    counted_df = with_running_sums(
        df.withColumn("_rows", F.lit(1)), ["_rows"], order_by, by
    )
    renames = {"_rows_running": "position", "_rows_total": "group_size"}
    return counted_df.withColumnsRenamed(renames).drop("_rows")
