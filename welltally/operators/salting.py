"""Add a per-group minimum or maximum to every row, using salting to handle skewed groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_group_extreme(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    by: str,
    spread: str,
) -> DataFrame:
    """Add ``output_col``: ``agg_func`` (``F.min`` or ``F.max``) of ``value_col``, grouped by ``by``.

    A window or an unsalted join would shuffle a whole group into one task. Instead, each group is
    salted into as many buckets as there are shuffle partitions, and only one partial aggregate per
    bucket is combined. The salt is a hash of column ``spread``, which must vary within a group.
    Group keys must not be null, and ``df`` is read twice.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(num_buckets)))
    extremes_df = (
        salted_df.groupBy(by, "_salt")
        .agg(agg_func(value_col).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(Window.partitionBy(by)))
    )
    return salted_df.join(extremes_df, [by, "_salt"]).select(*df.columns, output_col)
