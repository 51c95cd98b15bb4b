"""Deterministic train/test splits, random ordering and class weights.

Randomness comes from a seeded hash of each row's key, so results are independent of row order and
partitioning, and are stable across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.operators.running import with_positions

SEED = 42
TEST_FRACTION = 0.2
NUM_HASH_BUCKETS = 1 << 32


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: 'test' with probability ``test_fraction``, otherwise 'train'."""
    is_test = (
        F.pmod(_seeded_hash(keys, seed), F.lit(NUM_HASH_BUCKETS))
        < test_fraction * NUM_HASH_BUCKETS
    )
    return df.withColumn("split", _split_label(is_test))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning ``test_fraction`` of each class (to the nearest row) to 'test'."""
    ranked_df = with_random_positions(df, keys, seed, by=[label_col])
    is_test = F.col("position") <= F.round(F.col("group_size") * test_fraction)
    return ranked_df.select(*df.columns, _split_label(is_test).alias("split"))


def with_random_positions(
    df: DataFrame, keys: Sequence[str], seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows in random order; see :func:`with_positions`."""
    hashed_df = df.withColumn("_lot", _seeded_hash(keys, seed))
    return with_positions(hashed_df, ["_lot", *keys], by).drop("_lot")


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Return each class's row count, share of rows and balanced (inverse-frequency) weight."""
    class_counts = df.groupBy(label_col).agg(F.count("*").alias("n_rows"))
    return class_counts.selectExpr(
        label_col,
        "n_rows",
        "n_rows / sum(n_rows) OVER () AS share",
        "sum(n_rows) OVER () / (n_rows * count(*) OVER ()) AS weight",
    )


def _seeded_hash(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")
