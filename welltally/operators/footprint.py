"""Prune a stored table to the rows that may match an incoming batch, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltally.sources.lakehouse import Table

# Maximum number of 64-bit words to broadcast. The false positive rate is 3% at 30 million keys.
FILTER_WORDS = 1 << 22
BITS_PER_KEY = 4
# Partitions with at most this many incoming keys are filtered without counting their stored rows.
SMALL_KEY_COUNT = 50_000


class KeyBloomFilter:
    """A bounded-size Bloom filter on the ``keys`` of ``rows``. Key matching is null-safe.

    Each key sets a few bits in a single word, and only non-zero words are stored.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = rows.select(*(F.col(key).alias(f"_{key}") for key in keys))
        self._same_key = F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
        key_hash = f"xxhash64({', '.join(keys)})"
        bit_exprs = (
            f"shiftleft(1L, int(({key_hash} >> {58 - 6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
        word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS})")
        mask = reduce(Column.bitwiseOR, map(F.expr, bit_exprs))
        words_df = rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_set")
        )
        self._words = F.broadcast(words_df)
        self._passes = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_set")) == mask
        )

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Return rows with a matching key, plus all rows of a few false positive keys."""
        return stored_df.join(self._words, self._passes, "semi")

    def matching(self, stored_df: DataFrame) -> DataFrame:
        """Return rows with a matching key, excluding false positives."""
        return self.narrow(stored_df).join(
            self._keys.distinct(), self._same_key, "semi"
        )

    def mark(self, stored_df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true for the rows :meth:`narrow` would keep."""
        joined_df = stored_df.join(self._words, self._passes, "left")
        return joined_df.withColumn(name, F.col("_set").isNotNull()).drop(
            "_word", "_set"
        )

    def split(self, stored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into definite non-matches and possible matches, without a shuffle."""
        return tuple(
            stored_df.join(self._words, self._passes, how) for how in ("anti", "semi")
        )

    def split_others(self, stored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return unmatched rows as (rejected by the filter, false positives found by anti join)."""
        unmatched_df, candidates_df = self.split(stored_df)
        return unmatched_df, candidates_df.join(
            self._keys.distinct(), self._same_key, "anti"
        )

    def others(self, stored_df: DataFrame) -> DataFrame:
        """Return all rows that have no matching key."""
        return DataFrame.union(*self.split_others(stored_df))


class PartitionKeyFilter(KeyBloomFilter):
    """A :class:`KeyBloomFilter` that also tracks which partitions of ``table`` ``rows`` belong to.

    ``keys`` defaults to the table's keys. ``rows`` is read more than once, so it should be
    materialized.
    """

    def __init__(self, rows: DataFrame, table: Table, keys: Sequence[str] = ()) -> None:
        partition_col = table.partition.column
        batch_df = (
            rows if partition_col in rows.columns else table.partition.assign(rows)
        )
        super().__init__(batch_df, keys or table.keys)
        self.partitions = batch_df.agg(F.collect_set(partition_col)).first()[0]
        self.in_partitions = F.col(partition_col).isin(self.partitions)

    def narrow(self, stored_df: DataFrame) -> DataFrame:
        """Apply :meth:`KeyBloomFilter.narrow` with partition pruning."""
        return super().narrow(stored_df.filter(self.in_partitions))


def prune_stored_rows(rows: DataFrame, stored_df: DataFrame, table: Table) -> DataFrame:
    """Like :meth:`PartitionKeyFilter.narrow`, for ``rows`` that include the partition column.

    A large load mostly targets partitions that are still empty or small. Its keys there would
    saturate the Bloom filter and let much of the history through as false positives, so those
    partitions are read in full instead.
    """
    partition_col = F.col(table.partition.column)
    batch_counts = dict(rows.groupBy(partition_col).count().collect())
    large_partitions = [
        value for value, count in batch_counts.items() if count > SMALL_KEY_COUNT
    ]
    stored_counts = (
        dict(
            stored_df.filter(partition_col.isin(large_partitions))
            .groupBy(partition_col)
            .count()
            .collect()
        )
        if large_partitions
        else {}
    )
    full_scan_partitions = [
        value
        for value in large_partitions
        if stored_counts.get(value, 0) < batch_counts[value]
    ]
    use_filter = partition_col.isin(
        [value for value in batch_counts if value not in full_scan_partitions]
    )
    candidates_df = KeyBloomFilter(rows.filter(use_filter), table.keys).narrow(
        stored_df.filter(use_filter)
    )
    return candidates_df.unionByName(
        stored_df.filter(partition_col.isin(full_scan_partitions))
    )
