"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with exactly g tokens of remaining capacity. Each piece is
placed so as to minimize the sum of N(g) squared (Csirik et al., "On the sum-of-squares algorithm
for bin packing", 2006). This keeps gap sizes varied, so later pieces tend to find an exact fit.
Since all lengths are known up front, pieces are placed longest first, and a new sequence is opened
only if the piece fits in no existing one.

The algorithm is sequential, so pieces are hash-partitioned into shards of bounded size, each with
the corpus's length distribution. The shards are packed in parallel using only the lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.arrays import RaggedArray, concat_ranges, slice_batches
from welltally.llm.corpus import select_document_texts, read_table
from welltally.llm.tokenizing import (
    BATCH_BYTES,
    get_encoder,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from welltally.llm.workspace import materialize_result, ship_code

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
MAX_SEQUENCE_TOKENS = 4096
PIECES_PER_SHARD = 50_000


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. Rows with a null id are dropped, duplicate ids keep their greatest text, and other
    columns are ignored.
    """
    ship_code(docs.sparkSession)
    tokenizer_definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            token_ids = get_encoder(tokenizer_definition.value).encode(
                batch["text"], end_id
            )
            piece_counts = -(-token_ids.lengths // capacity)
            piece_indices = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                np.repeat(token_ids.lengths, piece_counts) - piece_indices * capacity,
                capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": RaggedArray.of_lengths(
                        token_ids.values, piece_lengths
                    ).to_binary(),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_document_texts(docs).mapInArrow(tokenize_batches, schema)


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    ``pieces`` must be keyed by (``doc_id``, ``piece``) and have a ``length`` from 1 to ``capacity``,
    as returned by :func:`tokenize_and_split`. Offsets within a sequence are contiguous from 0.
    Pieces of equal length are placed in key order, so the result does not depend on partitioning.
    Empty input returns no rows.
    """
    ship_code(pieces.sparkSession)
    materialized = materialize_result(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, -(-materialized.count() // shard_pieces))
    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)).alias("shard")

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "piece": shard["piece"],
                "sequence_id": bin_ids * num_shards + shard["shard"].to_numpy(),
                "offset": offsets,
            }
        )

    assignments = (
        materialized.select("doc_id", "piece", "length", shard_id)
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return materialized.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length a bin and an offset, in input order; ties go to the tightest fit."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    # Costs are the change in the sum of squares from removing or adding a bin at each gap size.
    # Full bins do not count.
    new_bin_cost = 2 * len(lengths) + 2
    infeasible_cost = 2 * new_bin_cost
    remove_cost = np.full(capacity + 1, infeasible_cost, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity], add_cost[0] = new_bin_cost, 0
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for i, length in enumerate(lengths.tolist()):
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        old_gap = new_gap + length
        if old_gap == capacity:
            bin_id, num_bins = num_bins, num_bins + 1
        else:
            bin_id = bins_by_gap[old_gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        bin_ids[i], offsets[i] = bin_id, capacity - old_gap
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[gap])
            remove_cost[gap], add_cost[gap] = (
                1 - 2 * count if count else infeasible_cost
            ), 2 * count + 1
    return bin_ids, offsets


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
