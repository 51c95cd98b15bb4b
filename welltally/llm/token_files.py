"""Store a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

A token folder contains three Parquet tables. Parquet is only the container format: it lets Spark
commit the files safely on any file system and split them at block boundaries.

* ``frequencies``: the corpus-wide token frequency table used to encode every block;
* ``blocks``: batches of consecutive whole documents, each with their ids, their lengths and one
  independently decodable :mod:`~welltally.llm.rans` block;
* ``index``: the starting token offset of each block. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from welltally.llm.arrays import RaggedArray, slice_batches
from welltally.llm.corpus import select_document_texts, read_table
from welltally.llm.rans import (
    CorruptTokensError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from welltally.llm.tokenizing import (
    BATCH_BYTES,
    get_encoder,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from welltally.llm.workspace import (
    Workspace,
    broadcast_if_small,
    ship_code,
    write_table,
)
from welltally.operators.running import with_running_sums
from welltally.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
BLOCK_TOKENS = 2_000_000
FULL_ID_RANGE = (-(2**63), 2**63 - 1)
BLOCK_SCHEMA = (
    "first_doc_id long, last_doc_id long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, block binary"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each and write them to a new ``folder``.

    A block is flushed at the first document boundary where it has at least ``block_tokens`` tokens.
    Null or empty text is stored as just the end id. Rows with a null id are dropped, duplicate ids
    are deduplicated by keeping the maximum text, and other columns are ignored. Empty input
    produces a readable folder with no documents.
    """
    spark = docs.sparkSession
    ship_code(spark)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_dtype = np.min_scalar_type(max_token_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            token_ids = get_encoder(tokenizer_bc.value).encode(batch["text"], end_id)
            downcast_ids = RaggedArray(
                token_ids.values.astype(id_dtype), token_ids.offsets
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": downcast_ids.to_binary()}
            )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids in _iter_document_blocks(
            batches, id_dtype, block_tokens
        ):
            yield pa.record_batch(
                {
                    "first_doc_id": doc_ids[:1],
                    "last_doc_id": doc_ids[-1:],
                    "n_tokens": [sum(map(len, token_ids))],
                    "doc_ids": [doc_ids],
                    "lengths": [list(map(len, token_ids))],
                    "block": [
                        encode_block(np.concatenate(token_ids), freq_table_bc.value)
                    ],
                }
            )

    with Workspace() as workspace:
        tokens = workspace.store(
            select_document_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary")
        )
        freq_table = FrequencyTable.of_counts(
            _count_ids(tokens, id_dtype, max_token_id + 1)
        )
        frequencies = pa.table(
            {"frequencies": [freq_table.frequencies.astype(np.int32)]}
        )
        write_table(
            spark.createDataFrame(frequencies).coalesce(1), f"{folder}/frequencies"
        )
        freq_table_bc = spark.sparkContext.broadcast(freq_table)
        encoded_df = tokens.orderBy("doc_id").mapInArrow(encode_blocks, BLOCK_SCHEMA)
        blocks = write_table(encoded_df, f"{folder}/blocks", compression="none")

    block_sizes = blocks.select("first_doc_id", "n_tokens")
    index = with_running_sums(block_sizes, ["n_tokens"], ["first_doc_id"])
    start_offset = (F.col("n_tokens_running") - F.col("n_tokens")).alias("start")
    write_table(index.select("first_doc_id", start_offset), f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Read the documents of a token folder whose ids are in the inclusive range ``between``.

    Columns: ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. Corrupt or missing blocks fail the read.
    """
    ship_code(spark)
    blocks = spark.read.parquet(f"{folder}/blocks")
    index = spark.read.parquet(f"{folder}/index")
    if blocks.count() != index.count():
        raise CorruptTokensError(f"The blocks in {folder} are not those of its index.")
    frequencies = spark.read.parquet(f"{folder}/frequencies").first().frequencies
    freq_table_bc = spark.sparkContext.broadcast(FrequencyTable(frequencies))
    min_doc_id, max_doc_id = between

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = row["doc_ids"].values.to_numpy()
            lengths = row["lengths"].values.to_numpy()
            in_range = (doc_ids >= min_doc_id) & (doc_ids <= max_doc_id)
            if not in_range.any():
                continue
            ends = np.cumsum(lengths)[in_range]
            lengths = lengths[in_range]
            token_ids = decode_block(
                row["block"].as_py(),
                freq_table_bc.value,
                ends[0] - lengths[0],
                ends[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[in_range],
                    "start": row["start"].as_py() + ends - lengths,
                    "n_tokens": lengths,
                    "ids": RaggedArray.of_lengths(token_ids, lengths).to_binary(),
                }
            )

    return (
        blocks.filter(
            (F.col("last_doc_id") >= min_doc_id) & (F.col("first_doc_id") <= max_doc_id)
        )
        .join(broadcast_if_small(index), "first_doc_id")
        .mapInArrow(decode_blocks, "doc_id long, start long, n_tokens long, ids binary")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and checksum each document's token ids."""
    folder = create_scratch_folder(spark).path
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path(TOKENIZER),
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _count_ids(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                RaggedArray.of_bytes(batch["ids"], id_dtype).values, None, vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = np.zeros(vocab_size, np.int64)
    for token_id, total in partial_counts.groupBy("id").sum("count").collect():
        totals[token_id] = total
    return totals


def _iter_document_blocks(
    batches: Iterable[pa.RecordBatch], id_dtype: np.dtype, tokens: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    doc_ids, token_ids, n_buffered = [], [], 0
    for batch in batches:
        rows = RaggedArray.of_bytes(batch["ids"], id_dtype).rows()
        for doc_id, row in zip(batch["doc_id"].to_pylist(), rows):
            doc_ids.append(doc_id)
            token_ids.append(row)
            n_buffered += len(row)
            if n_buffered >= tokens:
                yield doc_ids, token_ids
                doc_ids, token_ids, n_buffered = [], [], 0
    if doc_ids:
        yield doc_ids, token_ids
