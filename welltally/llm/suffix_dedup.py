"""Exact substring deduplication: remove long repeated substrings using a distributed suffix array.

The task is from Lee et al., "Deduplicating training data makes language models better" (2022).
Shuffling every suffix would multiply the corpus size by the substring length, so the array is
sparse. Each substring is assigned an anchor (a minimizer): the position in its first half where the
next eight bytes have the lowest hash. Equal substrings have their anchors at the same offset, so no
repeat is missed.

1. Anchor suffixes whose prefix occurs nowhere else are filtered out.
2. The rest are range-partitioned by prefix, using sampled boundaries. Ties are broken by position
   to avoid skew, so a passage in a third of all documents fills many normal-sized buckets. A very
   large array is built in sequential waves; suffixes with the same prefix are in the same wave.
3. Each bucket is sorted with multikey quicksort, and duplicates are found by exact byte comparison.
4. Substrings in a bucket's first or last run of suffixes are compared across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    run_start_mask,
    slice_batches,
    sliding_argmin,
)
from welltally.llm.corpus import (
    replace_text_column,
    select_document_texts,
    deduplicate_by_id,
    read_table,
)
from welltally.llm.expressions import let, with_overlap_group
from welltally.llm.shingles import GOLDEN_GAMMA, hash_ranges
from welltally.llm.suffix_sort import compare_strings
from welltally.llm.workspace import Workspace, materialize_result, ship_code

MIN_BYTES = 200
BUCKET_SUFFIXES = 60_000
# Range boundaries are chosen on the driver, from a sample that grows with the number of buckets.
WAVE_BUCKETS = 2_000
SCAN_BYTES = 128 * 1024


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Find the maximal UTF-8 byte spans covered by repeated substrings of ``min_bytes`` bytes.

    Returns one row per affected document: ``doc_id`` and its sorted ``spans`` (``start``, ``end``),
    with ``end`` exclusive. Every occurrence counts, including the first and overlapping ones within
    a document; substrings never cross documents. Null texts are treated as empty. Rows with a null
    id are dropped, duplicate ids keep their greatest text, and other columns are ignored.
    """
    if min_bytes < 16:
        raise ValueError("Repeated strings must have at least 16 bytes.")
    ship_code(docs.sparkSession)
    texts = select_document_texts(docs)
    with Workspace() as workspace:
        anchors = workspace.store(_find_anchors(texts, min_bytes))
        repeated_prefixes = workspace.store(
            anchors.groupBy("lead").count().filter("count > 1").select("lead")
        )
        candidates = workspace.store(
            anchors.join(repeated_prefixes.hint("shuffle_hash"), "lead", "semi")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("position", "reach")).alias("anchors"))
        )
        periodic_spans = workspace.store(
            anchors.filter("repeats_until > 0").selectExpr(
                "doc_id", "position - reach AS start", "repeats_until AS end"
            )
        )
        workspace.release(anchors, repeated_prefixes)

        num_suffixes = candidates.agg(F.sum(F.size("anchors"))).first()[0] or 0
        num_waves = num_suffixes // (bucket_suffixes * WAVE_BUCKETS) + 1
        suffixes = workspace.store(
            _extract_suffixes(texts, candidates, min_bytes, num_waves),
            partition_by="wave",
        )
        by_wave = (suffixes.filter(F.col("wave") == wave) for wave in range(num_waves))
        results = (
            workspace.store(_compare_in_buckets(df, min_bytes, bucket_suffixes))
            for df in by_wave
        )
        compared = reduce(DataFrame.union, results)
        in_bucket_spans = compared.filter("string IS NULL").drop("string")
        boundary_strings = compared.filter("string IS NOT NULL")
        # Two anchors can emit the same occurrence, so a repeat needs two distinct locations.
        is_repeated = F.expr(
            "min(doc_id) < max(doc_id) OR min(start) < max(start)"
        ).alias("apart")
        repeated_strings = workspace.store(
            boundary_strings.groupBy("string")
            .agg(is_repeated)
            .filter("apart")
            .select("string")
        )
        cross_bucket_spans = boundary_strings.join(
            repeated_strings, "string", "semi"
        ).drop("string")
        return materialize_result(
            _merge_spans(
                in_bucket_spans.unionByName(cross_bucket_spans).unionByName(
                    periodic_spans
                )
            )
        )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans``.

    With ``whole_characters``, characters that a span covers only partly are removed too.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _nearest_char_boundary(data, start, 1)
                end = _nearest_char_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        return F.array_join(F.zip_with(starts, ends, extract_gap), "").cast("binary")

    return let(text.cast("binary"), concat_gaps)


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text``, keeping all columns.

    A character is removed if any of its bytes is. Documents that are removed in full are dropped.
    """
    unique_docs = deduplicate_by_id(docs)
    doc_spans = find_repeated_spans(docs, min_bytes)
    spans = doc_spans["spans"]
    text = unique_docs["text"]
    stripped_text = remove_spans(text, spans, whole_characters=True).cast("string")
    remaining_text = F.when(spans.isNull(), text).otherwise(stripped_text)
    is_fully_removed = (F.size(spans) == 1) & (
        spans[0]["end"] - spans[0]["start"] == F.octet_length(text)
    )
    return (
        unique_docs.join(
            doc_spans.hint("shuffle_hash"),
            unique_docs["doc_id"] == doc_spans["doc_id"],
            "left",
        )
        .filter(spans.isNull() | ~is_fully_removed)
        .select(replace_text_column(unique_docs, remaining_text))
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes removed as 200-byte repeats, and a SHA-256 of what remains."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.coalesce("spans", F.array())
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        select_document_texts(docs)
        .join(find_repeated_spans(docs).hint("shuffle_hash"), "doc_id", "left")
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            removed_bytes.cast("long").alias("n_removed"),
            F.size(spans).cast("long").alias("n_spans"),
            F.sha2(remove_spans(F.col("text"), spans), 256).alias("kept_sha256"),
        )
    )


def _min_bytes_from_anchor(length: int) -> int:
    """Return how many bytes of a substring are guaranteed to lie at or after its anchor."""
    return length - length // 2 + 1


def _find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per anchor, with its left context length and prefix hash.

    ``reach`` is how far before the anchor its substrings can start, and ``lead`` hashes the bytes
    they all contain. Periodic text has an anchor in every period, so a run of anchors with the same
    context is collapsed to its first; ``repeats_until`` is where the run's substrings end.
    """

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = RaggedArray.of_bytes(batch["text"])
            position, reach = _choose_anchors(data, offsets, length)
            doc_idx = np.searchsorted(offsets, position, "right") - 1
            prefix_hash = hash_ranges(
                data, position, np.full(len(position), _min_bytes_from_anchor(length))
            )

            is_duplicate = ~(
                run_start_mask(prefix_hash)
                | run_start_mask(reach)
                | run_start_mask(doc_idx)
            )
            is_duplicate &= position + length <= offsets[doc_idx + 1]
            is_duplicate[is_duplicate] = _matches_previous_anchor(
                data, position, reach, np.flatnonzero(is_duplicate), length
            )
            run_first = np.flatnonzero(~is_duplicate)
            run_last = np.append(run_first, len(is_duplicate))[1:] - 1
            position -= offsets[doc_idx]
            repeats_until = np.where(
                run_last > run_first, position[run_last] + length, 0
            )
            yield pa.record_batch(
                {
                    "lead": prefix_hash[run_first].view(np.int64),
                    "doc_id": batch["doc_id"].to_numpy()[doc_idx[run_first]],
                    "position": position[run_first].astype(np.int32),
                    "reach": reach[run_first].astype(np.int32),
                    "repeats_until": repeats_until.astype(np.int32),
                }
            )

    schema = "lead long, doc_id long, position int, reach int, repeats_until int"
    return texts.mapInArrow(find_in_partition, schema)


def _choose_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    window_size = length // 2
    ngrams = sliding_uint64(data)
    anchor_chunks = [np.zeros((2, 0), np.int64)]
    for chunk_start in range(0, len(data), SCAN_BYTES):
        minimizers = sliding_argmin(
            ngrams[chunk_start : chunk_start + SCAN_BYTES + window_size - 1]
            * GOLDEN_GAMMA,
            window_size,
        )
        is_run_start = run_start_mask(minimizers)
        is_run_start[
            offsets[
                (offsets >= chunk_start) & (offsets < chunk_start + len(is_run_start))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        doc_ends = offsets[np.searchsorted(offsets, chunk_start + starts, "right")]
        starts = starts[chunk_start + starts + length <= doc_ends]
        anchor_chunks.append(
            np.stack([chunk_start + minimizers[starts], minimizers[starts] - starts])
        )
    position, reach = np.concatenate(anchor_chunks, axis=1)
    is_distinct = run_start_mask(position)
    return position[is_distinct], reach[is_distinct]


def _matches_previous_anchor(
    data: np.ndarray,
    position: np.ndarray,
    reach: np.ndarray,
    anchor_idx: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return whether each given anchor's first and last substrings equal the previous anchor's."""
    matches = np.ones(len(anchor_idx), bool)
    chunk_size = SCAN_BYTES // length + 1
    for start in range(0, len(anchor_idx), chunk_size):
        substrings = sliding_window_view(data, length)
        chunk = anchor_idx[start : start + chunk_size]
        for lookback in (reach[chunk], 0):
            equal = (
                substrings[position[chunk] - lookback]
                == substrings[position[chunk - 1] - lookback]
            )
            matches[start : start + chunk_size] &= equal.all(axis=1)
    return matches


def _extract_suffixes(
    texts: DataFrame, candidates: DataFrame, length: int, num_waves: int
) -> DataFrame:
    position = F.col("position")
    reach = F.col("reach")
    return (
        texts.select("doc_id", F.col("text").cast("binary").alias("data"))
        .join(candidates.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "data", F.inline("anchors"))
        .select(
            F.substring("data", position + 1, length).alias("suffix"),
            F.substring("data", position - reach + 1, reach).alias("context"),
            "doc_id",
            "position",
        )
        .withColumn(
            "wave",
            F.pmod(
                F.hash(F.substring("suffix", 1, _min_bytes_from_anchor(length))),
                num_waves,
            ),
        )
    )


def _compare_in_buckets(
    suffixes: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Return the spans repeated within each bucket (null ``string``) and its boundary strings."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (non_empty := [batch for batch in batches if len(batch)]):
            return
        bucket = pa.concat_batches(non_empty)
        doc_id = bucket["doc_id"].to_numpy()
        position = bucket["position"].to_numpy()
        suffix_bytes = RaggedArray.of_bytes(bucket["suffix"])
        context_bytes = RaggedArray.of_bytes(bucket["context"])
        # All substrings of an anchor contain it, so the repeated ones merge into a single span.
        start, end = position.copy(), position.copy()
        for lookback, repeated_rows, boundary_rows in compare_strings(
            suffix_bytes, context_bytes, length
        ):
            start[repeated_rows] = position[repeated_rows] - lookback
            end[repeated_rows] = np.maximum(
                end[repeated_rows], start[repeated_rows] + length
            )
            if len(boundary_rows):
                left_context = context_bytes.take(boundary_rows).to_matrix(
                    length, right_aligned=True
                )
                windows = np.hstack(
                    [left_context, suffix_bytes.take(boundary_rows).to_matrix(length)]
                )
                substrings = windows[
                    :, length - lookback : 2 * length - lookback
                ].ravel()
                string_col = RaggedArray(
                    substrings, length * np.arange(len(boundary_rows) + 1)
                ).to_binary()
                string_start = position[boundary_rows] - lookback
                yield pa.record_batch(
                    [
                        doc_id[boundary_rows],
                        string_start,
                        string_start + length,
                        string_col,
                    ],
                    column_names,
                )
        span_rows = np.flatnonzero(end > start)
        nulls = pa.nulls(len(span_rows), pa.binary())
        yield pa.record_batch(
            [doc_id[span_rows], start[span_rows], end[span_rows], nulls], column_names
        )

    column_names = ["doc_id", "start", "end", "string"]
    num_buckets = suffixes.count() // bucket_suffixes + 1
    partitioned = suffixes.repartitionByRange(
        num_buckets, "suffix", "doc_id", "position"
    )
    return partitioned.mapInArrow(
        compare_partition, "doc_id long, start int, end int, string binary"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans."""
    return (
        with_overlap_group(spans, ["doc_id"], "start", "end")
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _nearest_char_boundary(data: Column, place: Column, direction: int) -> Column:
    """Return the nearest offset in ``direction`` that does not hold a UTF-8 continuation byte."""
    continuation_range = F.lit(b"\x80"), F.lit(b"\xbf")
    candidates = (place + direction * step for step in range(4))
    boundaries = (
        F.when(~F.substring(data, offset + 1, 1).between(*continuation_range), offset)
        for offset in candidates
    )
    return F.coalesce(*boundaries, place)
