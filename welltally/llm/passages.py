"""Near-duplicate passage detection using min-hashes of compact windows.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation" (2023). Tokens are word shingles, and a run is a sequence of ``min_words``
words. Under each hash function, a node of a document's Cartesian tree is a compact window: it
represents all subsequences with that min-hash.

1. Windows are grouped by min-hash. Each votes for the first window of its group in corpus order,
   so even a passage in a third of all documents produces one vote per copy, not one per pair.
2. An interval join over each document's votes selects the subsequences with enough votes as
   candidates. Intervals are split into tiles and stored as bit masks, which turns the join into
   an aggregation.
3. Candidates with at least half of the votes are aligned with the sources they voted for and
   verified by Jaccard similarity. This resolves most duplicates.
4. Each unresolved candidate run is searched for among all windows that share one of its
   min-hashes. A similar run must contain one of its rarest shingles (prefix filtering), so it is
   aligned with the occurrences of those shingles, in batches of increasing size, until a match is
   found or the occurrences are exhausted.

Exact duplicates are therefore always found. A near-duplicate must share a min-hash with its source;
with the default settings, the miss rate is 1 in 4,096 at exactly the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from welltally.llm.compact_windows import (
    build_compact_windows,
    find_first_occurrences,
    has_duplicate_minima,
    sliding_count,
    sliding_jaccard,
    min_distinct_per_position,
)
from welltally.llm.corpus import (
    MIN_SIMILARITY,
    SHINGLE_WORDS,
    WORD_PATTERN,
    replace_text_column,
    select_document_texts,
    deduplicate_by_id,
    read_table,
)
from welltally.llm.expressions import let, index_array, with_overlap_group
from welltally.llm.repeats import (
    BLOCK_SCHEMA,
    UNCOUNTED,
    Repeated,
    RepeatedTokenFinder,
    choose_bucket_count,
)
from welltally.llm.shingles import mix64, seeded_mixes, shingle_hashes
from welltally.llm.workspace import Workspace, materialize_result, ship_code

PASSAGE_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "similarity",
)
TILE_KEY = ["doc_id", "tile"]
TOKEN_SCHEMA = pa.schema({"token": pa.int64()})
RUN_SCHEMA = pa.schema({"doc_id": pa.int64(), "tile": pa.int32(), "starts": pa.int64()})
CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "source_doc_id", "starts", "likely"), pa.int64())
    | dict.fromkeys(("tile", "source_start"), pa.int32())
)
PROBE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "starts", "token", "holders"), pa.int64())
    | dict.fromkeys(("tile", "column", "room"), pa.int32())
)
# Occurrences per shingle to check for an unresolved run in the first round, and the growth factor.
INITIAL_BATCH_SIZE = 4
BATCH_GROWTH_FACTOR = 32
# Maximum number of tokens from unresolved runs that a task ranks at once.
MAX_BUFFERED_TOKENS = 500_000
# Maximum number of (tile, source) pairs that a task aligns at once.
MAX_BUFFERED_PAIRS = 256
# Maximum bytes of text that a task hashes at once, so that its arrays fit in the CPU cache.
MAX_BUFFERED_TEXT_BYTES = 384 * 1024


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for near-duplicate passage search.

    A run of ``min_words`` words is a candidate if at least ``votes`` of the ``hashes`` hash
    functions vote for it, and a match if its similarity is at least ``threshold``.
    """

    min_words: int = 50
    threshold: float = MIN_SIMILARITY
    width: int = SHINGLE_WORDS
    hashes: int = 6
    votes: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.votes <= self.hashes and 1 <= self.width < self.min_words):
            raise ValueError(
                "Votes must be from 1 to hashes, and width below min_words."
            )

    @property
    def span(self) -> int:
        """Number of shingles in a run of ``min_words`` words."""
        return self.min_words - self.width + 1

    @property
    def tile(self) -> int:
        """Number of start positions per bit mask; any two runs starting in one tile overlap."""
        return min(62, self.min_words)


def find_passages(docs: DataFrame, search: SearchConfig = SearchConfig()) -> DataFrame:
    """Find near-duplicates of text in a smaller ``doc_id`` or earlier in the same document.

    The result has ``PASSAGE_COLUMNS``. Word offsets are zero-based and ``end_word`` is exclusive;
    ``similarity`` is the maximum over the passage's runs. Passages with different sources may
    overlap. Null texts and texts shorter than ``min_words`` produce no passages. Rows with a null
    id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    """
    ship_code(docs.sparkSession)
    texts = select_document_texts(docs)
    num_buckets = choose_bucket_count(texts)
    with Workspace() as workspace:
        fields = ("hash_no", "first_lead", "last_lead")
        max_value = max(search.hashes, search.span)
        finder = RepeatedTokenFinder(num_buckets, fields, largest=max_value)
        windows = finder.count(_build_window_blocks(texts, finder, search), workspace)
        self_repeats = workspace.store(
            _self_repeats_to_passages(windows.uncounted(), search)
        )
        candidates = workspace.store(_interval_join(windows, search))

        likely = candidates.withColumn("starts", F.expr("starts & likely")).filter(
            "starts != 0"
        )
        sources = likely.select("source_doc_id", "source_tile")
        tiles = workspace.store(
            _tile_tokens(texts, likely.select(TILE_KEY).union(sources), search)
        )
        verified = workspace.store(_verify_candidates(likely, tiles, search))
        workspace.release(tiles)

        unresolved_runs = workspace.store(
            _exclude_verified_starts(candidates, verified, "starts")
        )
        colliding_runs = _holders(windows, unresolved_runs, search, workspace)
        colliding_runs = workspace.store(
            _exclude_verified_starts(colliding_runs, verified, "copies")
        )
        windows.release(workspace)
        shingles = _shared_shingles(
            texts, colliding_runs, num_buckets, search, workspace
        )
        probes = workspace.store(
            _select_probe_tokens(unresolved_runs, shingles, search)
        )
        match_dfs = [
            self_repeats,
            verified,
            *_verify_remaining_runs(texts, probes, shingles, search, workspace),
        ]
        passage_dfs = (df.select(*PASSAGE_COLUMNS) for df in match_dfs)
        return materialize_result(_merge_passages(reduce(DataFrame.union, passage_dfs)))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from each document's ``text``, keeping only first occurrences."""
    unique_docs = deduplicate_by_id(docs)
    spans = F.collect_set(F.struct("start_word", "end_word"))
    word_indices = F.transform(
        spans, lambda span: F.sequence(span["start_word"], span["end_word"] - 1)
    )
    removals = passages.groupBy("doc_id").agg(F.flatten(word_indices).alias("cut"))

    def join_remaining_words(words: Column) -> Column:
        remaining_indices = F.array_except(index_array(F.size(words)), removals["cut"])
        return F.array_join(F.transform(remaining_indices, lambda i: words[i]), "")

    words = F.regexp_extract_all(
        unique_docs["text"], F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
    )
    text = F.when(removals["cut"].isNull(), unique_docs["text"]).otherwise(
        let(words, join_remaining_words)
    )
    joined = unique_docs.join(
        removals, unique_docs["doc_id"] == removals["doc_id"], "left"
    )
    return joined.select(replace_text_column(unique_docs, text))


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of about 50 words or more that repeat earlier text, with their sources."""
    return find_passages(read_table(spark, data_dir, "documents"))


def _build_window_blocks(
    texts: DataFrame, finder: RepeatedTokenFinder, search: SearchConfig
) -> DataFrame:
    """Build blocks of compact windows for every hash, plus uncounted records for self-repeats.

    A window's runs start from ``first_lead`` to ``last_lead`` positions before its min-hash. A
    self-repeat is a range of start positions whose runs occur earlier in the same document; its
    token packs its last start position and the position where the earlier runs begin. Self-repeats
    need no windows, which avoids emitting one window per period for periodic text.
    """
    span = search.span

    def generate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        seeds = mix64(np.arange(1, search.hashes + 1, dtype=np.uint64))
        for batch in slice_batches(batches, MAX_BUFFERED_TEXT_BYTES):
            doc_ids = batch["doc_id"].to_numpy()
            tokens = shingle_hashes(batch["text"], search.width)
            trees, may_repeat = [], np.ones(len(batch), bool)
            for hashes in seeded_mixes(tokens.values, seeds):
                tree = build_compact_windows(
                    RaggedArray(hashes, tokens.offsets), span, trimmed=True
                )
                min_hashes = hashes[tokens.offsets[tree.row] + tree.centre]
                may_repeat &= has_duplicate_minima(min_hashes, tree.row, len(batch))
                trees.append((min_hashes, *tree))

            positions = concat_ranges(
                tokens.offsets[:-1][may_repeat], tokens.lengths[may_repeat]
            )
            first_pos = positions[
                find_first_occurrences(tokens.take(np.flatnonzero(may_repeat)), span)
            ]
            repeat_pos = positions[first_pos != positions]
            first_pos = first_pos[first_pos != positions]
            is_range_start = run_start_mask(repeat_pos - np.arange(len(repeat_pos)))
            row = (
                np.searchsorted(tokens.offsets, repeat_pos[is_range_start], "right") - 1
            )
            doc_offset = tokens.offsets[row]
            yield finder.records(
                (repeat_pos[np.roll(is_range_start, -1)] - doc_offset) << 32
                | (first_pos[is_range_start] - doc_offset),
                doc_id=doc_ids[row],
                place=repeat_pos[is_range_start] - doc_offset,
                weight=UNCOUNTED,
            )

            for hash_no, (min_hashes, row, low, centre, right) in enumerate(trees):
                doc_offset = tokens.offsets[row]
                high = right - span + 1
                repeat_start, repeat_end = np.searchsorted(
                    repeat_pos, [doc_offset + low, doc_offset + high + 1]
                )
                yield finder.records(
                    min_hashes,
                    doc_id=doc_ids[row],
                    place=centre,
                    hash_no=hash_no,
                    first_lead=centre - low,
                    last_lead=centre - high,
                ).compress(repeat_end - repeat_start <= high - low)

    return texts.mapInArrow(
        lambda batches: finder.pack(generate_records(batches)), BLOCK_SCHEMA
    )


def _self_repeats_to_passages(
    self_repeats: DataFrame, search: SearchConfig
) -> DataFrame:
    end_word = f"int(token >> 32) + {search.min_words}"
    source_start = f"int(token & {2**32 - 1})"
    return self_repeats.selectExpr(
        "doc_id", "place", end_word, "doc_id", source_start, "1D"
    ).toDF(*PASSAGE_COLUMNS)


def _find_repeat_windows(windows: np.ndarray) -> np.ndarray:
    """Return the windows that are not the first occurrence of their min-hash in the corpus."""
    in_other_doc = windows["doc_id"] != windows["first_doc_id"]
    return windows.compress(in_other_doc | (windows["place"] != windows["first_place"]))


def _explode_windows_by_tile(
    windows: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (window, tile, run start bit mask) arrays, one entry per tile a window overlaps."""
    position = windows["place"].astype(np.int64)
    tile_size = search.tile
    low = position - windows["first_lead"]
    high = position - windows["last_lead"]
    num_tiles = high // tile_size - low // tile_size + 1
    tile = concat_ranges(low // tile_size, num_tiles)
    window_idx = np.repeat(np.arange(len(windows)), num_tiles)
    low = low[window_idx] - tile * tile_size
    high = high[window_idx] - tile * tile_size
    return (
        windows.take(window_idx),
        tile,
        (1 << np.minimum(high + 1, tile_size)) - (1 << np.maximum(low, 0)),
    )


def _encode_document_keys(*doc_ids: np.ndarray) -> list[np.ndarray]:
    """Encode the id arrays with a shared dictionary, leaving the low 32 bits of each key free."""
    codes = pa.array(np.concatenate(doc_ids)).dictionary_encode().indices.to_numpy()
    return np.split(
        codes.astype(np.int64) << 32, np.cumsum([len(ids) for ids in doc_ids])[:-1]
    )


def _tile_index(position: Column, search: SearchConfig) -> Column:
    return F.floor(position / search.tile).cast("int")


def _bits_set_at_least(min_count: int, masks: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bits that are set in at least ``min_count`` of the masks."""
    at_least = [np.full_like(masks[0], -1), *[np.zeros_like(masks[0])] * min_count]
    for mask in masks:
        at_least[1:] = [
            current | previous & mask
            for previous, current in zip(at_least, at_least[1:])
        ]
    return at_least[min_count]


def _group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct key, and the group id of each element."""
    order = np.argsort(keys)
    is_group_start = run_start_mask(keys[order])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def _bitwise_or_by_group(
    masks: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    merged = np.zeros(num_groups, np.int64)
    np.bitwise_or.at(merged, group_ids, masks)
    return merged


def _interval_join(windows: Repeated, search: SearchConfig) -> DataFrame:
    """Aggregate votes into one row per tile and source alignment.

    ``starts`` marks the candidate runs, and ``likely`` the runs with at least half of the votes.
    """

    def aggregate_votes(records: np.ndarray) -> pa.Table:
        votes, tile, starts = _explode_windows_by_tile(
            _find_repeat_windows(records), search
        )
        source_start = tile * search.tile + votes["first_place"] - votes["place"]
        doc_key, source_key = _encode_document_keys(
            votes["doc_id"], votes["first_doc_id"]
        )
        tile_rows, tile_group = _group_by_key(doc_key + tile)
        pair_rows, pair_group = _group_by_key(
            tile_group << 32 | _group_by_key(source_key + source_start)[1]
        )
        hash_tile_group = (
            votes["hash_no"].astype(np.int64) * len(tile_rows) + tile_group
        )
        masks_by_hash = np.split(
            _bitwise_or_by_group(
                starts, hash_tile_group, search.hashes * len(tile_rows)
            ),
            search.hashes,
        )
        candidate_starts = _bits_set_at_least(search.votes, masks_by_hash)[
            tile_group[pair_rows]
        ]
        candidate_starts &= _bitwise_or_by_group(starts, pair_group, len(pair_rows))
        columns = {
            "doc_id": votes["doc_id"].take(pair_rows),
            "tile": tile[pair_rows],
            "source_doc_id": votes["first_doc_id"].take(pair_rows),
            "source_start": source_start[pair_rows],
            "starts": candidate_starts,
            "likely": _bits_set_at_least(search.hashes // 2, masks_by_hash)[
                tile_group[pair_rows]
            ],
        }
        return pa.table(columns, schema=CANDIDATE_SCHEMA).filter(candidate_starts != 0)

    candidates = windows.by_document(aggregate_votes, CANDIDATE_SCHEMA)
    return candidates.withColumn(
        "source_tile", _tile_index(F.col("source_start"), search)
    )


def _tile_tokens(
    texts: DataFrame, tile_keys: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each requested tile's 32-bit tokens, with enough lookahead to start anywhere in it."""
    length = 2 * search.tile + search.span

    def extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, MAX_BUFFERED_TEXT_BYTES):
            tokens = shingle_hashes(batch["text"], search.width)
            tiles = RaggedArray.of_lists(batch["tiles"])
            # Indices may fall outside the document, but no verified run reads those positions.
            starts = tokens.offsets[tiles.owners] + search.tile * tiles.values
            indices = starts[:, None] + np.arange(length)
            tile_tokens = tokens.values.astype("<u4").take(indices, mode="clip")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy()[tiles.owners],
                    "tile": tiles.values,
                    "last_start": tokens.lengths[tiles.owners] - search.span,
                    "tokens": RaggedArray(
                        tile_tokens.ravel(), length * np.arange(len(tile_tokens) + 1)
                    ).to_binary(),
                }
            )

    tile_keys = tile_keys.distinct()
    tiles_by_doc = tile_keys.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("tile")).alias("tiles")
    )
    joined = texts.join(tiles_by_doc.hint("shuffle_hash"), "doc_id")
    return joined.mapInArrow(
        extract_tiles, "doc_id long, tile int, last_start long, tokens binary"
    )


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the ``starts`` that meet the similarity threshold, and the passage they cover.

    Each passage extends from its first to its last matching shingle. ``copies`` marks the starts
    whose runs match their source exactly.
    """
    length = search.tile + search.span - 1

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = 1 << np.arange(search.tile)
        columns = np.arange(length)
        for batch in batches:
            tokens, source_tokens = (
                RaggedArray.of_bytes(batch[name], "<u4").values.reshape(-1, length)
                for name in ("tokens", "source_tokens")
            )
            matching = tokens == source_tokens
            similarity = np.ones((len(batch), search.tile))
            has_mismatch = ~matching.all(axis=1)
            similarity[has_mismatch] = sliding_jaccard(
                tokens[has_mismatch], source_tokens[has_mismatch], search.span
            )
            similarity[batch["starts"].to_numpy()[:, None] & bits == 0] = 0
            source_pos = batch["source_start"].to_numpy()[:, None] + np.arange(
                search.tile
            )
            similarity[
                (source_pos < 0)
                | (source_pos > batch["source_last"].to_numpy()[:, None])
            ] = 0
            is_similar = similarity >= search.threshold
            is_exact = is_similar & (
                sliding_count(matching, search.span) == search.span
            )

            matching &= columns >= is_similar.argmax(axis=1)[:, None]
            matching &= columns < length - is_similar[:, ::-1].argmax(axis=1)[:, None]
            start = matching.argmax(axis=1).astype(np.int32)
            end = (length - matching[:, ::-1].argmax(axis=1) + search.width - 1).astype(
                np.int32
            )
            tile_start = batch["tile"].to_numpy() * search.tile
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start_word": tile_start + start,
                    "end_word": tile_start + end,
                    "source_doc_id": batch["source_doc_id"],
                    "source_start_word": batch["source_start"].to_numpy() + start,
                    "similarity": similarity.max(axis=1),
                    "tile": batch["tile"],
                    "starts": is_similar @ bits,
                    "copies": is_exact @ bits,
                }
            ).filter(is_similar.any(axis=1))

    # Exclude overlapping self-matches: a run is always similar to its own neighbours.
    distance = F.col("tile") * search.tile - F.col("source_start")
    is_disjoint = (F.col("doc_id") != F.col("source_doc_id")) | (
        distance >= search.min_words
    )
    byte_offset = 4 * F.pmod("source_start", F.lit(search.tile))
    sources = tiles.toDF("source_doc_id", "source_tile", "source_last", "source_tokens")
    return (
        candidates.filter(is_disjoint)
        .join(sources, ["source_doc_id", "source_tile"])
        .withColumn(
            "source_tokens", F.substring("source_tokens", byte_offset + 1, 4 * length)
        )
        .join(
            tiles.withColumn("tokens", F.substring("tokens", 1, 4 * length)),
            ["doc_id", "tile"],
        )
        .mapInArrow(
            verify,
            "doc_id long, start_word int, end_word int, source_doc_id long, "
            "source_start_word int, similarity double, tile int, starts long, copies long",
        )
    )


def _exclude_verified_starts(
    runs: DataFrame, verified: DataFrame, mask_col: str
) -> DataFrame:
    """Return each tile's ``starts`` without the bits set in ``mask_col`` of ``verified``."""
    return (
        runs.select(*TILE_KEY, "starts", F.lit(0).alias("gone"))
        .union(verified.select(*TILE_KEY, F.lit(0), mask_col))
        .groupBy(TILE_KEY)
        .agg(F.expr("bit_or(starts) & ~bit_or(gone)").alias("starts"))
        .filter("starts != 0")
    )


def _holders(
    windows: Repeated,
    unresolved_runs: DataFrame,
    search: SearchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the tiles and ``starts`` of windows that share a min-hash with an unresolved run.

    In a large duplicate cluster nearly every window qualifies. Windows are therefore grouped by
    document first, so that each tile produces one row however many windows overlap it.
    """

    def select_min_hashes(runs: pa.Table, records: np.ndarray) -> pa.Table:
        votes, tile, starts = _explode_windows_by_tile(
            _find_repeat_windows(records), search
        )
        run_doc_key, vote_doc_key = _encode_document_keys(
            runs["doc_id"].to_numpy(), votes["doc_id"]
        )
        tile_rows, tile_group = _group_by_key(
            np.concatenate([run_doc_key + runs["tile"].to_numpy(), vote_doc_key + tile])
        )
        unresolved_starts = _bitwise_or_by_group(
            runs["starts"].to_numpy(), tile_group[: len(runs)], len(tile_rows)
        )
        min_hashes = votes["token"].compress(
            starts & unresolved_starts[tile_group[len(runs) :]] != 0
        )
        return pa.table([pa.array(min_hashes).unique()], schema=TOKEN_SCHEMA)

    min_hashes = workspace.store(
        windows.beside(unresolved_runs, select_min_hashes, TOKEN_SCHEMA)
    )
    return windows.by_document(
        partial(_covered_tiles, search=search), RUN_SCHEMA, min_hashes
    )


def _covered_tiles(windows: np.ndarray, search: SearchConfig) -> pa.Table:
    """Return each tile that the windows overlap, with the combined ``starts`` of their runs."""
    windows, tile, starts = _explode_windows_by_tile(windows, search)
    tile_rows, tile_group = _group_by_key(
        _encode_document_keys(windows["doc_id"])[0] + tile
    )
    key_columns = [windows["doc_id"].take(tile_rows), tile[tile_rows].astype(np.int32)]
    return pa.table(
        [*key_columns, _bitwise_or_by_group(starts, tile_group, len(tile_rows))],
        schema=RUN_SCHEMA,
    )


def _shared_shingles(
    texts: DataFrame,
    runs: DataFrame,
    num_buckets: int,
    search: SearchConfig,
    workspace: Workspace,
) -> Repeated:
    """Return the occurrences of each ``token`` that appears more than once in the given runs.

    ``place`` is the token's position and ``holders`` its occurrence count. ``size`` is the minimum
    number of distinct tokens in any run covering that position.
    """
    finder = RepeatedTokenFinder(
        num_buckets, fields=("size",), least=("size",), largest=search.span
    )

    def generate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        bits = 1 << np.arange(search.tile)
        for batch in slice_batches(batches, MAX_BUFFERED_TEXT_BYTES):
            tokens = shingle_hashes(batch["text"], search.width)
            tiles = RaggedArray.of_lists(batch["tile"])
            masks = RaggedArray.of_lists(batch["starts"])
            tile_idx, bit_idx = np.nonzero(masks.values[:, None] & bits)
            starts = (tokens.offsets[tiles.owners] + search.tile * tiles.values)[
                tile_idx
            ] + bit_idx
            positions, min_distinct = min_distinct_per_position(
                tokens.values.astype("<u4"), starts, search.span
            )
            row = tokens.owners[positions]
            yield finder.records(
                tokens.values[positions],
                doc_id=batch["doc_id"].to_numpy()[row],
                place=positions - tokens.offsets[row],
                size=min_distinct,
            )

    tiles = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("tile", "starts")).alias("tiles")
    )
    blocks = (
        texts.join(tiles.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text", "tiles.tile", "tiles.starts")
        .mapInArrow(
            lambda batches: finder.pack(generate_records(batches)), BLOCK_SCHEMA
        )
    )
    return finder.count(blocks, workspace)


def _select_probe_tokens(
    unresolved_runs: DataFrame, shingles: Repeated, search: SearchConfig
) -> DataFrame:
    """Select the rarest tokens of each unresolved run as probes (prefix filtering).

    ``room`` is the maximum ``size`` of a source that can match through a probe. A source with
    ``size`` distinct tokens that lacks the ``rank`` rarest of a run's ``count`` distinct tokens has
    a similarity of at most ``(count - rank) / (size + rank)``, so no similar source is missed.
    ``since`` is a token's first position, or -1 if it occurs in an earlier document.
    """
    span = search.span
    length = search.tile + search.span - 1
    threshold = max(search.threshold - 1e-9, 1e-9)
    fields = ("place", "token", "holders", "since", "least_size")

    def select_rarest_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        tile_start = batch["tile"].to_numpy() * search.tile
        positions = RaggedArray.of_lists(batch["place"])
        dense_fields = np.zeros((len(fields) - 1, len(batch) * length), np.int64)
        flat_idx = (
            positions.owners * length + positions.values - tile_start[positions.owners]
        )
        dense_fields[:, flat_idx] = [
            RaggedArray.of_lists(batch[name]).values for name in fields[1:]
        ]
        token, frequency, first_pos, min_size = dense_fields

        is_unresolved = (
            batch["starts"].to_numpy()[:, None] >> np.arange(search.tile) & 1 == 1
        )
        shared_count = sliding_count(frequency.reshape(-1, length) > 0, span)
        row, start = np.nonzero(is_unresolved & (shared_count >= threshold * span))
        flat_idx = (row * length + start)[:, None] + np.arange(span)
        source_freq = np.where(
            first_pos[flat_idx] < (tile_start[row] + start)[:, None],
            frequency[flat_idx],
            0,
        )
        token_order = np.argsort(token.reshape(-1, length), axis=1, kind="stable")
        token_order = (token_order + length * np.arange(len(batch))[:, None]).ravel()
        inverse_order = np.empty_like(token_order)
        inverse_order[token_order] = np.arange(len(token_order))
        ranked = np.sort(source_freq << 32 | inverse_order[flat_idx], axis=1)
        flat_idx = token_order[ranked & 0xFFFFFFFF]
        source_freq = ranked >> 32
        is_distinct = frequency[flat_idx] == 0
        is_distinct[:, 0] = True
        is_distinct[:, 1:] |= np.diff(token[flat_idx]) != 0
        rank = is_distinct.cumsum(axis=1) - 1
        count = is_distinct.sum(axis=1)[:, None]
        max_size = np.minimum((count - rank) / threshold - rank, span).astype(np.int64)
        is_probe = (
            (source_freq > 0)
            & (count - rank >= threshold * count)
            & (max_size >= min_size[flat_idx])
        )

        keys = np.sort(
            ((flat_idx * (span + 1) + max_size) * search.tile + start[:, None])[
                is_probe
            ]
        )
        keys, start = np.divmod(keys, search.tile)
        group_starts = np.flatnonzero(run_start_mask(keys))
        flat_idx, max_size = np.divmod(keys[group_starts], span + 1)
        row, column = np.divmod(flat_idx, length)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "tile": batch["tile"].take(row),
                "starts": np.bitwise_or.reduceat(1 << start, group_starts),
                "column": column.astype(np.int32),
                "token": token[flat_idx],
                "holders": frequency[flat_idx],
                "room": max_size.astype(np.int32),
            },
            schema=PROBE_SCHEMA,
        )

    def build_probes(runs: pa.Table, records: np.ndarray) -> pa.Table:
        run_cols = {name: runs[name].to_numpy() for name in (*TILE_KEY, "starts")}
        first_pos = np.where(
            records["doc_id"] == records["first_doc_id"], records["first_place"], -1
        )
        shingle_cols = {
            n: first_pos if n == "since" else np.ascontiguousarray(records[n])
            for n in fields
        }
        run_doc_key, shingle_doc_key = _encode_document_keys(
            run_cols["doc_id"], records["doc_id"]
        )
        tile_keys = run_doc_key + run_cols["tile"] * search.tile
        shingle_keys = shingle_doc_key + shingle_cols["place"]
        order = np.argsort(shingle_keys)
        low, high = np.searchsorted(
            shingle_keys[order], [tile_keys, tile_keys + length]
        )
        eligible_rows = np.flatnonzero(high - low >= threshold * span)
        batch_size = max(1, MAX_BUFFERED_TOKENS // (search.tile * span))
        probe_batches = []
        for rows in (
            eligible_rows[offset : offset + batch_size]
            for offset in range(0, len(eligible_rows), batch_size)
        ):
            counts = high[rows] - low[rows]
            shingle_idx = order[concat_ranges(low[rows], counts)]
            list_cols = {
                n: RaggedArray.of_lengths(
                    shingle_cols[n][shingle_idx], counts
                ).to_lists()
                for n in fields
            }
            probe_batches.append(
                select_rarest_tokens(
                    pa.record_batch(
                        {name: run_cols[name][rows] for name in run_cols} | list_cols
                    )
                )
            )
        return pa.Table.from_batches(probe_batches, PROBE_SCHEMA)

    return shingles.beside(unresolved_runs, build_probes, PROBE_SCHEMA)


def _explode_preceding_tiles(num_positions: int, search: SearchConfig) -> Column:
    """Emit one row per tile that overlaps the ``num_positions`` positions ending at ``place``."""
    position = F.col("place")
    return F.explode(
        F.sequence(
            _tile_index(position - num_positions + 1, search),
            _tile_index(position, search),
        )
    )


def _match_probe_tokens(
    probes: DataFrame, sources: DataFrame, search: SearchConfig
) -> DataFrame:
    """Join probe tiles to source tiles on shared tokens, returning the positions on both sides.

    Sizes are matched first and included in the join key, so a probe never scans sources that are
    too large.
    """
    join_keys = ["token", "size"]
    grouped_probes = (
        probes.join(sources.select(join_keys).distinct().hint("shuffle_hash"), "token")
        .filter("size <= room")
        .groupBy(*join_keys, *TILE_KEY, "column")
        .agg(F.bit_or("starts").alias("starts"))
        .groupBy(*join_keys, *TILE_KEY)
        .agg(F.collect_list(F.struct("column", "starts")).alias("asked"))
    )
    grouped_sources = sources.groupBy(
        *join_keys, "source_doc_id", _tile_index(F.col("place"), search)
    ).agg(F.collect_list("place").alias("place"))
    token_match = F.struct("asked.column", "asked.starts", "place").alias("meeting")
    joined = grouped_probes.join(grouped_sources, join_keys).filter(
        "source_doc_id <= doc_id"
    )
    return joined.select(*TILE_KEY, "source_doc_id", token_match)


def _candidate_alignments(
    probes: DataFrame, sources: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each alignment of a tile and a source at a probe token, with the ``starts`` to verify.

    In repetitive text a token occurs at many positions on both sides, and those pairs produce the
    same few alignments repeatedly. Whole tiles are therefore joined, and alignments are
    deduplicated before they are emitted as rows.
    """
    pair_key = [*TILE_KEY, "source_doc_id"]
    length = search.tile + search.span - 1

    def deduplicate_alignments(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns, starts, positions = map(
            RaggedArray.of_lists, batch["meetings"].flatten().flatten()
        )
        row = np.repeat(
            np.arange(len(batch)), batch["meetings"].value_lengths().to_numpy()
        )
        source_positions = positions.take(columns.owners)
        probe_idx = source_positions.owners
        keys = ((row[columns.owners] << 32) + length - columns.values)[
            probe_idx
        ] + source_positions.values
        order = np.argsort(keys)
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        row, shift = np.divmod(keys[order[group_starts]], 1 << 32)
        return pa.record_batch(
            {
                **{name: batch[name].take(row) for name in pair_key},
                "source_start": (shift - length).astype(np.int32),
                "starts": np.bitwise_or.reduceat(
                    starts.values[probe_idx[order]], group_starts
                ),
            }
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), MAX_BUFFERED_PAIRS):
                yield deduplicate_alignments(batch.slice(offset, MAX_BUFFERED_PAIRS))

    schema = "doc_id long, tile int, source_doc_id long, source_start int, starts long"
    return (
        _match_probe_tokens(probes, sources, search)
        .groupBy(pair_key)
        .agg(F.collect_list("meeting").alias("meetings"))
        .mapInArrow(align, schema)
        .withColumn("source_tile", _tile_index(F.col("source_start"), search))
    )


def _verify_remaining_runs(
    texts: DataFrame,
    probes: DataFrame,
    shingles: Repeated,
    search: SearchConfig,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Verify unresolved runs against growing batches of sources until matched or exhausted.

    A run is dropped as soon as it matches, which avoids all-pairs comparison within a large cluster
    of near-duplicates. ``turn`` assigns each occurrence of a token a pseudo-random rank in
    ``[0, holders)``, with the first occurrence at 0.
    """
    if probes.isEmpty():
        return
    probe_tokens = workspace.store(
        probes.groupBy("token").agg(F.max("room").alias("room"))
    )
    is_first = F.expr("doc_id = first_doc_id AND place = first_place")
    # Hash on doc_id alone so that neighbouring tokens select the same sources.
    hashed_rank = F.expr(
        "shiftright(shiftrightunsigned(xxhash64(doc_id), 40) * holders, 24)"
    )
    sources = workspace.store(
        shingles.rows(probe_tokens)
        .join(probe_tokens.hint("shuffle_hash"), "token")
        .filter("size <= room")
        .withColumn("turn", F.when(is_first, 0).otherwise(hashed_rank))
        .select(
            "token", "size", "turn", "place", F.col("doc_id").alias("source_doc_id")
        )
    )
    shingles.release(workspace)
    source_tiles = sources.select(
        "source_doc_id", _explode_preceding_tiles(search.tile + search.span - 1, search)
    )
    tiles = workspace.store(
        _tile_tokens(texts, probes.select(TILE_KEY).union(source_tiles), search)
    )

    low, high = 0, INITIAL_BATCH_SIZE
    while not probes.isEmpty():
        batch = sources.filter(F.col("turn").between(low, high - 1))
        verified = workspace.store(
            _verify_candidates(
                _candidate_alignments(probes, batch, search), tiles, search
            )
        )
        yield verified
        matched_starts = verified.groupBy(TILE_KEY).agg(
            F.bit_or("starts").alias("passed")
        )
        probes = workspace.store(
            probes.filter(F.col("holders") > high)
            .join(matched_starts, TILE_KEY, "left")
            .withColumn("starts", F.expr("starts & ~coalesce(passed, 0)"))
            .filter("starts != 0")
            .drop("passed")
        )
        low, high = high, high * BATCH_GROWTH_FACTOR


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping passages per source, and drop those contained in another."""
    pair_key = ["doc_id", "source_doc_id"]
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start_word", F.desc("end_word"), pair_key[1]
    )
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    earliest_start = F.min(F.struct("start_word", "source_start_word"))
    return (
        with_overlap_group(
            passages.repartition("doc_id"), pair_key, "start_word", "end_word"
        )
        .groupBy(*pair_key, "stretch")
        .agg(
            earliest_start.alias("first"),
            *(F.max(c).alias(c) for c in ("end_word", "similarity")),
        )
        .select("*", "first.*")
        .withColumn("reached", prev_max_end)
        .filter("reached IS NULL OR reached < end_word")
        .select(*PASSAGE_COLUMNS)
    )
