"""Detect benchmark items that have leaked into documents, using only built-in Spark functions.

A window is a sequence of consecutive document words with the same length as some item. Its features
are its word shingles, weighted by inverse document frequency (IDF) over the items, so that phrases
common to many items contribute little.

1. Prefilter: a window whose matching benchmark shingles have too little total weight cannot be
   similar to any item. One scan prunes these, which avoids fingerprinting nearly all of the corpus.
2. Candidate generation: the remaining windows get a SimHash, and a multi-index over the item
   fingerprints returns every item of the same length within the Hamming radius.
3. Verification: candidates are checked with the exact weighted Jaccard similarity of the two
   shingle multisets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.corpus import (
    MIN_SIMILARITY,
    SHINGLE_WORDS,
    select_document_texts,
    deduplicate_by_id,
    read_table,
)
from welltally.llm.expressions import index_array, normalized_words
from welltally.llm.simhash import (
    build_hamming_index,
    compute_simhashes,
    find_pairs_within_radius,
)
from welltally.llm.workspace import Workspace, broadcast_if_small, materialize_result

# At a similarity of 0.75, the Hamming distance averages 11 bits and exceeds 19 in 1 of 200 pairs.
RADIUS = 19
# Weight of a shingle that occurs in at most one item. Integer weights keep the sums exact.
FULL_WEIGHT = 100
WINDOW_KEY = ["doc_id", "n_words", "start_word"]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) leaked into it.

    The output has ``doc_id``, ``item_id`` and the most similar window's ``start_word``, ``n_words``
    (the item's length), ``hamming`` and ``similarity``. Ties go to the earliest window.

    Words are case-insensitive runs of letters and digits. An item with fewer than ``width`` words
    is a single shingle, and a document shorter than an item is a single window. Texts that are null
    or have no words match nothing. Documents with a null ID are dropped, duplicate IDs keep the
    text that sorts last, and other columns are ignored.
    """
    texts = select_document_texts(docs)
    with Workspace() as workspace:
        items = workspace.store(_prepare_benchmark_items(benchmark))
        shingles = workspace.store(_build_item_shingles(items, width))
        fingerprints = workspace.store(compute_simhashes(shingles, "item", "n_words"))
        index = workspace.store(
            build_hamming_index(
                fingerprints.withColumnRenamed("total", "item_total"), radius
            )
        )

        widths = {
            row[0] for row in items.select(_shingle_width(width)).distinct().collect()
        }
        matches = workspace.store(
            _find_shingle_matches(texts, shingles, widths or {width}, workspace)
        )
        window_starts = workspace.store(
            _find_candidate_windows(matches, fingerprints, threshold, width)
        )
        window_shingles = workspace.store(
            _build_window_shingles(texts, window_starts, shingles, width, workspace)
        )
        candidates = find_pairs_within_radius(
            compute_simhashes(window_shingles, *WINDOW_KEY),
            index,
            radius,
            on=["n_words"],
        )

        window_struct = F.struct("start_word", "n_words", "hamming", "similarity")
        return materialize_result(
            _with_similarity(workspace.store(candidates), window_shingles, shingles)
            .filter(F.col("similarity") >= threshold)
            .join(items.select("item", "item_id"), "item")
            .groupBy("doc_id", "item_id")
            .agg(
                F.min(
                    F.struct(-F.col("similarity"), window_struct.alias("window"))
                ).alias("best")
            )
            .select("doc_id", "item_id", "best.window.*")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_leaks(docs, benchmark, threshold).select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        contaminated_ids, unique_docs["doc_id"] == contaminated_ids["doc_id"], "anti"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, with their position and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def _with_words(texts: DataFrame) -> DataFrame:
    """Add ``words`` via a generator, so that filter pushdown cannot repeat the tokenization."""
    return texts.select(
        "*", F.explode(F.array(normalized_words(F.col("text")))).alias("words")
    )


def _shingle_width(width: int) -> Column:
    return F.least("n_words", F.lit(width))


def _shingle_count(width: int) -> Column:
    return F.col("n_words") - _shingle_width(width) + 1


def _hash_words_at(position: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", position + offset) for offset in range(width)))


def _shingle_hash_at(position: Column, width: int) -> Column:
    """Like :func:`_hash_words_at`, but limited to ``n_words`` words; ``xxhash64`` skips nulls."""
    words = (
        F.when(F.col("n_words") > offset, F.get("words", position + offset))
        for offset in range(width)
    )
    return F.xxhash64(*words)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize the items. Those with identical words share an ``item`` key and are searched once."""
    return (
        _with_words(benchmark.select("item_id", "text"))
        .select("item_id", "words", F.xxhash64("words").alias("item"))
        .withColumn("n_words", F.size("words"))
        .filter("n_words > 0")
        .distinct()
    )


def _build_item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct shingles with their ``rarity`` (IDF) and ``weight`` (TF-IDF)."""
    unique_items = items.drop("item_id").distinct()
    num_items = unique_items.count()
    shingles = (
        unique_items.withColumn(
            "position", F.explode(index_array(_shingle_count(width)))
        )
        .groupBy(
            "item", "n_words", _shingle_hash_at(F.col("position"), width).alias("hash")
        )
        .count()
    )
    idf = F.log1p(num_items / F.count("*")) / F.log1p(F.lit(num_items))
    idf_weights = shingles.groupBy("hash").agg(
        F.ceil(FULL_WEIGHT * idf).alias("rarity")
    )
    return shingles.join(idf_weights, "hash").withColumn(
        "weight", F.col("count") * F.col("rarity")
    )


def _find_shingle_matches(
    texts: DataFrame, shingles: DataFrame, widths: set[int], workspace: Workspace
) -> DataFrame:
    """Find the document positions that match an item shingle, per item length ``n_words``."""
    shingle_lookup = workspace.store(
        shingles.select("hash", "n_words", "rarity").distinct()
    )

    def hash_doc_shingles(width: int) -> DataFrame:
        position = F.explode(index_array(F.size("words") - width + 1)).alias("position")
        exploded_df = _with_words(texts).select("doc_id", "words", position)
        shingle_hash = _hash_words_at(F.col("position"), width).alias("hash")
        return exploded_df.select(
            "doc_id", "position", shingle_hash, F.size("words").alias("doc_words")
        )

    return reduce(DataFrame.union, map(hash_doc_shingles, widths)).join(
        broadcast_if_small(shingle_lookup), "hash"
    )


def _find_candidate_windows(
    matches: DataFrame, fingerprints: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Find the windows whose similarity upper bound reaches ``threshold``.

    The bound is the window's matched weight over the minimum total weight of items of its length.
    """
    min_weights = fingerprints.groupBy("n_words").agg(F.min("total").alias("lightest"))
    first_start = F.greatest(F.col("position") - _shingle_count(width) + 1, F.lit(0))
    last_start = F.expr("least(position, greatest(doc_words - n_words, 0))")
    return (
        matches.join(broadcast_if_small(min_weights), "n_words")
        .withColumn("start_word", F.explode(F.sequence(first_start, last_start)))
        .groupBy(WINDOW_KEY)
        .agg((F.sum("rarity") / F.min("lightest")).alias("bound"))
        .filter(F.col("bound") >= threshold)
        .drop("bound")
    )


def _build_window_shingles(
    texts: DataFrame,
    window_starts: DataFrame,
    shingles: DataFrame,
    width: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each window's distinct shingles with their ``weight``."""
    idf_weights = broadcast_if_small(
        workspace.store(shingles.select("hash", "rarity").distinct())
    )
    window_starts = broadcast_if_small(window_starts)
    num_shingles = F.size("words") - _shingle_width(width) + 1
    return (
        _with_words(texts.join(window_starts, "doc_id", "semi"))
        .join(window_starts, "doc_id")
        .withColumn(
            "words", F.slice("words", F.col("start_word") + 1, F.col("n_words"))
        )
        .withColumn("position", F.explode(index_array(num_shingles)))
        .withColumn("hash", _shingle_hash_at(F.col("position"), width))
        .join(idf_weights, "hash", "left")
        .groupBy(*WINDOW_KEY, "hash")
        .agg(F.sum(F.coalesce("rarity", F.lit(FULL_WEIGHT))).alias("weight"))
    )


def _with_similarity(
    candidates: DataFrame, window_shingles: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Add the weighted Jaccard ``similarity``: sum of minimum weights over sum of maximum weights."""
    item_weights = broadcast_if_small(
        shingles.select("item", "hash", F.col("weight").alias("wanted"))
    )
    intersection = F.sum(F.least("weight", "wanted"))
    return (
        candidates.join(window_shingles, WINDOW_KEY)
        .join(item_weights, ["item", "hash"])
        .groupBy(*WINDOW_KEY, "item", "hamming", "total", "item_total")
        .agg(
            (
                intersection / (F.col("total") + F.col("item_total") - intersection)
            ).alias("similarity")
        )
    )
