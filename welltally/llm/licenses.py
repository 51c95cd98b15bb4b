"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Passages are compared with templates by the cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A passage is a whole license file, or a candidate line or block of candidate
lines anywhere in any file. A line is a candidate if the terms it shares with some template have
enough weight to reach the minimum similarity, so the pre-filter never drops a line that could
match. Directories then inherit licenses through joins on their ancestor paths.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welltally.llm.arrays import slice_batches
from welltally.llm.expressions import (
    let,
    index_array,
    normalized_lines,
    normalized_words,
)
from welltally.llm.license_templates import default_templates
from welltally.llm.license_wording import TemplateVocabulary
from welltally.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    ship_code,
)

MIN_COSINE = 0.5
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/]*)?(\.(txt|md|rst|lesser))?$"
)
# Maximum number of consecutive non-candidate lines allowed inside a block.
MAX_BLOCK_GAP = 2


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the ``license``, ``cosine`` and ``license_path`` for each ``path`` in ``files``.

    ``license_path`` is the file itself if its ``text`` matches one of the ``templates``
    (``license``, ``text``), or else the matching license file in the nearest enclosing directory.
    If neither exists, all three columns are null. Among several matches, the one with the most
    matching text is chosen, so a full license grant outranks an isolated "all rights reserved".
    Ties are broken by license name, then path.

    Paths are ``/``-separated and compared exactly. Rows with a null path are dropped, rows with the
    same path are treated as one file, null text is treated as empty, and other columns are ignored.
    """
    if templates is None:
        templates = default_templates(files.sparkSession)
    templates = templates.select("license", "text").dropna().distinct()
    files = files.select("path", "text").filter(F.col("path").isNotNull())
    with Workspace() as workspace:
        passages = _extract_passages(
            files, _candidate_line_numbers(templates, min_cosine)
        )
        matches = workspace.store(
            _find_best_matches(passages, templates, min_cosine, workspace)
        )
        paths = workspace.store(
            files.select("path").distinct().withColumn("directory", _parent_directory())
        )
        inherited = workspace.store(
            _resolve_inherited_licenses(
                paths.select("directory").distinct(), matches, workspace
            )
        )
        effective_match = F.coalesce("own", "inherited")
        return materialize_result(
            paths.join(matches, "path", "left")
            .join(inherited, "directory", "left")
            .select(
                "path",
                *(
                    effective_match[c].alias(c)
                    for c in ("license", "cosine", "license_path")
                ),
            )
        )


def _parent_directory() -> Column:
    """Return the directory of ``path`` with its trailing slash, or an empty string at the root."""
    return F.regexp_extract("path", "(?s)^(.*/)?", 0)


def _candidate_line_numbers(templates: DataFrame, min_cosine: float) -> Column:
    """Return the indices of the lines in ``text`` that could reach ``min_cosine`` with a template."""
    spark = templates.sparkSession
    normalized_text = normalized_lines(F.col("text"))
    ship_code(spark)
    template_texts = pa.array(
        [row[0] for row in templates.select(normalized_text).collect()], pa.string()
    )
    vocabulary = spark.sparkContext.broadcast(TemplateVocabulary.of(template_texts))

    @F.arrow_udf("array<int>")
    def find_candidate_lines(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        candidates = (
            vocabulary.value.lines_within_reach(batch["text"], min_cosine)
            for batch in batches
        )
        return pa.concat_arrays(
            [line_numbers.to_lists() for line_numbers in candidates]
        )

    return find_candidate_lines(normalized_text)


def _extract_passages(files: DataFrame, candidate_lines: Column) -> DataFrame:
    text, line_numbers = F.col("text"), F.col("legal")

    def find_block_boundaries(direction: int) -> Column:
        def is_boundary(line_number: Column, i: Column) -> Column:
            gap = F.abs(F.get(line_numbers, i + direction) - line_number) - 1
            return gap.isNull() | (gap > MAX_BLOCK_GAP)

        return F.filter(line_numbers, is_boundary)

    def extract_notices(lines: Column) -> Column:
        def join_block(first: Column, last: Column) -> Column:
            return F.array_join(F.slice(lines, first + 1, last - first + 1), "\n")

        single_lines = F.transform(line_numbers, lambda line_number: lines[line_number])
        return F.array_union(
            single_lines,
            F.zip_with(find_block_boundaries(-1), find_block_boundaries(1), join_block),
        )

    license_file_text = F.when(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.array(text)
    ).otherwise(F.array())
    passage_texts = F.array_union(
        license_file_text, let(F.split(text, "\n"), extract_notices)
    )
    # Passages are small but explode into many terms, so set an explicit partition count to stop
    # AQE from coalescing their partitions by size.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passages = files.withColumn("legal", candidate_lines).select(
        "path", F.explode(passage_texts).alias("text")
    )
    return passages.repartition(num_partitions, "path").distinct()


def _compute_term_frequencies(
    texts: DataFrame, group_col: str, hash_col: str
) -> DataFrame:
    """Compute sublinear unigram and bigram frequencies per text, keyed by its hash in ``hash_col``."""

    def hash_terms(words: Column) -> Column:
        bigrams = F.transform(
            index_array(F.size(words) - 1), lambda i: F.xxhash64(words[i], words[i + 1])
        )
        return F.concat(F.transform(words, lambda word: F.xxhash64(word)), bigrams)

    term_hashes = let(normalized_words(F.col("text")), hash_terms).alias("terms")
    return (
        texts.select(group_col, F.xxhash64("text").alias(hash_col), term_hashes)
        .select(group_col, hash_col, F.explode_outer("terms").alias("term"))
        .groupBy(group_col, hash_col, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _compute_tfidf_vectors(
    term_freqs: DataFrame, idf: Column, *key_cols: str
) -> DataFrame:
    weight = F.col("frequency") * idf
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
    return term_freqs.select(
        *key_cols, "term", (weight / norm).alias("weight"), norm.alias("norm")
    )


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_cosine: float, workspace: Workspace
) -> DataFrame:
    """Return each matched path's best match as the ``own`` struct; smaller structs rank higher."""
    # IDF is computed over the templates, so out-of-vocabulary terms get the highest weight.
    idf = 1 + F.log((1 + templates.count()) / (1 + F.coalesce("count", F.lit(0))))
    term_freqs = _compute_term_frequencies(templates, "license", "template")
    doc_freqs = broadcast_if_small(workspace.store(term_freqs.groupBy("term").count()))
    template_vectors = _compute_tfidf_vectors(
        term_freqs.join(doc_freqs, "term"), idf, "license", "template"
    )
    template_vectors = workspace.store(
        template_vectors.drop("norm").withColumnRenamed("weight", "known_weight")
    )

    term_freqs = _compute_term_frequencies(passages, "path", "passage").join(
        doc_freqs, "term", "left"
    )
    # Round so that ties do not depend on floating-point summation order.
    cosine = F.round(F.sum(F.col("weight") * F.col("known_weight")), 9)
    match = F.struct(
        F.round(-F.col("cosine") * F.col("norm"), 6).alias("rank"),
        "license",
        "cosine",
        F.col("path").alias("license_path"),
    )
    return (
        _compute_tfidf_vectors(term_freqs, idf, "path", "passage")
        .join(broadcast_if_small(template_vectors), "term")
        .groupBy("path", "passage", "license", "template")
        .agg(cosine.alias("cosine"), F.max("norm").alias("norm"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("path")
        .agg(F.min(match).alias("own"))
    )


def _resolve_inherited_licenses(
    directories: DataFrame, matches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the match from the nearest license file in each directory or its ancestors."""
    declared_licenses = workspace.store(
        matches.filter(F.col("path").rlike(LICENSE_FILE_PATTERN))
        .groupBy(_parent_directory().alias("ancestor"))
        .agg(F.min("own").alias("declared"))
    )
    segments = F.regexp_extract_all("directory", F.lit("[^/]*/"), 0)
    ancestors = F.transform(
        index_array(F.size(segments) + 1),
        lambda n: F.array_join(F.slice(segments, 1, n), ""),
    )
    return (
        directories.select("directory", F.explode(ancestors).alias("ancestor"))
        .join(declared_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("declared", F.length("ancestor")).alias("inherited"))
    )
