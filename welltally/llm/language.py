"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's exemplar text. The
number of phrases per letter, times the logarithm of the exemplar's length, estimates the text's
cross-entropy under that language, and the language with the lowest estimate is predicted. The model
consists only of the exemplars; each executor process builds their suffix automata once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welltally.llm.arrays import RaggedArray, concat_ranges, slice_batches
from welltally.llm.characters import normalize_letters
from welltally.llm.corpus import in_fold, read_table
from welltally.llm.shingles import shingle_hashes
from welltally.llm.suffix_automaton import PhraseParser
from welltally.llm.workspace import ship_code

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
MAX_SAMPLE_EXCERPTS = 1200
EXCERPT_CHARS = 256
# Texts are split into blocks of this size for vectorized parsing; phrases never span blocks.
BLOCK_LETTERS = 256
# Excerpts in different languages that share this many consecutive words count as boilerplate.
BOILERPLATE_WORDS = 6


class Exemplar(NamedTuple):
    """Labelled reference text for one language."""

    lang: str
    text: str


def train_language_exemplars(
    docs: DataFrame, max_excerpts: int = MAX_SAMPLE_EXCERPTS
) -> tuple[Exemplar, ...]:
    """Build one exemplar per ``lang`` value from a sample of at most ``max_excerpts`` documents.

    The sample is stratified evenly by language. Documents and excerpt offsets are chosen by hash,
    so the model does not depend on partitioning. Rows with no language or no letters are ignored.
    """
    is_usable = F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    labelled = docs.filter(is_usable).select(
        F.xxhash64("doc_id").alias("draw"), "lang", "text"
    )
    lang_counts = labelled.groupBy("lang").count().take(max_excerpts + 1)
    if len(lang_counts) > max_excerpts:
        raise ValueError(
            f"There are more languages than the sample's {max_excerpts} excerpts."
        )
    if not lang_counts:
        return ()
    lang_quota = max_excerpts // len(lang_counts)
    # Pre-filter by hash so that only about twice each language's quota is shuffled.
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in lang_counts
            for x in (lang, (2 * lang_quota + 30) / n)
        )
    )
    start = F.pmod(
        "draw", F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    ).cast("int")
    sample = (
        labelled.filter(F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("lang")])
        .withColumn("text", F.substring("text", start + 1, EXCERPT_CHARS))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(F.col("rank") <= lang_quota)
        .select("lang", "text")
    )
    return _build_exemplars(sorted(set(map(Exemplar._make, sample.collect()))))


def with_language(docs: DataFrame, exemplars: tuple[Exemplar, ...]) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score``, replacing any existing columns with those names.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if there are no
    exemplars. Ties go to the language that comes first in ``exemplars``.
    """
    ship_code(docs.sparkSession)
    broadcast_exemplars = docs.sparkSession.sparkContext.broadcast(exemplars)

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [
                _identify_languages(batch["text"], broadcast_exemplars.value)
                for batch in batches
            ]
        )

    lang = F.lit(UNDETERMINED_LANGUAGE)
    score = F.lit(0.0)
    if exemplars:
        prediction = predict_language("text")
        has_letters = F.col("text").rlike(LETTER_PATTERN)
        lang = F.when(has_letters, prediction["lang"]).otherwise(lang)
        score = F.when(has_letters, prediction["score"]).otherwise(score)
    return docs.withColumns({"lang_pred": lang, "score": score})


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the three quarters that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = with_language(docs, train_language_exemplars(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _build_exemplars(sample: list[Exemplar]) -> tuple[Exemplar, ...]:
    """Concatenate each language's excerpts, dropping boilerplate unless nothing else remains.

    A single copy of boilerplate in an exemplar would assign every other copy to that language.
    """
    langs, lang_ids = np.unique(
        [excerpt.lang for excerpt in sample], return_inverse=True
    )
    texts = pa.array([excerpt.text for excerpt in sample], pa.string())
    shingles = shingle_hashes(texts, BOILERPLATE_WORDS)
    _, first_indices, shingle_ids = np.unique(
        shingles.values, return_index=True, return_inverse=True
    )
    shingle_langs = lang_ids[shingles.owners]
    is_boilerplate = np.isin(
        shingle_ids,
        shingle_ids[shingle_langs != shingle_langs[first_indices][shingle_ids]],
    )
    is_clean = ~np.isin(np.arange(len(sample)), shingles.owners[is_boilerplate])

    def concat_excerpts(lang_mask: np.ndarray) -> str:
        return " ".join(
            texts.filter(
                lang_mask & is_clean if (lang_mask & is_clean).any() else lang_mask
            ).to_pylist()
        )

    return tuple(
        Exemplar(lang, concat_excerpts(lang_ids == i))
        for i, lang in enumerate(langs.tolist())
    )


@lru_cache(maxsize=1)
def _build_parsers(exemplars: tuple[Exemplar, ...]) -> list[tuple[PhraseParser, float]]:
    """Return each language's parser and the number of bits needed to encode one of its phrases."""
    texts = normalize_letters(
        pa.array([exemplar.text for exemplar in exemplars])
    ).rows()
    return [
        (PhraseParser.of(text), np.log2(max(len(text), BLOCK_LETTERS)))
        for text in texts
    ]


def _estimate_cross_entropies(
    letters: RaggedArray, exemplars: tuple[Exemplar, ...]
) -> Iterator[np.ndarray]:
    block_counts = -(-letters.lengths // BLOCK_LETTERS)
    remaining_letters = np.repeat(
        letters.lengths, block_counts
    ) - BLOCK_LETTERS * concat_ranges(0, block_counts)
    blocks = RaggedArray.of_lengths(
        letters.values, np.minimum(remaining_letters, BLOCK_LETTERS)
    )
    block_matrix = np.ascontiguousarray(blocks.to_matrix(BLOCK_LETTERS).T)
    for parser, bits_per_phrase in _build_parsers(exemplars):
        phrase_counts = np.add.reduceat(
            parser.count_phrases(block_matrix), np.cumsum(block_counts) - block_counts
        )
        yield phrase_counts * bits_per_phrase / letters.lengths


def _identify_languages(
    texts: pa.Array, exemplars: tuple[Exemplar, ...]
) -> pa.StructArray:
    letters = normalize_letters(texts)
    entropies = np.stack(list(_estimate_cross_entropies(letters, exemplars)))
    # Estimation error shrinks with the square root of the text length, so confidence grows with it.
    odds = np.exp2((entropies.min(axis=0) - entropies) * np.sqrt(letters.lengths) / 2)
    best_langs = pa.array([exemplar.lang for exemplar in exemplars]).take(
        entropies.argmin(axis=0)
    )
    return pa.StructArray.from_arrays(
        [best_langs, 1 / odds.sum(axis=0)], ["lang", "score"]
    )
