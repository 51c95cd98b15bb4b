"""A linear toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). Each feature is a binary indicator for a
hashed n-gram, scaled by the log ratio of its document frequency in toxic versus clean examples.
MLlib fits a logistic regression on these features, and scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welltally.llm.arrays import RaggedArray, run_start_mask, slice_batches
from welltally.llm.characters import normalize_letters
from welltally.llm.corpus import in_fold, read_table
from welltally.llm.workspace import Workspace, ship_code

NGRAM_LENGTHS = range(4, 8)
HASH_BITS = 22
EXAMPLES_PER_CLASS = 8_000
MAX_FEATURES = 4_096
# An n-gram independent of the label reaches this chi-square with a probability of about 1e-5.
MIN_CHI_SQUARE = 20
SMOOTHING = 0.25
REG_PARAM = 0.005
SLICE_BYTES = 256 * 1024


class ToxicityModel(NamedTuple):
    """The selected n-gram hashes, their log-odds weights and the bias term."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = EXAMPLES_PER_CLASS
) -> ToxicityModel:
    """Train on the full text of at most ``examples_per_class`` labelled rows per class.

    ``labels`` has columns ``doc_id`` and ``toxic``; duplicate rows, ids missing from ``docs`` and
    values other than 0 and 1 are ignored. Rows are sampled by id hash. Identical texts are
    deduplicated and labelled toxic if any copy is, and the classes are weighted equally. If either
    class has no examples, the returned model scores every text as 0.
    """
    ship_code(docs.sparkSession)
    untrained_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    with Workspace() as workspace:
        examples = workspace.store(
            _sample_training_examples(docs, labels, examples_per_class)
        )
        n_clean, n_toxic = examples.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)"
        ).first()
        if not (
            n_clean
            and n_toxic
            and (ratios := _log_count_ratios(examples, n_clean, n_toxic))
        ):
            return untrained_model
        ngrams = np.array(list(ratios))
        scale = np.array(list(ratios.values()))
        class_weight = F.when(F.col("label") == 1, 1 / n_toxic).otherwise(1 / n_clean)
        train_df = workspace.store(
            _extract_selected_ngrams(examples, ngrams).withColumn("share", class_weight)
        )
        vocabulary = list(map(str, range(len(ngrams))))
        stages = [
            CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "present"),
            ElementwiseProduct(
                scalingVec=scale, inputCol="present", outputCol="features"
            ),
            LogisticRegression(
                regParam=REG_PARAM,
                standardization=False,
                weightCol="share",
                maxIter=60,
                tol=1e-4,
            ),
        ]
        lr_model = Pipeline(stages=stages).fit(train_df).stages[-1]
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * scale, lr_model.intercept
    )


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column ranging from 0 to 1. Null text is treated as empty."""
    return docs.withColumn("score", _toxicity_score(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def train_from_stored_labels(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``docs`` using the corpus's labels, holding out a fifth for testing."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, predicted class and whether it was ``held_out`` of training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = with_toxicity_score(docs, train_from_stored_labels(docs, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_code(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = [pa.record_batch({"text": texts.fill_null("")})]
        weight_sums = [
            np.bincount(doc_ngrams.owners, model.weights[doc_ngrams.values], len(batch))
            for batch, doc_ngrams in _ngram_sets(batches, model.ngrams)
        ]
        return pa.array(
            np.exp(-np.logaddexp(0, -np.concatenate(weight_sums) - model.bias))
        )

    return score(docs["text"])


def _ngram_sets(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield each batch slice with the distinct n-gram hashes of each of its texts.

    Given a sorted ``vocabulary`` of hashes, yield indices into it instead and drop other n-grams.
    """
    is_selected = np.full(1 << HASH_BITS, vocabulary is None)
    if vocabulary is not None:
        is_selected[vocabulary] = True
    for batch in slice_batches(batches, SLICE_BYTES):
        letters = normalize_letters(batch["text"])
        row_indices = letters.owners
        rolling_hash = letters.values
        keys = []
        for length in range(2, NGRAM_LENGTHS.stop):
            rolling_hash = (
                rolling_hash[:-1] * np.uint32(0x01000193) + letters.values[length - 1 :]
            )
            if length in NGRAM_LENGTHS:
                hashes = rolling_hash * np.uint32(0x9E3779B1) >> (32 - HASH_BITS)
                starts = np.flatnonzero(is_selected.take(hashes))
                starts = starts[row_indices[starts] == row_indices[starts + length - 1]]
                keys.append(row_indices[starts] << HASH_BITS | hashes[starts])
        keys = np.sort(np.concatenate(keys))
        ngram_rows, hashes = np.divmod(keys[run_start_mask(keys)], 1 << HASH_BITS)
        values = hashes if vocabulary is None else np.searchsorted(vocabulary, hashes)
        yield batch, RaggedArray.of_lengths(
            values, np.bincount(ngram_rows, minlength=len(batch))
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna()
    labels = labels.distinct().join(docs.select("doc_id").distinct(), "doc_id", "semi")
    clean_df, toxic_df = (
        labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int
) -> dict[int, float]:
    """Return the log-count ratios of the top n-grams by chi-square, in ascending hash order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 << HASH_BITS, 2), np.int32)
        for batch, doc_ngrams in _ngram_sets(batches):
            flat_indices = (
                2 * doc_ngrams.values + batch["label"].to_numpy()[doc_ngrams.owners]
            )
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"ngram": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    n_total = n_clean + n_toxic
    clean_rate = F.sum("clean") / n_clean
    toxic_rate = F.sum("toxic") / n_toxic
    pooled_rate = (F.sum("clean") + F.sum("toxic")) / n_total
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_clean + 1 / n_toxic)
    selected_df = (
        examples.mapInArrow(count_partition, "ngram long, clean int, toxic int")
        .groupBy("ngram")
        .agg(
            F.try_divide((toxic_rate - clean_rate) ** 2, variance).alias("chi_square"),
            F.log(
                (toxic_rate + SMOOTHING / n_total) / (clean_rate + SMOOTHING / n_total)
            ).alias("ratio"),
        )
        .filter(F.col("chi_square") >= MIN_CHI_SQUARE)
        .orderBy(F.desc("chi_square"), "ngram")
        .limit(MAX_FEATURES)
    )
    return dict(sorted(selected_df.select("ngram", "ratio").collect()))


def _extract_selected_ngrams(examples: DataFrame, ngrams: np.ndarray) -> DataFrame:
    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc_ngrams in _ngram_sets(batches, ngrams):
            terms = doc_ngrams.to_lists().cast(pa.list_(pa.string()))
            yield pa.record_batch({"label": batch["label"], "ngrams": terms})

    return examples.mapInArrow(extract_ngrams, "label int, ngrams array<string>")
