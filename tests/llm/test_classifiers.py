"""Tests for the language and toxicity models: held-out accuracy, label leakage and edge cases."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    get_physical_plan,
    random_text,
)
from welltally.llm.characters import normalize_letters
from welltally.llm.corpus import in_fold, read_table
from welltally.llm.language import (
    train_language_exemplars,
    predicted_languages,
    with_language,
)
from welltally.llm.suffix_automaton import PhraseParser
from welltally.llm.toxicity import (
    drop_toxic,
    train_toxicity_model,
    toxicity_scores,
    with_toxicity_score,
)

ALPHABETS = {"aa": "aeklmn", "bb": "aoprst", "cc": "абвгде"}


def to_code_points(text: str) -> np.ndarray:
    return np.array(list(map(ord, text)), np.uint32)


def make_labelled_df(spark, rows: list[tuple[str | None, str | None]]):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, lang string, text string")


def count_phrases_brute_force(exemplar: str, text: str) -> int:
    phrase_count, remaining = 0, text
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in exemplar
        )
        phrase_count, remaining = phrase_count + 1, remaining[max(match_length, 1) :]
    return phrase_count


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd你", max_size=40))
def test_automaton_phrase_count_matches_brute_force(exemplar, text):
    expected = count_phrases_brute_force(exemplar, text)
    assert PhraseParser.of(to_code_points(exemplar)).count_phrases(
        to_code_points(f"{text}\0\0")[:, None]
    ) == [expected]


def test_rare_characters_in_large_alphabet_match_exactly():
    rng = np.random.default_rng(0)
    exemplar, noise = (
        "".join(map(chr, 0x4E00 + rng.integers(0, n, 3000))) for n in (400, 420)
    )
    texts = [
        exemplar[start : start + 20] + noise[start : start + 40]
        for start in range(0, 2000, 50)
    ]
    blocks = np.stack([to_code_points(f"{text}\0") for text in texts], axis=1)
    phrase_counts = PhraseParser.of(to_code_points(exemplar)).count_phrases(blocks)
    assert phrase_counts.tolist() == [
        count_phrases_brute_force(exemplar, text) for text in texts
    ]


def test_transition_table_width_is_bounded_for_large_alphabet():
    exemplar = np.arange(0x4E00, 0x5E00, dtype=np.uint32)
    parser = PhraseParser.of(exemplar)
    assert parser.moves.shape[1] == 66 and parser.count_phrases(
        exemplar[900:990, None]
    ) == [1]


def test_normalize_letters_lowercases_and_collapses_non_letters():
    rows = normalize_letters(pa.array(["", "École, 12 Ünï\0你!", "?!"])).rows()
    assert ["".join(map(chr, row)) for row in rows] == [" ", " école ünï 你 ", " "]


def test_held_out_language_accuracy_without_label_leakage(spark, archive, tmp_path):
    docs = read_table(spark, archive, "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    result = predicted_languages(spark, archive)
    rows = sorted(result.collect())
    assert [row.doc_id for row in rows] == sorted(
        true_labels
    ) and "Exchange" not in get_physical_plan(result)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )

    masked_df = docs.withColumn(
        "lang", F.when(in_fold(2, 4), "xx").otherwise(F.col("lang"))
    )
    masked_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(predicted_languages(spark, str(tmp_path)).collect()) == rows


def test_language_detection_handles_edge_cases_and_uses_full_text(spark):
    samples = [
        (lang, random_text(n, 60, ALPHABETS[lang]))
        for lang in ALPHABETS
        for n in range(5)
    ]
    model = train_language_exemplars(
        make_labelled_df(spark, [*samples, (None, "x"), ("dd", None), ("ee", "12")])
    )
    assert [exemplar.lang for exemplar in model] == list(ALPHABETS)

    long_text = f"{random_text(8, 5000, ALPHABETS['aa'])} {random_text(9, 200_000, ALPHABETS['bb'])}"
    docs = make_edge_case_documents_df(spark, [*EDGE_CASE_TEXTS, long_text, "АБВ ГДЕ"])
    rows = with_language(docs, model).collect()
    predictions = {row.text: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {text for text in predictions if predictions[text] == ("und", 0)} == {
        *EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS[-1],
    }
    assert (predictions[long_text][0], predictions["АБВ ГДЕ"][0]) == ("bb", "cc")


def test_exemplars_exclude_boilerplate_and_ties_resolve_to_first_language(spark):
    boilerplate = random_text(1, 20)
    model = train_language_exemplars(
        make_labelled_df(spark, [*((lang, boilerplate) for lang in "abc"), ("c", "x")])
    )
    assert [exemplar.text for exemplar in model] == [boilerplate, boilerplate, "x"]
    row = with_language(make_documents_df(spark, [boilerplate]), model).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_insufficient_training_data_yields_default_predictions(spark):
    docs = make_documents_df(spark, ["some text", None])
    empty_df = make_labelled_df(spark, [])
    model = train_language_exemplars(empty_df)
    assert {row[2:] for row in with_language(docs, model).collect()} == {("und", 0)}
    assert with_language(empty_df, model).collect() == []

    model = train_toxicity_model(
        docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    )
    assert {row.score for row in with_toxicity_score(docs, model).collect()} == {0}
    assert drop_toxic(empty_df, model).collect() == []


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_root):
    archive = str(data_root / "sf0.1")
    true_labels = dict(
        read_table(spark, archive, "labels").select("doc_id", "toxic").collect()
    )
    rows = toxicity_scores(spark, archive).collect()
    assert len(rows) == read_table(spark, archive, "documents").count()
    assert all(
        row.predicted == (row.score >= 0.5) and 0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_held_out_labels_do_not_affect_toxicity_scores(spark, archive, tmp_path):
    flipped_label = F.when(in_fold(0, 5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, archive, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, archive, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    original_scores, flipped_scores = (
        [row.score for row in sorted(toxicity_scores(spark, corpus_dir).collect())]
        for corpus_dir in (archive, str(tmp_path))
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-6)


def test_toxicity_scoring_handles_edge_cases_and_uses_full_text(spark):
    # "zorblaxxo" is a made-up placeholder for a toxic word.
    texts = [
        f"{random_text(n, 30, 'abcdef')} {'Zorblaxxo!' * (n % 2)}" for n in range(60)
    ]
    labels = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity_model(
        make_edge_case_documents_df(spark, [*texts, None]), labels
    )

    long_text = random_text(1, 100_000, "abcdef")
    docs = make_edge_case_documents_df(
        spark, [*EDGE_CASE_TEXTS, "zorb", "laxxo", f"{long_text} ZORBLAXXO", long_text]
    )
    rows = with_toxicity_score(docs, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == docs.count()
    assert scores[None] == scores[""] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    assert [text[-9:] for text, score in scores.items() if score >= 0.5] == [
        "ZORBLAXXO"
    ]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 2


def test_duplicate_and_orphan_labels_do_not_count_toward_sample_size(spark):
    # "zorblaxxo" is a made-up placeholder for a toxic word.
    texts = [
        f"{random_text(n, 30, 'abcdef')} {'zorblaxxo' * (n % 2)}" for n in range(60)
    ]
    labels = spark.range(100_000).selectExpr(
        "id % 2000 AS doc_id", "int(id % 2) AS toxic"
    )
    docs = make_documents_df(spark, texts)
    filtered_df = drop_toxic(
        docs, train_toxicity_model(docs, labels, examples_per_class=30)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 60, 2))
