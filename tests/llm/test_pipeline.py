"""Test the corpus pipeline on a synthetic corpus with content for every stage to remove."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_documents_df,
    make_documents_df,
    replace_random_words,
    random_text,
)
from welltally.llm.packing import TOKENIZER
from welltally.llm.tokenizing import resolve_tokenizer_path
from welltally.llm.workspace import Workspace
from welltally.sources.scratch import get_scratch_root

NOTICE = random_text(1, 60)
ITEM = random_text(2, 25)
ESSAY = random_text(3, 200)
# The made-up word "zorblaxxo" is a placeholder for a toxic term.
EXAMPLES = [
    f"{random_text(10 + n, 20, 'abcdef')} {'zorblaxxo' * (n % 2)}" for n in range(60)
]
TEXTS = [
    *EXAMPLES,
    f"{ESSAY} zorblaxxo",
    ESSAY,
    replace_random_words(ESSAY, 1, 2),
    f"{random_text(4, 80)}1{NOTICE}",
    f"{NOTICE}2{random_text(5, 80)}",
    f"{random_text(6, 40)} {ITEM}",
    None,
    "",
    random_text(7, 5000),
]


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    make_documents_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus):
    make_edge_case_documents_df(spark, TEXTS).write.parquet(
        f"{corpus}/documents.parquet"
    )
    expected_texts = {n: EXAMPLES[n] for n in range(0, 60, 2)}
    expected_texts |= {
        61: ESSAY,
        63: f"{random_text(4, 80)}1",
        64: f"2{random_text(5, 80)}",
    }
    expected_texts |= {66: "", 67: "", 68: TEXTS[68]}

    packed_ids = {}
    for row in sorted(corpus_pipeline.run(spark, corpus).collect()):
        packed_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_empty_input_preserves_schema_between_stages(spark, corpus):
    docs_df = make_documents_df(spark, []).selectExpr(
        "0L AS n_chars", "text", "doc_id", "'x' AS lang"
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stage(spark, docs_df, corpus)
    assert docs_df.collect() == []


def test_n_chars_is_recomputed_after_substring_removal(spark, corpus):
    docs_df = make_documents_df(spark, [f"é{NOTICE}", f"{NOTICE}ab"]).withColumn(
        "n_chars", F.length("text")
    )
    deduplicated_df = corpus_pipeline.remove_repeated_substrings(spark, docs_df, corpus)
    assert sorted(deduplicated_df.collect()) == [(0, "é", 1), (1, "ab", 2)]


def test_workspace_cleans_up_after_failure(spark):
    entries_before = get_scratch_root(spark).children()
    with pytest.raises(Exception, match="stop"), Workspace() as workspace:
        workspace.store(
            workspace.store(spark.range(3)).selectExpr("int(raise_error('stop'))")
        )
    assert get_scratch_root(spark).children() == entries_before
