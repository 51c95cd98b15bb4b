"""Test quality metrics against a pure-Python reference, and each rule on a text violating it."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    get_physical_plan,
    random_text,
    read_archive_texts,
    split_words,
)
from welltally.llm.corpus import read_table
from welltally.llm.quality import Rule, quality_decisions, with_quality

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def random_sentence(seed: int) -> str:
    return f"the {random_text(seed, 3)} and {random_text(seed + 1000, 2)}"


def test_metrics_match_reference_on_archive_documents(spark, archive):
    actual = {row[0]: row[1:7] for row in quality_decisions(spark, archive).collect()}
    assert actual == {
        doc_id: counted(text) for doc_id, text in read_archive_texts(archive).items()
    }


def test_decisions_agree_with_labels(spark, archive):
    labelled_df = quality_decisions(spark, archive).join(
        read_table(spark, archive, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_evaluates_edge_case_rows_and_overwrites_conflicting_columns(spark):
    rng = random.Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "a\n"], [6, 1, 1], k=n))
        for n in range(0, 90, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        f"{random_text(1, 50_000)}\n" * 2,
        "x\r\nx\n \n \nx",
    ]
    docs_df = make_edge_case_documents_df(spark, texts)
    result_df = with_quality(docs_df)
    rows = result_df.collect()
    assert len(rows) == docs_df.count() and len(set(result_df.columns)) == len(
        result_df.columns
    )
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == counted(row.text) for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [random_sentence(seed) for seed in range(10)]
    passage = f"{lines[0]} {lines[1]} one"
    text_by_failed_rule = {
        "": "\n".join(lines),
        "too_short": lines[0],
        "repeated_passages": f"{passage} {random_text(7, 69)} {passage}",
        "odd_word_length": " ".join(f"the {'long' * 6}{n}" for n in range(10)),
        "many_symbols": " # ".join(lines),
        "shouting": "!!! ".join(lines),
        "few_stop_words": random_text(9, 60, "bcfgkmpq"),
        "stuttering": " ".join(f"{word} " * 4 for word in lines[0].split()),
        "repeated_lines": "\n".join(f"{line}\nread more" for line in lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "unfinished_lines": "...\n".join(lines),
    }
    text_at_threshold = f"{passage} {random_text(7, 70)} {passage}"
    docs_df = make_documents_df(
        spark, [*text_by_failed_rule.values(), text_at_threshold]
    )
    rows = with_quality(docs_df).orderBy("doc_id").collect()
    assert [",".join(row.failed_rules) for row in rows] == [*text_by_failed_rule, ""]
    assert [row.kept for row in rows] == [not row.failed_rules for row in rows]


def test_custom_rules_replace_all_but_base_rules(spark):
    docs_df = make_documents_df(
        spark, ["short", "# " + random_text(1, 25), random_text(2, 40)]
    )
    rows = (
        with_quality(docs_df, [Rule("too_long", "n_words", at_most=30)])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [["too_short"], [], ["too_long"]]


def test_empty_input_returns_no_rows(spark):
    assert with_quality(make_documents_df(spark, [])).collect() == []


def test_plan_prunes_columns_and_has_no_shuffle_or_python_udf(spark, archive):
    plan = get_physical_plan(quality_decisions(spark, archive))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "struct<doc_id:bigint,text:string>" in plan
