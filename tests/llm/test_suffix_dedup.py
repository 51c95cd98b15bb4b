"""Test exact substring deduplication against a brute-force substring count."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    replace_random_words,
    random_text,
    read_archive_texts,
)
from welltally.llm import suffix_dedup
from welltally.llm.suffix_dedup import (
    remove_repeated_spans,
    repeated_bytes_removed,
    find_repeated_spans,
)
from welltally.llm.suffix_sort import multikey_quicksort


def find_spans_brute_force(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = {doc_id: range(len(raw) - length + 1) for doc_id, raw in encoded.items()}
    counts = Counter(
        raw[pos : pos + length]
        for doc_id, raw in encoded.items()
        for pos in starts[doc_id]
    )
    spans = {}
    for doc_id, raw in encoded.items():
        mask = bytearray(len(raw))
        for pos in starts[doc_id]:
            if counts[raw[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        if any(mask):
            spans[doc_id] = [run.span() for run in re.finditer(b"x+", mask)]
    return spans


def collect_spans(spans_df) -> dict[int, list[tuple[int, int]]]:
    return {row.doc_id: list(map(tuple, row.spans)) for row in spans_df.collect()}


def compute_expected_digests(texts: dict[int, str | None]) -> list[tuple]:
    spans = find_spans_brute_force(texts, 200)
    rows = []
    for doc_id, text in texts.items():
        remaining = bytearray(raw := (text or "").encode())
        for start, end in reversed(spans.get(doc_id, [])):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        rows.append(
            (
                doc_id,
                len(raw),
                len(raw) - len(remaining),
                len(spans.get(doc_id, [])),
                digest,
            )
        )
    return sorted(rows)


def test_matches_brute_force_on_archive_documents(spark, data_root):
    archive = str(data_root / "sf0.001")
    actual = sorted(map(tuple, repeated_bytes_removed(spark, archive).collect()))
    assert actual == compute_expected_digests(read_archive_texts(archive))


def test_digests_include_bytes_of_split_multibyte_characters(spark, tmp_path):
    shared_text = random_text(1, 60)
    texts = [None, "", f"é{shared_text}é", f"ũ{shared_text}è", "x" * 200, "y" * 201]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(map(tuple, repeated_bytes_removed(spark, str(tmp_path)).collect()))
    assert actual == compute_expected_digests(dict(enumerate(texts)))


@pytest.mark.parametrize(("length", "bucket"), [(16, 150), (21, 100_000), (25, 60)])
def test_binary_alphabet_texts_with_many_bucket_boundaries(
    spark, monkeypatch, length, bucket
):
    monkeypatch.setattr(suffix_dedup, "WAVE_BUCKETS", 5)
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("a\0", [3, 1], k=rng.randint(0, 300))) for _ in range(60)
    ]
    texts += ["ab" * 90, "abc" * 50 + "x" + "abc" * 9, "b" * length, "c" * (length + 1)]
    spans_df = find_repeated_spans(make_documents_df(spark, texts), length, bucket)
    assert collect_spans(spans_df) == find_spans_brute_force(
        dict(enumerate(texts)), length
    )


def test_handles_edge_cases_frequent_passage_and_very_long_texts(spark):
    passage = random_text(2, 80)
    long_text = random_text(3, 50_000)
    boundary_text = random_text(4, 60, "abcdefgh")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(10 + n, n % 9)} {passage} {random_text(90 + n, 5)}"
            for n in range(40)
        ),
        *(f"{delimiter}{boundary_text[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{boundary_text[::-1][:199]}{delimiter}" for delimiter in "34"),
        "spam " * 60_000,
        long_text,
        replace_random_words(long_text[120_000:140_000], 1, 40),
    ]
    spans = collect_spans(
        find_repeated_spans(
            make_edge_case_documents_df(spark, texts), bucket_suffixes=90
        )
    )
    assert spans == find_spans_brute_force(dict(enumerate(texts)), 200)
    assert spans[49] == spans[50] == [(1, 201)] and 51 not in spans


def test_span_removal_yields_valid_utf8_and_preserves_columns(spark):
    shared_text = random_text(5, 60)
    docs_df = make_edge_case_documents_df(
        spark,
        [None, "", f"1é{shared_text}é2", f"3ũ{shared_text}è4", shared_text, "alone"],
    )
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    remaining = sorted((row.doc_id, row.text) for row in deduplicated_df.collect())
    assert remaining == [(0, None), (1, ""), (2, "12"), (3, "34"), (5, "alone")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []


@given(st.lists(st.lists(st.integers(0, 2), min_size=3, max_size=3), max_size=40))
def test_multikey_quicksort_matches_builtin_sort(rows):
    keys = np.array(rows, np.uint64).reshape(-1, 3)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(rows)
