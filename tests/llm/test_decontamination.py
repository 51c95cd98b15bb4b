"""Tests for benchmark leak detection against a brute-force sliding-window reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    replace_random_words,
    random_text,
    read_archive_texts,
)
from welltally.llm.corpus import read_table
from welltally.llm.decontamination import benchmark_leaks, drop_contaminated, find_leaks
from welltally.llm.simhash import (
    build_hamming_index,
    compute_simhashes,
    find_pairs_within_radius,
)


def reference_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def count_shingles(words: tuple[str, ...], width: int) -> Counter:
    return Counter(
        words[start : start + width] for start in range(len(words) - width + 1)
    )


def find_leaks_brute_force(texts: dict, items: list[tuple]) -> dict[tuple, tuple]:
    item_shingles = {
        w: count_shingles(w, min(5, len(w)))
        for _, text in items
        if (w := reference_normalized_words(text))
    }
    doc_freq = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )

    def total_weight(shingles: Counter) -> int:
        idf_values = (
            math.log1p(len(item_shingles) / max(doc_freq[s], 1))
            for s in shingles.elements()
        )
        return sum(
            math.ceil(100 * (idf / math.log1p(len(item_shingles))))
            for idf in idf_values
        )

    leaks = {}
    for doc_id, words in zip(texts, map(reference_normalized_words, texts.values())):
        doc_shingles = {
            width: count_shingles(words, width)
            for width in {min(5, len(item)) for item in item_shingles}
        }
        for item_id, item in {
            (item_id, reference_normalized_words(text)) for item_id, text in items
        }:
            if not item or doc_shingles[min(5, len(item))].keys().isdisjoint(
                item_shingles[item]
            ):
                continue
            starts = range(max(len(words) - len(item), 0) + 1)
            windows = (
                count_shingles(words[start : start + len(item)], min(5, len(item)))
                for start in starts
            )
            scores = [
                total_weight(w & item_shingles[item])
                / total_weight(w | item_shingles[item])
                for w in windows
            ]
            if max(scores) >= 0.75:
                leaks[doc_id, item_id] = (
                    scores.index(max(scores)),
                    len(item),
                    max(scores),
                )
    return leaks


def collect_leaks(df) -> dict[tuple, tuple]:
    return {
        row[:2]: (row.start_word, row.n_words, row.similarity) for row in df.collect()
    }


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").withColumn(
        "words", F.lit(0)
    )


def test_matches_brute_force_on_archive(spark, archive):
    items = read_table(spark, archive, "benchmark").collect()
    expected = find_leaks_brute_force(read_archive_texts(archive), items)
    assert expected and collect_leaks(benchmark_leaks(spark, archive)) == expected


def test_handles_edits_templates_short_items_and_edge_cases(spark):
    item = random_text(1, 80)
    template = random_text(2, 30)
    items = [
        *enumerate([item, item.upper(), "four short words", None, "?!", "la " * 12]),
        (0, item),
        (None, random_text(3, 600)),
        *((10 + n, f"{template} {random_text(10 + n, 4)}") for n in range(12)),
    ]
    words = item.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(40 + n, 9)} {replace_random_words(item, n, n)} {random_text(50 + n, 9)}"
            for n in range(5)
        ),
        " ".join([*words[:40], "inserted", *words[40:]]),
        ",\n".join(words[:70]),
        " ".join(words[:40]),
        f"{random_text(4, 2_000)} {random_text(3, 600)}",
        f"{template} {random_text(5, 20)}",
        f"{template} {random_text(13, 4)}",
        "la " * 40,
        "la " * 7,
        f"{random_text(6, 50_000)} four short words",
    ]
    leaks = collect_leaks(
        find_leaks(
            make_edge_case_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert leaks == find_leaks_brute_force(dict(enumerate(texts)), items)
    assert {doc_id for doc_id, _ in leaks} >= {5, 6, 9, 10, 14, 15, 17, 19, 20}
    assert {doc_id for doc_id, _ in leaks}.isdisjoint({13, 16, 18, 21})


def test_drop_contaminated_keeps_clean_documents_and_preserves_columns(spark):
    docs = make_edge_case_documents_df(
        spark, [None, "", f"Quiz: {random_text(1, 20)}?", random_text(2, 20)]
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(7, random_text(1, 20))])
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [0, 1, 3]


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, ["some text"]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_simhash_bits_follow_weighted_majority(spark):
    features = spark.createDataFrame(
        [(-1, 2), (6, 2), (3 - 2**63, 1)], "hash long, weight long"
    )
    assert compute_simhashes(features).first() == (5, 7 - 2**63)


@pytest.mark.parametrize("radius", [3, 19])
def test_hamming_index_finds_each_pair_within_radius_exactly_once(spark, radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(8)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % (radius + 3)))
        for n in range(400)
    )
    probes = [rng.choice(stored) ^ mask for mask in flip_masks]

    def make_fingerprints_df(id_col: str, fingerprints: list[int]):
        rows = [(n, value - 2**63) for n, value in enumerate(fingerprints)]
        return spark.createDataFrame(rows, f"{id_col} int, fingerprint long")

    index = build_hamming_index(make_fingerprints_df("stored", stored), radius)
    pairs_df = find_pairs_within_radius(
        make_fingerprints_df("probe", probes), index, radius, on=[]
    )
    assert sorted(pairs_df.select("probe", "stored", "hamming").collect()) == [
        (probe_id, stored_id, distance)
        for probe_id, probe in enumerate(probes)
        for stored_id, value in enumerate(stored)
        if (distance := (probe ^ value).bit_count()) <= radius
    ]
