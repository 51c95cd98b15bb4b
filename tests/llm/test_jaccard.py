"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    replace_random_words,
    random_text,
    make_shingles,
    read_archive_texts,
)
from welltally.llm import jaccard, token_groups
from welltally.llm.components import connected_components
from welltally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    near_duplicate_components,
)
from welltally.llm.shingles import shingle_hashes
from welltally.llm.token_groups import (
    GroupMember,
    TokenGroup,
    split_into_bounded_groups,
)
from welltally.llm.workspace import Workspace


def jaccard_components_brute_force(
    texts: dict[int, str | None], threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    shingle_sets = {
        doc_id: set(make_shingles(text, width)) for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in texts
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_matches_brute_force_on_archive(spark, archive):
    expected = jaccard_components_brute_force(read_archive_texts(archive))
    assert collect_sorted_rows(near_duplicate_components(spark, archive)) == expected


@pytest.mark.parametrize(
    ("percent", "width", "size", "count"),
    [(75, 5, 3, True), (75, 5, 1, False), (30, 2, 9, False)],
)
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    spark, many_partitions, percent, width, size, count
):
    base_text = random_text(1, 150)
    chain_words = random_text(2, 400).split()
    boilerplate = random_text(3, 30)
    texts = [
        *(replace_random_words(base_text, seed, seed % 8) for seed in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{boilerplate} {random_text(100 + seed, seed % 12)}" for seed in range(40)),
    ]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    texts = dict(zip(ids, texts))
    result = jaccard_components(
        make_documents_df(spark, texts), percent / 100, width, size, count
    )
    assert collect_sorted_rows(result) == [
        row[: 3 + count]
        for row in jaccard_components_brute_force(texts, percent, width)
    ]


def test_large_cluster_is_connected_with_linear_number_of_group_pairs(spark):
    base_text = random_text(6, 150)
    docs = make_documents_df(
        spark, [replace_random_words(base_text, seed, seed % 8) for seed in range(1600)]
    )
    recorded_counts = []
    original_open_groups = jaccard._open_groups

    def open_groups_spy(groups, pairs, *args):
        recorded_counts.append((groups.count(), pairs.distinct().count()))
        return original_open_groups(groups, pairs, *args)

    with patch.object(jaccard, "_open_groups", open_groups_spy):
        rows = jaccard_components(docs, group_size=10, count_links=False).collect()
    assert all(row.component_id == 0 for row in rows if row.doc_id % 8 <= 4)
    assert (
        recorded_counts[0][0] > 100
        and sum(pair_count for _, pair_count in recorded_counts)
        <= 2 * recorded_counts[0][0]
    )


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    long_text = random_text(4, 60_000)
    boundary_texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        *boundary_texts,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    result = collect_sorted_rows(
        jaccard_components(make_edge_case_documents_df(spark, texts))
    )
    assert result == jaccard_components_brute_force(dict(enumerate(texts)))
    assert [row[2] for row in result] == [
        0,
        1,
        2,
        3,
        3,
        5,
        5,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        14,
        15,
        15,
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_edge_case_documents_df(
        spark,
        [
            None,
            "",
            random_text(5, 90),
            replace_random_words(random_text(5, 90), 1, 1),
            "other",
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2, 4]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []


def test_long_path_graph_forms_single_component(spark):
    edges = spark.range(40).selectExpr("id AS node", "id + 1 AS other")
    with Workspace() as workspace:
        assert collect_sorted_rows(connected_components(edges, workspace)) == [
            (n, 0) for n in range(1, 41)
        ]


def test_oversized_groups_are_split_and_serialization_round_trips(monkeypatch):
    monkeypatch.setattr(token_groups, "MAX_CELLS", 20)
    members = [
        GroupMember(doc_id, 1, 4, np.arange(doc_id, doc_id + 4)) for doc_id in range(4)
    ]
    (first_group, first_members), (second_group, _) = split_into_bounded_groups(members)
    assert [member.doc_id for member in first_members] == [0, 1]
    deserialized = TokenGroup.from_bytes(first_group.to_bytes())
    assert all(map(np.array_equal, deserialized, first_group))
    assert deserialized.links_to(second_group, Fraction(3, 5)).tolist() == [
        [False, False],
        [True, False],
    ]


@given(st.lists(st.text("aAbÉ\x00 \n\x1f", max_size=40), min_size=1, max_size=5))
def test_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes = shingle_hashes(pa.array(["skipped", *texts])[1:], 2)
    shingles = [make_shingles(text, 2) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, shingles))
    pairs = set(zip(hashes.values.tolist(), sum(shingles, [])))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({shingle for _, shingle in pairs})
    )
