"""Test near-duplicate passage detection against Cartesian tree and brute-force references."""

from __future__ import annotations

from collections import defaultdict
from unittest.mock import patch

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    random_text,
    make_shingles,
    read_archive_texts,
)
from tests.support import capture_shuffle_row_counts
from welltally.llm.arrays import RaggedArray
from welltally.llm.compact_windows import build_compact_windows, sliding_jaccard
from welltally.llm.passages import (
    SearchConfig,
    _candidate_alignments,
    _holders,
    _match_probe_tokens,
    find_passages,
    near_duplicate_passages,
    remove_passages,
)

SPAN = 46


def jaccard_similarity(left, right) -> float:
    return len(set(left) & set(right)) / len(set(left) | set(right))


def find_repeated_words_brute_force(
    texts: dict, threshold: float
) -> set[tuple[int, int]]:
    """Return the word positions of all 50-word runs that match an earlier, aligned run.

    Two runs match if their Jaccard similarity is at least ``threshold``. A threshold of 1
    requires identical runs.
    """
    shingles = {doc_id: make_shingles(texts[doc_id]) for doc_id in sorted(texts)}
    occurrences, matched = defaultdict(list), set()
    for doc_id, doc_shingles in shingles.items():
        candidates, seen = set(), set()
        for pos, shingle in enumerate(doc_shingles):
            if (
                len(run := tuple(doc_shingles[pos : pos + SPAN])) == SPAN
                and run in seen
            ):
                matched.add((doc_id, pos))
                continue
            seen.add(run)
            for source_id, source_pos in occurrences[shingle]:
                if source_id != doc_id or pos - source_pos >= 50:
                    shifts = range(min(SPAN - 1, pos, source_pos) + 1)
                    candidates.update(
                        (pos - shift, source_id, source_pos - shift) for shift in shifts
                    )
            occurrences[shingle].append((doc_id, pos))
        for pos, source_id, source_pos in candidates:
            runs = (
                doc_shingles[pos : pos + SPAN],
                shingles[source_id][source_pos : source_pos + SPAN],
            )
            if (doc_id, pos) not in matched and min(map(len, runs)) == SPAN:
                if (
                    runs[0] == runs[1]
                    or threshold < 1
                    and jaccard_similarity(*runs) >= threshold
                ):
                    matched.add((doc_id, pos))
    return {(doc_id, pos + offset) for doc_id, pos in matched for offset in range(50)}


def get_word_positions(passages: list) -> set[tuple[int, int]]:
    return {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }


def test_precision_and_recall_on_archive_documents(spark, data_root):
    archive = str(data_root / "sf0.001")
    texts = read_archive_texts(archive)
    found = get_word_positions(near_duplicate_passages(spark, archive).collect())
    exact = find_repeated_words_brute_force(texts, 1)
    near = find_repeated_words_brute_force(texts, 0.75)
    assert exact < found <= near and len(found) >= 0.9 * len(near)


def test_handles_edge_cases_frequent_passage_edits_and_periodic_text(
    spark, many_partitions
):
    passage = random_text(1, 50)
    base_words = random_text(2, 400).split()
    edited_words = [
        f"new{n}" if n % 49 == 30 else word for n, word in enumerate(base_words)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(10 + n, n)} {passage} {random_text(90 + n, 7)}"
            for n in range(40)
        ),
        " ".join(base_words),
        " ".join(edited_words),
        "spam " * 50_000,
        f"{random_text(3, 50_000)} {passage.replace('a', 'A')}",
        f"{random_text(4, 60)} {' '.join(base_words[:35])} {random_text(5, 60)}",
    ]
    rows = find_passages(make_edge_case_documents_df(spark, texts)).collect()
    assert sorted(row[:5] for row in rows) == [
        *((9 + n, n, n + 50, 9, 0) for n in range(1, 40)),
        (50, 0, 400, 49, 0),
        (51, 1, 50_000, 51, 0),
        (52, 50_000, 50_050, 9, 0),
    ]
    assert all(
        0.75 <= row.similarity < 1 if row.doc_id == 50 else row.similarity
        for row in rows
    )


def test_removes_duplicate_when_each_shingle_first_appears_elsewhere(spark):
    words = random_text(6, 70).split()
    # Each periodic text repeats a few words, so their smallest shingle is a min-hash there first.
    periodic_texts = [" ".join(words[n : n + 5] * 12) for n in range(66)]
    passage = " ".join(words)
    texts = [*periodic_texts, passage, f"Before\n{passage}\n\nafter  it"]
    docs_df = make_edge_case_documents_df(spark, texts)
    deduplicated_df = remove_passages(docs_df, find_passages(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    remaining = {row.doc_id: row.text for row in deduplicated_df.collect()}
    assert [remaining[len(texts) - 2], remaining[len(texts) - 1]] == [
        passage,
        "Before\nafter  it",
    ]


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split()
    return " ".join([*words[:index], word, *words[index + 1 :]])


def test_each_successive_edit_matches_previous_version(spark):
    texts = []
    for chain in range(30):
        texts.append(random_text(200 + chain, 50))
        for index in (10, 24, 38):
            texts.append(replace_word(texts[-1], index, "changed"))
    rows = find_passages(
        make_documents_df(spark, texts), SearchConfig(votes=1)
    ).collect()
    expected = [
        (doc_id, 0, 50, doc_id - 1, 0) for doc_id in range(len(texts)) if doc_id % 4
    ]
    assert sorted(row[:5] for row in rows) == expected


def test_finds_only_similar_source_among_documents_sharing_frequent_lines(spark):
    first_line = random_text(300, 25)
    second_line = random_text(301, 25)
    distractors = [
        f"{first_line} {random_text(400 + n, 6)} {second_line}" for n in range(300)
    ]
    # The edit replaces every shingle that spans both lines, so only frequent ones are shared.
    texts = [
        *distractors,
        f"{first_line} {second_line}",
        replace_word(f"{first_line} {second_line}", 25, "changed"),
    ]
    rows = find_passages(
        make_documents_df(spark, texts), SearchConfig(votes=1)
    ).collect()
    assert [row[:5] for row in rows] == [(301, 0, 50, 300, 0)]


def test_short_passages_with_one_changed_word_meet_vote_threshold(spark):
    originals = [random_text(1000 + n, 50) for n in range(400)]
    texts = [*originals, *(replace_word(text, 25, "changed") for text in originals)]
    rows = find_passages(make_documents_df(spark, texts)).collect()
    assert sorted(row[:5] for row in rows) == [
        (400 + n, 0, 50, n, 0) for n in range(400)
    ]


def test_repetitive_tiles_join_into_one_row_and_keep_all_alignments(spark):
    probes_df = spark.range(300).selectExpr(
        "9L AS doc_id",
        "0 AS tile",
        "7L AS token",
        "int(id % 30) AS column",
        "int(id div 30) AS room",
        "shiftleft(1L, int(id div 30)) AS starts",
    )
    sources_df = spark.range(80).selectExpr(
        "7L AS token",
        "if(id < 40, 8, 10) AS size",
        "id div 40 AS source_doc_id",
        "int(id) AS place",
    )
    assert _match_probe_tokens(probes_df, sources_df, SearchConfig()).count() == 1
    alignments_df = _candidate_alignments(probes_df, sources_df, SearchConfig())
    rows = alignments_df.select("source_doc_id", "source_start", "starts").collect()
    assert sorted(map(tuple, rows)) == [
        (0, start, 0b11 << 8) for start in range(-29, 40)
    ]


def test_finds_copies_and_self_repeats_without_shuffling_a_row_per_window(spark):
    originals = [random_text(2000 + n, 5000) for n in range(4)]
    texts = [*originals, *originals, *(f"word{n} " * 80 for n in range(40))]
    config = SearchConfig(hashes=12)
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        rows = find_passages(
            make_documents_df(spark, texts).coalesce(1), config
        ).collect()
    assert sorted(row[:5] for row in rows) == [
        *((4 + n, 0, 5000, n, 0) for n in range(4)),
        *((doc_id, 1, 80, doc_id, 0) for doc_id in range(8, 48)),
    ]
    # A tile has about three windows per hash function.
    assert max(shuffle_row_counts) < 3 * (8 * 5000 // config.tile)


def test_near_duplicate_cluster_lists_each_tile_once(spark, many_partitions):
    base_text = random_text(3000, 150)
    captured_tiles = []
    texts = [base_text]
    for n in range(100):
        texts.append(
            replace_word(
                replace_word(base_text, n + 10, f"one{n}"), n + 30, f"other{n}"
            )
        )

    def capture_tiles(*args):
        tiles_df = _holders(*args)
        captured_tiles.extend(tiles_df.select("doc_id", "tile").collect())
        return tiles_df

    with patch("welltally.llm.passages._holders", capture_tiles):
        found = get_word_positions(
            find_passages(make_documents_df(spark, texts).coalesce(1)).collect()
        )
    assert len(texts) < len(captured_tiles) == len(set(captured_tiles))
    exact, near = (
        find_repeated_words_brute_force(dict(enumerate(texts)), threshold)
        for threshold in (1, 0.75)
    )
    assert exact <= found <= near


def test_empty_input_returns_no_rows(spark):
    assert find_passages(make_documents_df(spark, [])).collect() == []


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(2, 6)
)
def test_windows_match_cartesian_tree_nodes_at_least_span_wide(rows, span):
    def collect_nodes(row: int, left: int, right: int) -> list[tuple]:
        if right - left + 1 < span:
            return []
        centre = min(range(left, right + 1), key=rows[row].__getitem__)
        node = row, left, centre, right
        return [
            *collect_nodes(row, left, centre - 1),
            node,
            *collect_nodes(row, centre + 1, right),
        ]

    hashes = RaggedArray.of_lengths(
        np.array(sum(rows, []), np.uint64) << 32, list(map(len, rows))
    )
    expected = [
        node for n, row in enumerate(rows) for node in collect_nodes(n, 0, len(row) - 1)
    ]
    assert list(zip(*build_compact_windows(hashes, span))) == expected


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=25), max_size=4), st.integers(2, 6)
)
def test_trimmed_windows_preserve_all_runs(rows, span):
    hashes = RaggedArray.of_lengths(
        np.array(sum(rows, []), np.uint64) << 32, list(map(len, rows))
    )
    assert list(zip(*build_compact_windows(hashes, span, trimmed=True))) == [
        (row, max(left, centre - span + 1), centre, min(right, centre + span - 1))
        for row, left, centre, right in zip(*build_compact_windows(hashes, span))
    ]


@given(st.dictionaries(st.integers(0, 11), st.integers(0, 40)), st.integers(1, 8))
def test_sliding_jaccard_matches_set_jaccard_for_edited_distinct_values(edits, span):
    original = list(range(12))
    edited = [edits.get(pos, pos) for pos in range(12)]
    expected = [
        jaccard_similarity(original[pos : pos + span], edited[pos : pos + span])
        for pos in range(13 - span)
    ]
    assert sliding_jaccard(
        *np.array([[original], [edited]], np.uint32), span
    ).tolist() == [expected]


@given(st.integers(0, 999), st.integers(1, 8))
def test_sliding_jaccard_matches_set_jaccard(seed, span):
    left, right = np.random.default_rng(seed).integers(0, 6, (2, 3, 12), np.uint32)
    expected = [
        [
            jaccard_similarity(a[pos : pos + span], b[pos : pos + span])
            for pos in range(13 - span)
        ]
        for a, b in zip(left, right)
    ]
    assert sliding_jaccard(left, right, span).tolist() == expected
