"""Test tokenization, packing and token files against whole-text tokenizer output."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents_df,
    make_documents_df,
    random_text,
    read_archive_texts,
)
from welltally.llm import packing, token_files
from welltally.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    pack_sum_of_squares,
)
from welltally.llm.rans import (
    CorruptTokensError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from welltally.llm.token_files import read_token_files, write_token_files
from welltally.llm.tokenizing import Encoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aZéßÿΣİ1.,' \n\t\r\u00a0\u0085\u2003\u0301\x1c\0你😀",
    "'s",
    "<|endoftext|>",
    "  ",
]
EDGE_CASE_FRAGMENTS += "×÷!#)*"


@cache
def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def make_small_cache_encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_bytes(), remembered_words=50)


def reference_token_ids(text: str | None, module) -> list[int]:
    encoding = load_tokenizer(module.TOKENIZER).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, module.END_ID]


def ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return len(sequences)


@pytest.mark.parametrize("module", [packing, token_files])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(module, texts):
    encoder = make_small_cache_encoder(module.TOKENIZER)
    rows = encoder.encode(pa.array(texts), module.END_ID).rows()
    assert encoder.by_word
    assert [row.tolist() for row in rows] == [
        reference_token_ids(text, module) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(
        Path(resolve_tokenizer_path(token_files.TOKENIZER)).read_bytes()
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition).encode())
    text = "One, two.\nThree"
    expected = Tokenizer.from_str(json.dumps(definition)).encode(text).ids
    assert not encoder.by_word
    assert encoder.encode(pa.array([text]), 0).values.tolist() == [*expected, 0]


def test_archive_documents_pack_into_near_minimal_sequence_count(spark, archive):
    rows = packing.packed_pieces(spark, archive).collect()
    expected = []
    for doc_id, text in read_archive_texts(archive).items():
        ids = reference_token_ids(text, packing)
        for piece_index, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    zlib.crc32(ids_to_bytes(piece_ids)),
                )
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 4096) <= sum(row.length for row in rows) // 4096 + 2


def test_edge_case_rows_round_trip_through_multi_shard_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(1, 20_000)]
    pieces_df = tokenize_and_split(
        make_edge_case_documents_df(spark, texts),
        resolve_tokenizer_path(packing.TOKENIZER),
        64,
    )
    packed_df = pack(pieces_df, capacity=64, shard_pieces=200)
    rows = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 64) == len(sequences)
    reassembled = defaultdict(bytes)
    for row in rows:
        reassembled[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert reassembled == {
        doc_id: ids_to_bytes(reference_token_ids(text, packing))
        for doc_id, text in enumerate(texts)
    }
    assert [row.length for row in rows if row.doc_id in (9, 10)] == [64, 64, 1]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_sum_of_squares(gaps: list[int], bin_index: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (n == bin_index) for n, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    gaps = []
    for length, bin_index, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        costs = {
            n: compute_sum_of_squares(gaps, n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        }
        if costs:
            assert costs[bin_index] == min(costs.values())
        else:
            gaps.append(12)
        assert offset == 12 - gaps[bin_index]
        gaps[bin_index] -= length


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 12"):
        pack_sum_of_squares(np.array([3, 13]), 12)


def test_archive_documents_round_trip_through_token_files(spark, archive):
    ids = {
        doc_id: reference_token_ids(text, token_files)
        for doc_id, text in sorted(read_archive_texts(archive).items())
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), zlib.crc32(ids_to_bytes(ids[doc_id])))
        for doc_id, start in zip(ids, starts)
    ]
    assert (
        sorted(token_files.token_file_round_trip(spark, archive).collect()) == expected
    )


def test_edge_case_rows_are_written_in_order_and_read_by_range(
    spark, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 40) for seed in range(30)),
        random_text(1, 90_000),
    ]
    output_dir = str(tmp_path / "tokens")
    tokenizer_path = resolve_tokenizer_path(token_files.TOKENIZER)
    write_token_files(
        make_edge_case_documents_df(spark, texts),
        output_dir,
        tokenizer_path,
        block_tokens=300,
    )

    rows = sorted(read_token_files(spark, output_dir).collect())
    assert [row.ids for row in rows] == [
        ids_to_bytes(reference_token_ids(text, token_files)) for text in texts
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert (
        sorted(read_token_files(spark, output_dir, between=(4, 20)).collect())
        == rows[4:21]
    )

    files = sorted(Path(output_dir, "blocks").glob("part-*"))
    blocks = [block for file in files for block in pq.read_table(file).to_pylist()]
    assert [doc_id for block in blocks for doc_id in block["doc_ids"]] == list(
        range(len(texts))
    )
    assert sum(len(block["block"]) for block in blocks) < 1.5 * sum(
        row.n_tokens for row in rows
    )

    files[-1].unlink()
    with pytest.raises(CorruptTokensError):
        read_token_files(spark, output_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert (
        pack(
            tokenize_and_split(docs_df, resolve_tokenizer_path(packing.TOKENIZER))
        ).collect()
        == []
    )
    write_token_files(
        docs_df, output_dir, resolve_tokenizer_path(token_files.TOKENIZER)
    )
    assert read_token_files(spark, output_dir).collect() == []


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 3000),
    st.sampled_from([1, 2, 70_000]),
    st.integers(1, 40),
    st.randoms(),
)
def test_decodes_any_block_range_from_checkpoints(
    n_tokens, vocab_size, checkpoint_steps, rng
):
    ids = np.random.default_rng(rng.randrange(99)).zipf(1.2, n_tokens) % vocab_size
    table = FrequencyTable.of_counts(np.bincount(ids, minlength=vocab_size))
    block = encode_block(ids, table, checkpoint_steps)
    start, stop = sorted(rng.randint(0, n_tokens) for _ in range(2))
    assert decode_block(block, table).tolist() == ids.tolist()
    assert decode_block(block, table, start, stop).tolist() == ids[start:stop].tolist()


def test_detects_corrupt_block_and_mismatched_frequency_table():
    ids = np.array(random.Random(0).choices(range(9), range(1, 10), k=5000))
    table = FrequencyTable.of_counts(np.bincount(ids))
    block = encode_block(ids, table)
    # Deliberately corrupted blocks: empty, truncated and with one bit flipped.
    for corrupt_block in (
        b"",
        block[:-4],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
    ):
        with pytest.raises(CorruptTokensError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptTokensError):
        decode_block(block, FrequencyTable.of_counts(np.ones(500, int)))
