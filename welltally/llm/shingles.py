"""Vectorized 64-bit hashing of byte ranges, words and word shingles over a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from welltally.llm.arrays import RaggedArray, sliding_uint64, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    return _finalize_mix(values ^ (values >> 30))


def seeded_mixes(values: np.ndarray, seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``mix64(values ^ seed)`` for each seed, computing the first xorshift only once."""
    xorshifted = values ^ (values >> 30)
    return (_finalize_mix(xorshifted ^ seed) for seed in seeds ^ (seeds >> 30))


def _finalize_mix(mixed: np.ndarray) -> np.ndarray:
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range by summing the hashes of its 8-byte chunks."""
    windows = sliding_uint64(data)
    first_chunks = windows[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
        np.uint64
    )
    hashes = (
        mix64(first_chunks + GOLDEN_GAMMA) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    multi_chunk_idx = np.flatnonzero(lengths > 8)
    starts = starts[multi_chunk_idx]
    lengths = lengths[multi_chunk_idx]
    counts = (lengths - 1) >> 3
    ends = np.cumsum(counts)
    chunk_idx = concat_ranges(1, counts)
    chunks = windows[np.repeat(starts, counts) + 8 * chunk_idx]
    chunks[ends - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    chunks += (chunk_idx.view(np.uint64) + 1) * GOLDEN_GAMMA
    hashes[multi_chunk_idx] += np.add.reduceat(mix64(chunks), ends - counts)
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each text's whitespace-separated words, lowercasing ASCII letters only."""
    data, offsets = RaggedArray.of_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return RaggedArray(
        hash_ranges(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` consecutive words, in order.

    A text with fewer words has a single shingle containing all of them; one with no words has none.
    """
    words = word_hashes(texts)
    # Zero-pad after each text so that its shingles never include words from the next one.
    text_starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.values) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.lengths)] = words.values
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return RaggedArray.of_lengths(
        mix64(window_hashes[concat_ranges(text_starts, counts)]), counts
    )
