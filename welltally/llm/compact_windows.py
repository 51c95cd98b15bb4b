"""Compact windows of a token sequence, and sliding Jaccard similarities of aligned sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from welltally.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    sliding_argmin,
)
from welltally.llm.shingles import GOLDEN_GAMMA, mix64


class CompactWindows(NamedTuple):
    """Windows in which all subsequences of ``left..right`` containing ``centre`` share its min-hash."""

    row: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(
    hashes: RaggedArray, span: int, trimmed: bool = False
) -> CompactWindows:
    """Build a window for each node of a row's Cartesian tree whose subtree has ``span``+ tokens.

    These nodes are the sliding-window minima over ``span`` tokens and form the top of the tree.
    A subtree extends to the nearest smaller node on either side, with ties broken to the left.
    With ``trimmed``, each window ends less than ``span`` tokens from its centre but still covers
    all of its subsequences of ``span`` tokens.
    """
    argmins = sliding_argmin(hashes.values, span)
    row_bounds = hashes.offsets[1:-1]
    cross_row = concat_ranges(row_bounds - span + 1, np.full(len(row_bounds), span - 1))
    argmins[cross_row[(cross_row >= 0) & (cross_row < len(argmins))]] = -1
    run_starts = np.flatnonzero(run_start_mask(argmins))
    is_valid = argmins[run_starts] >= 0
    left = run_starts[is_valid]
    right = np.append(run_starts, len(argmins))[1:][is_valid] + span - 2
    centre = argmins[left]
    row_ids = RaggedArray(centre, np.searchsorted(centre, hashes.offsets)).owners
    row_starts = hashes.offsets[row_ids]

    if not trimmed:
        keys = hashes.values[centre] >> 32 << 32 | centre.view(np.uint64)
        prev_smaller = _find_previous_smaller(keys, row_ids)
        next_smaller = _find_previous_smaller(keys[::-1], row_ids[::-1])[::-1]
        left = np.where(prev_smaller < 0, row_starts, centre[prev_smaller] + 1)
        right = (
            np.where(
                next_smaller < 0,
                hashes.offsets[row_ids + 1],
                centre[::-1][next_smaller],
            )
            - 1
        )
    return CompactWindows(
        row_ids, left - row_starts, centre - row_starts, right - row_starts
    )


def sliding_count(mask: np.ndarray, span: int) -> np.ndarray:
    """Count the true values in each sliding window of ``span`` columns, per row."""
    prefix_sums = np.zeros((len(mask), mask.shape[1] + 1), np.int32)
    np.cumsum(mask, axis=1, dtype=np.int32, out=prefix_sums[:, 1:])
    return prefix_sums[:, span:] - prefix_sums[:, :-span]


def has_duplicate_minima(
    min_hashes: np.ndarray, row_ids: np.ndarray, num_rows: int
) -> np.ndarray:
    """Flag rows in which two windows may share a min-hash, as in any row with a repeated n-gram."""
    keys = np.sort(row_ids << 32 | min_hashes.astype(np.uint32))
    return np.bincount(keys[~run_start_mask(keys)] >> 32, minlength=num_rows) > 0


def find_first_occurrences(tokens: RaggedArray, span: int) -> np.ndarray:
    """Map each position to the first occurrence in its row of the ``span``-gram starting there."""
    first_positions = np.arange(len(tokens.values))
    row_ids = tokens.owners
    ngram_hashes = tokens.values + row_ids.view(np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        ngram_hashes = mix64(ngram_hashes[:-step]) * GOLDEN_GAMMA + ngram_hashes[step:]
        covered = covered + step
    starts = np.flatnonzero(row_ids[: len(ngram_hashes)] == row_ids[span - 1 :])
    order = starts[np.argsort(ngram_hashes[starts])]
    is_run_start = run_start_mask(ngram_hashes[order])
    first_positions[order] = np.minimum.reduceat(order, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    return first_positions


def sliding_jaccard(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    """Compute the Jaccard similarity of two 32-bit token matrices per window of ``span`` columns."""
    matches = left == right
    match_counts = sliding_count(matches, span)
    similarity = match_counts / (2 * span - match_counts)
    # Counting aligned matches is sufficient unless a token also appears in another column.
    has_repeats = _count_duplicates(
        np.concatenate([left, right], axis=1)
    ) > np.count_nonzero(matches, axis=1)
    left = left[has_repeats]
    right = right[has_repeats]
    interleaved = np.stack([left, right], axis=2).reshape(-1, 2 * left.shape[1])
    union_sizes = _sliding_distinct_count(interleaved, 2 * span)[:, ::2]
    total_sizes = _sliding_distinct_count(left, span) + _sliding_distinct_count(
        right, span
    )
    similarity[has_repeats] = (total_sizes - union_sizes) / union_sizes
    return similarity


def min_distinct_per_position(
    tokens: np.ndarray, starts: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions covered by the windows at ``starts``, and a count for each position.

    The count is the minimum number of distinct tokens among the windows covering that position.
    """
    blocks, block_indices = np.unique(starts // span, return_inverse=True)
    block_tokens = tokens.take(
        span * blocks[:, None] + np.arange(2 * span - 1), mode="clip"
    )
    distinct_counts = np.full(
        len(tokens) + span - 1, span + 1, np.min_scalar_type(span + 1)
    )
    distinct_counts[starts + span - 1] = _sliding_distinct_count(block_tokens, span)[
        block_indices, starts % span
    ]
    min_counts, covered = distinct_counts, 1
    while covered < span:
        step = min(covered, span - covered)
        min_counts = np.minimum(min_counts[:-step], min_counts[step:])
        covered = covered + step
    positions = np.flatnonzero(min_counts <= span)
    return positions, min_counts[positions]


def _find_previous_smaller(keys: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Find the index of the previous smaller key in the same row, or -1, by pointer jumping."""
    pointers = np.where(run_start_mask(row_ids), -1, np.arange(len(keys)) - 1)
    active = np.flatnonzero(pointers >= 0)
    while len(active := active[keys[pointers[active]] > keys[active]]):
        pointers[active] = pointers[pointers[active]]
        active = active[pointers[active] >= 0]
    return pointers


def _count_duplicates(tokens: np.ndarray) -> np.ndarray:
    """Return each row's token count minus its distinct token count."""
    sorted_tokens = np.sort(tokens, axis=1)
    return np.count_nonzero(sorted_tokens[:, 1:] == sorted_tokens[:, :-1], axis=1)


def _sliding_distinct_count(tokens: np.ndarray, span: int) -> np.ndarray:
    distinct_counts = np.full((len(tokens), tokens.shape[1] - span + 1), span, np.int32)
    has_duplicates = _count_duplicates(tokens) > 0
    distinct_counts[has_duplicates] = span - _sliding_duplicate_count(
        tokens[has_duplicates], span
    )
    return distinct_counts


def _sliding_duplicate_count(tokens: np.ndarray, span: int) -> np.ndarray:
    num_rows, width = tokens.shape
    sorted_keys = np.sort(tokens.astype(np.int64) << 24 | np.arange(width), axis=1)
    # Adjacent keys with equal tokens less than ``span`` columns apart add one duplicate to every
    # window that contains both.
    row_ids, ranks = np.nonzero(np.diff(sorted_keys, axis=1) < span)
    prev_cols = sorted_keys[row_ids, ranks] & 0xFFFFFF
    next_cols = sorted_keys[row_ids, ranks + 1] & 0xFFFFFF
    increments = np.bincount(
        row_ids * width + np.maximum(next_cols - span + 1, 0), minlength=tokens.size
    )
    decrements = np.bincount(row_ids * width + prev_cols + 1, minlength=tokens.size)
    return (
        (increments - decrements)
        .reshape(num_rows, width)
        .cumsum(axis=1)[:, : width - span + 1]
    )
