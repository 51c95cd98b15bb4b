"""Sort one bucket of suffixes and find repeated substrings from the sorted order."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from welltally.llm.arrays import RaggedArray, concat_ranges


class StringMatches(NamedTuple):
    """Matches among substrings that start ``back`` bytes before their suffix, as suffix row indices.

    ``repeated`` lists the rows with a duplicate in the bucket. ``at_edge`` has one row per distinct
    substring that could also occur in an adjacent bucket.
    """

    back: int
    repeated: np.ndarray
    at_edge: np.ndarray


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is three-way partitioned around a pivot in one column, and only the rows equal to
    the pivot advance to the next column. All segments at one recursion depth are split together.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    rng = np.random.default_rng(0)
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes)
        partition_ids += (values >= pivots).astype(np.int8) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array."""
    order = multikey_quicksort(
        np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    )
    mismatches = strings[order[1:]] != strings[order[:-1]]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return order, np.concatenate([[0], lcp])


def compare_strings(
    suffixes: RaggedArray, contexts: RaggedArray, length: int
) -> Iterator[StringMatches]:
    """Compare all substrings of ``length`` bytes that start at a suffix or in its left context.

    Two substrings are equal if their suffixes fall in the same run of the sorted suffixes, and
    their reversed contexts fall in the same run of the sorted contexts.
    """
    max_lookback = int(contexts.lengths.max())
    order, suffix_lcp = sort_with_lcp(suffixes.to_matrix(length + -length % 8))
    reversed_contexts = contexts.to_matrix(
        max_lookback + 8 - max_lookback % 8, right_aligned=True
    )[order, ::-1]
    context_order, context_lcp = sort_with_lcp(reversed_contexts)
    context_rank = np.argsort(context_order)
    suffix_lengths = suffixes.lengths[order]
    context_lengths = contexts.lengths[order]

    for lookback in range(max_lookback + 1):
        rows = np.flatnonzero(
            (context_lengths >= lookback) & (suffix_lengths >= length - lookback)
        )
        suffix_run = np.cumsum(suffix_lcp < length - lookback)
        context_run = np.cumsum(context_lcp < lookback)[context_rank[rows]]
        group_keys = suffix_run[rows] * (len(order) + 1) + context_run
        _, first_idx, inverse, counts = np.unique(group_keys, True, True, True)
        distinct_rows = rows[first_idx]
        boundary_rows = distinct_rows[
            (suffix_run[distinct_rows] == suffix_run[0])
            | (suffix_run[distinct_rows] == suffix_run[-1])
        ]
        yield StringMatches(
            lookback, order[rows[counts[inverse] > 1]], order[boundary_rows]
        )
