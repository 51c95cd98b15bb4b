"""Size-bounded groups of similar token sets, stored as a token union and a membership bitmap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from welltally.llm.arrays import concat_ranges, run_start_mask

MAX_MEMBERS = 256
MAX_CELLS = 4_000_000


class GroupMember(NamedTuple):
    """A distinct token set with its first document id, document count, size and shared tokens."""

    doc_id: int
    copies: int
    size: int
    tokens: np.ndarray


class TokenGroup(NamedTuple):
    """A group of token sets, where ``holds[m, t]`` is 1 if member ``m`` contains ``union[t]``.

    ``roots`` gives the minimum document id in each member's connected component within the group.
    """

    doc_ids: np.ndarray
    roots: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the group for storage in a binary column."""
        int_fields = np.concatenate([self.holds.shape, *self[:5]]).astype("<i8")
        return int_fields.tobytes() + np.packbits(self.holds).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenGroup:
        """Deserialize a group produced by :meth:`to_bytes`."""
        n_members, n_tokens = np.frombuffer(data, "<i8", 2).tolist()
        int_fields = np.frombuffer(data, "<i8", 4 * n_members + n_tokens, 16)
        packed_bits = np.frombuffer(data, np.uint8, offset=16 + int_fields.nbytes)
        membership = np.unpackbits(packed_bits, count=n_members * n_tokens).reshape(
            n_members, n_tokens
        )
        return cls(
            *int_fields[: 4 * n_members].reshape(4, n_members),
            int_fields[4 * n_members :],
            membership,
        )

    def links_to(self, other: TokenGroup, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of the member pairs that meet the Jaccard ``threshold``.

        Rows are this group's members (the queries) and columns are the members of ``other``.
        """
        _, self_idx, other_idx = np.intersect1d(
            self.union, other.union, True, return_indices=True
        )
        queries = self.holds[:, self_idx]
        matches = np.zeros((len(self.sizes), len(other.sizes)), bool)
        # A query's overlap with the other group's union is an upper bound for any single member.
        max_overlap = queries.sum(axis=1, dtype=np.int64)
        is_candidate = (
            max_overlap * threshold.denominator >= self.sizes * threshold.numerator
        )
        if is_candidate.any():
            exact_dtype = np.float32 if len(self_idx) < 2**24 else np.float64
            product = (
                queries[is_candidate].astype(exact_dtype)
                @ other.holds[:, other_idx].astype(exact_dtype).T
            )
            overlap = product.astype(np.int64)
            union_size = self.sizes[is_candidate, None] + other.sizes - overlap
            matches[is_candidate] = (
                overlap * threshold.denominator >= union_size * threshold.numerator
            )
        return matches


def split_into_bounded_groups(
    members: Sequence[GroupMember],
) -> Iterator[tuple[TokenGroup, Sequence[GroupMember]]]:
    """Recursively halve ``members`` to fit ``MAX_CELLS``, yielding each group with its members."""
    union, columns = np.unique(
        np.concatenate([m.tokens for m in members]), return_inverse=True
    )
    if len(members) > 1 and len(members) * len(union) > MAX_CELLS:
        yield from split_into_bounded_groups(members[: len(members) // 2])
        yield from split_into_bounded_groups(members[len(members) // 2 :])
        return
    membership = np.zeros((len(members), len(union)), np.uint8)
    membership[
        np.repeat(np.arange(len(members)), [len(m.tokens) for m in members]), columns
    ] = 1
    doc_ids, copies, sizes = np.array([member[:3] for member in members], np.int64).T
    yield TokenGroup(doc_ids, doc_ids, copies, sizes, union, membership), members


def prefix_entries(
    members: Sequence[GroupMember], roots: np.ndarray, threshold: Fraction
) -> dict:
    """Build prefix-filter entries, one per root and token in any of its members' prefixes.

    Tokens are ordered from rare to common. Two sets can only overlap from their first common token
    onward, which bounds the size of a matching set. ``room`` is the largest such bound among the
    root's members with that prefix token, and ``size`` is the size of the smallest such member.
    """
    counts, sizes = np.array(
        [(len(member.tokens), member.size) for member in members]
    ).T
    remaining = np.repeat(counts, counts) - concat_ranges(0, counts)
    size = np.repeat(sizes, counts)
    max_match_size = (
        remaining * (threshold.numerator + threshold.denominator) // threshold.numerator
        - size
    )
    token = np.concatenate([member.tokens for member in members])
    root = np.repeat(roots, counts)

    prefix_idx = np.flatnonzero(
        remaining * threshold.denominator >= size * threshold.numerator
    )
    order = prefix_idx[np.lexsort((token[prefix_idx], root[prefix_idx]))]
    run_starts = np.flatnonzero(
        run_start_mask(token[order]) | run_start_mask(root[order])
    )
    return {
        "token": token[order[run_starts]],
        "node": root[order[run_starts]],
        "size": np.minimum.reduceat(size[order], run_starts),
        "room": np.maximum.reduceat(max_match_size[order], run_starts),
    }


def min_component_labels(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label in the connected component of each ``adjacency`` row and column."""
    sentinel = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(
            columns, np.where(adjacency, rows[:, None], sentinel).min(axis=0)
        )
        updated_rows = np.minimum(
            rows, np.where(adjacency, columns, sentinel).min(axis=1)
        )
        if np.array_equal(updated_rows, rows):
            return rows, columns
        rows = updated_rows
