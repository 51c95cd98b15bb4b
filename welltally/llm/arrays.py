"""Arrow columns of texts and lists as flat numpy arrays, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_SLICE_BYTES = 1024 * 1024


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """``values`` cut into consecutive rows."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """A string or binary column without nulls, its bytes read as ``dtype``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> RaggedArray:
        """A column of number lists without nulls."""
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    @classmethod
    def joined(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """The rows of one or more parts, in order."""
        values = np.concatenate([part.values for part in parts])
        return cls.of_lengths(values, np.concatenate([part.lengths for part in parts]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Each row as a view."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The rows with these numbers."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def filter(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the values that are ``wanted``."""
        kept = np.flatnonzero(wanted)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def to_lists(self) -> pa.Array:
        """A list column with each row's values."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )

    def to_matrix(self, width: int, right_aligned: bool = False) -> np.ndarray:
        """The rows, none longer than ``width``, filled up with zeros."""
        filled = np.arange(width) < self.lengths[:, None]
        matrix = np.zeros(filled.shape, self.values.dtype)
        matrix[filled[:, ::-1] if right_aligned else filled] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        """A binary column with each row's bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Non-empty runs of whole rows with about ``size`` bytes in column ``text``."""
    for batch in batches:
        starts = RaggedArray.of_bytes(batch["text"]).offsets[:-1]
        cuts = [*np.flatnonzero(run_start_mask(starts // size)), len(batch)]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    ends = np.cumsum(lengths, dtype=np.int64)
    joined = np.repeat(starts - (ends - lengths), lengths)
    joined += np.arange(len(joined))
    return joined


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position the eight bytes from there as one integer, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where each run of ``width`` hashes has its first minimum, judged by the upper 32 bits."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    keys = hashes & np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(keys), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    keys &= np.uint64(0xFFFFFFFF)
    return keys.view(np.int64)
