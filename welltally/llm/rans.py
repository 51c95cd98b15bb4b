"""Static range asymmetric numeral system (rANS) codec for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so each vectorized step encodes or decodes one token per lane.

A block is little-endian and consists of:

* a header of four uint32 values: the CRC-32 of the rest of the block, the token count, the lane
  count and the steps per segment;
* a checkpoint for each segment: its word offset in the stream and the CRC-32 of its ids (uint32
  each), then the state of every lane (uint64). Each segment can be decoded independently;
* the stream.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np

from welltally.errors import WelltallyError

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
# Each lane's state costs eight bytes, so short blocks use fewer lanes.
MIN_LANE_TOKENS = 256
SEGMENT_STEPS = 512
HEADER_BYTES = 16


class CorruptTokensError(WelltallyError):
    """Raised when stored token ids do not match their checksums."""


class FrequencyTable:
    """Token id frequencies, normalized to ``2 ** SCALE_BITS`` slots; 0 for unused ids."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Build a table with one slot per observed id and the rest in proportion to ``counts``."""
        remaining_slots = (1 << SCALE_BITS) - np.count_nonzero(counts)
        if remaining_slots < 0:
            raise ValueError(f"At most {1 << SCALE_BITS} different ids can be coded.")
        slots = (counts / max(counts.sum(), 1) * remaining_slots).astype(np.int64) + (
            counts > 0
        )
        slots[counts.argmax()] += (1 << SCALE_BITS) - slots.sum()
        return cls(slots)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table from slot to token id, used for decoding."""
        ids = np.arange(len(self.frequencies), dtype="<u4")
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(
    ids: np.ndarray, table: FrequencyTable, steps: int = SEGMENT_STEPS
) -> bytes:
    """Encode ``ids`` as a block, with a checkpoint every ``steps`` tokens per lane."""
    ids = ids.astype("<u4")
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    if not frequencies.all():
        raise ValueError("The frequency table has no slot for one of the ids.")
    num_lanes = min(MAX_LANES, len(ids) // MIN_LANE_TOKENS + 1)
    segment_size = num_lanes * steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
    words, words_written = [np.zeros(0, np.uint64)], 0
    # Encode in reverse so that decoding runs forwards.
    for offset in reversed(range(0, len(ids), num_lanes)):
        frequency = frequencies[offset : offset + num_lanes]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
        words.append(state[renorm_lanes])
        state[renorm_lanes] = words[-1] >> 32
        words_written += len(renorm_lanes)
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << SCALE_BITS) + remainder + starts[offset : offset + num_lanes]
        )
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                words_written,
                zlib.crc32(ids[offset : offset + segment_size]),
                states,
            )
    checkpoints["word"] = words_written - checkpoints["word"]
    header = np.array([len(ids), num_lanes, steps], "<u4")
    stream = np.concatenate(words[::-1]).astype("<u4")
    body = header.tobytes() + checkpoints.tobytes() + stream.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the block's ids in ``[start, stop)``, decoding only the segments that contain them."""
    if (
        len(block) < HEADER_BYTES
        or zlib.crc32(block[4:]).to_bytes(4, "little") != block[:4]
    ):
        raise CorruptTokensError("A block of token ids is damaged.")
    num_tokens, num_lanes, steps = np.frombuffer(block, "<u4", 3, 4).tolist()
    segment_size = num_lanes * steps
    stop = num_tokens if stop is None else stop
    checkpoints = np.frombuffer(
        block,
        _checkpoint_dtype(num_lanes),
        -(-num_tokens // segment_size),
        HEADER_BYTES,
    )
    stream = np.frombuffer(block, "<u4", offset=HEADER_BYTES + checkpoints.nbytes)
    ids = np.empty(num_tokens, "<u4")
    for segment in range(start // segment_size, -(-stop // segment_size)):
        word_offset, checksum, states = checkpoints[segment]
        segment_ids = ids[segment * segment_size : (segment + 1) * segment_size]
        _decode_segment(states.copy(), stream[word_offset:], table, segment_ids)
        if zlib.crc32(segment_ids) != checksum:
            raise CorruptTokensError("A block was coded with another frequency table.")
    return ids[start:stop]


def _decode_segment(
    states: np.ndarray, stream: np.ndarray, table: FrequencyTable, ids: np.ndarray
) -> None:
    # Pad the stream: a mismatched table may read past its end. The checksum catches the mismatch.
    stream = np.resize(stream[: len(ids)], len(ids))
    words_read = 0
    for offset in range(0, len(ids), len(states)):
        state = states[: len(ids) - offset]
        slot = state & ((1 << SCALE_BITS) - 1)
        decoded_ids = ids[offset : offset + len(state)] = table.id_of_slot.take(
            slot.view(np.int64)
        )
        state >>= SCALE_BITS
        state *= table.frequencies.take(decoded_ids)
        state += slot - table.starts.take(decoded_ids)
        renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | stream[words_read : words_read + len(renorm_lanes)]
        )
        words_read += len(renorm_lanes)


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
