"""Range asymmetric numeral system for arrays of token ids, many interleaved lanes at a time.

A :class:`FrequencyTable` holds how often each id occurs, scaled to a power of
two, and is shared by all blocks it encodes.  A block is encoded by itself: its
ids are dealt to lanes in turn, every lane has its own 64-bit state, and numpy
advances all lanes together.  The final lane states stand at the front of the
block and are where a decoder starts.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 512
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Ids with their share of ``2 ** bits`` slots; every id that occurs gets at least one slot."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray, bits: int):
        self.ids, self.slots, self.bits = ids.astype("<u4"), slots.astype("<u4"), bits
        self._starts = (np.cumsum(slots) - slots).astype(np.uint64)

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        """The table for ``counts[id]`` occurrences of each id."""
        ids = np.flatnonzero(counts)
        bits = max(14, len(ids).bit_length() + 3)
        spare = (1 << bits) - len(ids)
        share = counts[ids].astype(np.float64) / max(1, counts.sum())
        slots = 1 + np.floor(share * spare).astype(np.int64)
        slots[np.argmax(slots)] += (1 << bits) - slots.sum()
        return cls(ids, slots, bits)

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return bytes([self.bits]) + zlib.compress(gaps.tobytes() + self.slots.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        gaps, slots = np.frombuffer(zlib.decompress(data[1:]), "<u4").reshape(2, -1)
        return cls(np.cumsum(gaps), slots.astype(np.int64), data[0])

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ids that all occur in the table; the length is not stored."""
        steps = -(-len(ids) // LANES)
        symbols = np.zeros(steps * LANES, np.int64)
        symbols[: len(ids)] = np.searchsorted(self.ids, ids)
        slots, starts = self.slots.astype(np.uint64)[symbols], self._starts[symbols]
        bits = np.uint64(self.bits)
        limits = slots << (np.uint64(63) - bits)
        state, words = np.full(LANES, _LOW), []
        for at in range((steps - 1) * LANES, -1, -LANES):
            size, start = slots[at: at + LANES], starts[at: at + LANES]
            full = state >= limits[at: at + LANES]
            words.append(state[full].astype("<u4"))
            state[full] >>= _WORD
            turns = state // size
            state = (turns << bits) + (state - turns * size) + start
        return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, data: bytes, length: int) -> np.ndarray:
        state = np.frombuffer(data, "<u8", LANES).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64)
        owner = np.repeat(np.arange(len(self.ids)), self.slots)
        slots, bits = self.slots.astype(np.uint64), np.uint64(self.bits)
        mask = np.uint64((1 << self.bits) - 1)
        steps, read = -(-length // LANES), 0
        out = np.empty((steps, LANES), np.int64)
        for step in range(steps):
            low = state & mask
            symbols = out[step] = owner[low.astype(np.int64)]
            state = slots[symbols] * (state >> bits) + low - self._starts[symbols]
            empty = state < _LOW
            count = int(np.count_nonzero(empty))
            state[empty] = (state[empty] << _WORD) | words[read: read + count]
            read += count
        return self.ids[out.reshape(-1)[:length]]
