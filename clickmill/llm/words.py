"""Words, word windows and their 64-bit hashes as numpy arrays.

Texts are UTF-8 bytes.  A word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return, which is what
``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < size:
        def table(base: int) -> np.ndarray:
            steps = np.full(2 * size, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers, _inverse_powers = table(_ODD), table(_ODD_INVERSE)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; equal runs have equal hashes."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[: len(hashes)], dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * inverses[:count])


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle of all its words; without words the set is empty.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(window_hashes(hashes, min(size, len(hashes)) or 1))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return values.view(np.int64)


def text_column(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """Each value of a string column as UTF-8 bytes; null as an empty text."""
    return (value or b"" for value in batch.column(name).cast(pa.binary()).to_pylist())
