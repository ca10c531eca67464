"""Vectorised word hashing over Arrow string columns.

Tasks that look at every word of a corpus work on the column's UTF-8 buffer
with numpy instead of making a Python string per word. A word is a run of bytes
other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_SEPARATORS = [0x20, *range(0x09, 0x0E)]
_CHUNK_BYTES = 1 << 20
_random = np.random.default_rng(20240607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[_SEPARATORS] = 0
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACE_VALUES = _random.integers(1, 2**63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD_BYTE = np.ones(256, dtype=bool)
_IS_WORD_BYTE[_SEPARATORS] = False


class Words(NamedTuple):
    """Words of the rows ``first`` to ``first + len(bounds) - 1`` of a column.

    Row i's words are ``hashes[bounds[i]:bounds[i + 1]]``; ``endings`` holds the
    hash of each word's last two bytes, in their own case unless asked otherwise.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    endings: np.ndarray


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(
    column: pa.Array, fold_case: bool = True, fold_endings: bool = False, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[Words]:
    """Hash every word of a string column, about ``chunk_bytes`` of rows at a time.

    Hashing takes some 35 bytes of memory for each byte of such a chunk.
    ``fold_case`` lower-cases A to Z, ``fold_endings`` also in the endings. Null
    rows have no words.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    ending_values = _FOLDED_VALUES if fold_endings else _BYTE_VALUES
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        rows = offsets[first : last + 1] - offsets[first]
        yield _hash_rows(first, data[offsets[first] : offsets[last]], rows, values, ending_values)
        first = last


def _hash_rows(
    first: int, data: np.ndarray, rows: np.ndarray, values: np.ndarray, ending_values: np.ndarray
) -> Words:
    nothing = np.zeros(0, dtype=np.uint64)
    inside = _IS_WORD_BYTE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[rows] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    if not len(starts):
        return Words(first, np.zeros(len(rows), dtype=np.int64), nothing, nothing)
    origin = np.zeros(len(data), dtype=np.int32)
    origin[starts] = starts
    np.maximum.accumulate(origin, out=origin)
    place = (np.arange(len(data), dtype=np.int32) - origin) & 0xFFF
    hashes = mix64(np.add.reduceat(values[data] * _PLACE_VALUES[place], starts))
    lengths = np.add.reduceat(inside.astype(np.int32), starts)
    last = starts + lengths - 1
    endings = ending_values[data[last]] + ending_values[data[np.maximum(last - 1, starts)]] * np.uint64(3)
    return Words(first, np.searchsorted(starts, rows), hashes, mix64(endings))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, in ascending order.

    A shorter text is one shingle made of all its words; a text without words
    has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total += words[i : len(words) - size + 1 + i] * _PLACE_VALUES[i]
    return np.unique(mix64(total))
