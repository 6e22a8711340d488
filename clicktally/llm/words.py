"""Vectorised word splitting and hashing of Arrow text columns.

Word positions and 64-bit word hashes are computed for many documents at once
on the raw UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds memory at
# some 60 bytes for each; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 18

# Bytes that part words: white space alone, or everything but 0-9, a-z and
# the bytes of characters beyond ASCII.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = (np.arange(256) < 0x80) & ~np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyz"))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (splitmix64) that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """The words of several texts, in order: byte range, text index and hash of each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the total at the end

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one text."""
        n = max(0, len(self.hash) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * _BASE + self.hash[i:i + n]
        return mix(total), self.text[:n] == self.text[size - 1:size - 1 + n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes each."""
    if not len(column):
        return
    ends = np.cumsum(np.diff(string_buffers(column)[1]))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield at, to
        at = to


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words of each text of a string column: the longest runs of bytes that are no separators."""
    data, offsets = string_buffers(column)
    if lower:
        data = LOWER[data]
    inside = np.concatenate([[False], ~separators[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    filled = np.diff(offsets) > 0  # words end where texts meet
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[firsts], ends[lasts] = inside[1:-1][firsts], inside[1:-1][lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    if not len(start):
        return Words(data, start, end, text, np.zeros(0, np.uint64), first)
    power, inverse = _power_tables(len(data))
    values = _BYTE_VALUES[data]
    values *= power[:len(data)]
    values[~inside[1:-1]] = 0
    hashes = np.add.reduceat(values, start) * inverse[start]
    return Words(data, start, end, text, mix(hashes + (end - start).astype(np.uint64)), first)


def polynomial_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values in each range, the same wherever the range lies."""
    power, inverse = _power_tables(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)])])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
