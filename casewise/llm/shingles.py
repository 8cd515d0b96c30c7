"""Word shingles of whole texts as hash arrays, computed on UTF-8 bytes with numpy.

Words are runs of bytes other than space and ``\\t``-``\\r``, with A-Z lower-cased. Both rules
touch ASCII bytes only, so working on UTF-8 bytes equals working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in runs of about this many bytes, which bounds the arrays in memory.
RUN_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> _SHIFT)) * _MIX_1
    h = (h ^ (h >> _SHIFT)) * _MIX_2
    return h ^ (h >> _SHIFT)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    p = np.full(n, base, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's start (one more at the end); nulls are
    empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def runs(starts: np.ndarray, most: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` bytes; a longer text is a run of its own."""
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + most, side="right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


class WordHasher:
    """Hashes words and shingles; keeps the powers it needs between calls."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and where each row's words start (one more at the end)."""
        n = len(data)
        if len(self._up) <= n:
            self._up, self._down = powers(_BASE, n + 1), powers(_BASE_INVERSE, n + 1)
        data = LOWER[data]
        inside = ~_SPACE[data]
        before = np.zeros(n + 1, dtype=bool)
        before[1:] = inside
        before[starts] = False
        begins = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(n + 1, dtype=bool)
        after[:-1] = inside
        after[starts] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        return (mix((sums[ends] - sums[begins]) * self._down[begins]),
                np.searchsorted(begins, starts))

    def shingle_sets(self, data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Each row's distinct shingles, sorted: five words each; the whole sequence as one
        where there are fewer words; none where there are no words."""
        words, at = self.words(data, starts)
        total = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        factors = powers(_MIX_2, SHINGLE_WORDS + 1)[1:]
        for j in range(SHINGLE_WORDS):
            total += words[j:len(total) + j] * factors[j]
        total = mix(total)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                s = np.sort(total[a:b - SHINGLE_WORDS + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif b > a:
                yield mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield total[:0]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each row of a string column, in order."""
    data, starts = text_bytes(column)
    hasher = WordHasher()
    for first, last in runs(starts):
        part = starts[first:last + 1]
        yield from hasher.shingle_sets(data[part[0]:part[-1]], part - part[0])
