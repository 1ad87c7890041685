"""Word and window hashes of whole texts, computed some hundred kilobytes at a time with numpy inside Spark tasks.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Its hash is a polynomial over its UTF-8 bytes; the
hash of a window is a polynomial over its words' hashes (Rabin-Karp), so any
window's hash comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C55
_SLICE_BYTES = 1 << 18
_ROWS_AT_ONCE = 100_000


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            grown = []
            for step in (self.base, self.inverse):
                steps = np.full(size, step, dtype=np.uint64)
                steps[0] = 1
                grown.append(np.multiply.accumulate(steps))
            self.up, self.down = grown
        return self.up[:n], self.down[:n]


_POWERS = _Powers(_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Ranges:
    """Hashes of any ranges of a sequence of 64-bit values, from its prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _POWERS.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        length = (stop - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mix((self._sums[stop] - self._sums[start]) * self._down[start] + length)

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` values, by its first value."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        length = np.uint64(size * 0xD6E8FEB86659FD93 % (1 << 64))
        return mix((self._sums[size:] - self._sums[:-size]) * self._down[:n] + length)


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; a null text has no words.

    With ``lower``, A to Z count as a to z.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[row : last + 1]
        hashes, starts = _slice_hashes(data[bounds[0] : bounds[-1]], bounds - bounds[0], lower)
        ends = np.searchsorted(starts, bounds - bounds[0])
        for first, stop in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            yield hashes[first:stop]
        row = last


def _slice_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of adjoining texts; ``bounds`` are the texts' edges."""
    n = len(data)
    word = np.zeros(n + 2, dtype=bool)
    word[1:-1] = _IS_WORD[data]
    change = word[1:] != word[:-1]
    starts, stops = change & word[1:], change & word[:-1]
    edges = bounds[(bounds > 0) & (bounds < n)]
    joined = edges[word[edges] & word[edges + 1]]
    starts[joined] = stops[joined] = True
    first, stop = np.flatnonzero(starts), np.flatnonzero(stops)
    if lower:
        data = _LOWER[data]
    return Ranges(data.astype(np.uint64) + np.uint64(1)).hash(first, stop), first


def joined(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of small tables put together, some hundred thousand rows at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    rows = 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= _ROWS_AT_ONCE:
            yield tuple(np.concatenate(column) for column in zip(*held, strict=True))
            held, rows = [], 0
    if held:
        yield tuple(np.concatenate(column) for column in zip(*held, strict=True))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
