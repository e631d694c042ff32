"""Vectorised hashing of byte and word windows over Arrow text columns.

Everything works on slices of a column, a few dozen kilobytes of text at a
time, so memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII punctuation separates words too where texts are compared loosely.
LOOSE = _SPACE.copy()
LOOSE[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Low bits that hold a position while a sliding minimum is taken.
_POSITION = np.uint64((1 << 28) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return of(_BASE), of(_INVERSE)


class SpanHashes:
    """Hashes of any span of a sequence of 64-bit values, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(19, int(len(values)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def all_of(self, length: int) -> np.ndarray:
        """One hash per start position of a span of ``length`` values."""
        n = max(0, len(self._sums) - length)
        return mixed((self._sums[length : length + n] - self._sums[:n]) * self._inverse[:n])


@dataclass
class TextSlice:
    """Consecutive rows of a column: their bytes and where each row starts."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def byte_values(self) -> np.ndarray:
        return _BYTE_VALUES[self.data]


def text_slices(texts: pa.Array, lower: bool = False, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole rows; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        part = data[offsets[row] : offsets[end]]
        yield TextSlice(row, _LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice: start and end byte, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self, part: TextSlice) -> np.ndarray:
        return SpanHashes(part.byte_values()).of(self.start, self.end)


def words_of(part: TextSlice, separators: np.ndarray = _SPACE) -> Words:
    """Words are runs of bytes other than separators, by default the ASCII white space characters."""
    edge = np.zeros(len(part.data) + 1, dtype=bool)
    edge[part.bounds] = True
    space = separators[part.data]
    after_gap = edge[:-1].copy()
    after_gap[1:] |= space[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= space[1:]
    start = np.flatnonzero(after_gap & ~space)
    return Words(start, np.flatnonzero(before_gap & ~space) + 1, np.searchsorted(start, part.bounds))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def windows_in_rows(bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and start position of every window that lies within one row."""
    counts = np.maximum(0, np.diff(bounds) - window + 1)
    row = np.repeat(np.arange(len(counts)), counts)
    shift = bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return row, np.arange(len(row)) + shift[row]


@dataclass
class Runs:
    """Consecutive windows that share one anchor, the occurrence of their least gram."""

    row: np.ndarray
    start: np.ndarray  # within the row
    count: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    place: np.ndarray  # of the anchor, within the slice


def anchored_runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Runs:
    """Group all windows by the least of their grams, the last one if it repeats.

    The anchor depends on a window's content alone, so equal windows always
    have equal anchors, wherever they stand.  A run never holds two equal
    windows, as those have different occurrences of the gram.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(values) > int(_POSITION):
        raise ValueError(f"a text of {len(values)} parts is too long; the limit is {int(_POSITION)}")
    row, at = windows_in_rows(bounds, window)
    if not len(row):
        return Runs(none, none, none, none, none, none)
    spans = SpanHashes(values)
    grams = spans.all_of(gram)
    position = np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum((grams & ~_POSITION) | (_POSITION - position), window - gram + 1)
    chosen = (_POSITION - (least[at] & _POSITION)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))))
    count = np.diff(np.append(first, len(row)))
    begin = at[first]
    return Runs(
        row[first],
        begin - bounds[row[first]],
        count,
        grams[chosen[first]].view(np.int64),
        spans.of(begin, begin + count - 1 + window).view(np.int64),
        chosen[first],
    )
