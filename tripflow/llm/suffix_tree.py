"""Maximal repeats of a set of byte strings, from an enhanced suffix array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripflow.llm.textscan import TextSlice, SpanHashes, windows_in_rows


@dataclass
class Repeats:
    """Occurrences of maximal repeats: string, offset in it, group and length."""

    row: np.ndarray
    offset: np.ndarray
    group: np.ndarray
    length: np.ndarray


def _common_prefix(spans: SpanHashes, a: np.ndarray, b: np.ndarray, least: int, most: np.ndarray) -> np.ndarray:
    """Common prefix length of suffix pairs that agree in ``least`` values, by bisection."""
    low, high = np.full(len(a), least), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = spans.of(a, a + middle) == spans.of(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _intervals(prefix: list[int]) -> np.ndarray:
    """Common-prefix intervals (length, first, last) by one scan with a stack, children first.

    ``prefix[k]`` is what suffixes k - 1 and k share; 0 separates trees.
    """
    found, stack = [], [(0, 0)]
    for k, shared in enumerate([*prefix[1:], 0], start=1):
        first = k - 1
        while shared < stack[-1][0]:
            length, first = stack.pop()
            found.append((length, first, k - 1))
        if shared > stack[-1][0]:
            stack.append((shared, first))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def maximal_repeats(strings: list[bytes], least: int) -> Repeats:
    """Every repeat of at least ``least`` bytes that can't be extended to the left.

    A repeat is an interval of the suffix array whose suffixes have different
    bytes before them.  Each occurrence is listed once, with the longest such
    repeat that starts there; the shorter ones around it share its start.
    """
    data = b"".join(strings)
    bounds = np.concatenate(([0], np.cumsum([len(s) for s in strings]))).astype(np.int64)
    spans = SpanHashes(TextSlice(0, np.frombuffer(data, dtype=np.uint8), bounds).byte_values())
    row, at = windows_in_rows(bounds, least)
    window = spans.of(at, at + least)
    _, group, size = np.unique(window, return_inverse=True, return_counts=True)
    again = size[group] > 1
    row, at, window = row[again], at[again], window[again]
    if not len(at):
        return Repeats(*[np.zeros(0, dtype=np.int64)] * 4)

    # The suffix array of the repeated windows.
    end = bounds[row + 1]
    suffixes = [data[a:e] for a, e in zip(at.tolist(), end.tolist())]
    order = np.array(sorted(range(len(at)), key=suffixes.__getitem__))
    row, at, window, end = row[order], at[order], window[order], end[order]
    prefix = np.zeros(len(at), dtype=np.int64)
    same = np.flatnonzero(window[1:] == window[:-1]) + 1
    most = np.minimum(end[same] - at[same], end[same - 1] - at[same - 1])
    prefix[same] = _common_prefix(spans, at[same - 1], at[same], least, most)
    tree = _intervals(prefix.tolist())

    # An interval is left-diverse if a suffix starts its string or the bytes before differ.
    opens = at == bounds[row]
    before = np.frombuffer(data, dtype=np.uint8)[np.maximum(at, 1) - 1]
    differs = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | opens[1:] | opens[:-1])))
    tree = tree[differs[tree[:, 2]] > differs[tree[:, 1]]]
    owner = np.full(len(at), -1)
    for k in range(len(tree) - 1, -1, -1):  # parents first, so the longest repeat stays
        owner[tree[k, 1] : tree[k, 2] + 1] = k
    own = owner >= 0
    length = tree[owner[own], 0]
    first = at[tree[owner[own], 1]]
    return Repeats(row[own], at[own] - bounds[row[own]], spans.of(first, first + length).view(np.int64), length)
