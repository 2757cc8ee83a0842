"""Common extensions in a sequence, answered by a run-length grammar.

The sequence is compressed again and again: first every run of one symbol, then
pairs of neighbours become new symbols. What stands in two places in the same way
is compressed in the same way, but for a few symbols at its ends. So two places
are compared by climbing up while they agree and down again where they stop to,
a few symbols on each of a logarithmic number of levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Level:
    """The sequence at one height: its symbols, and how they are grouped into those of the next level."""

    symbols: np.ndarray
    run_end: np.ndarray  # per symbol, where the run of equal symbols around it ends
    parent: np.ndarray  # per symbol, the place of its group in the next level
    first: np.ndarray  # per group, its first symbol here; ends with the number of symbols


def _level(symbols: np.ndarray, starts: np.ndarray) -> Level:
    """``starts`` marks the symbols that open a group."""
    opens = np.flatnonzero(np.diff(symbols, prepend=-1))
    ends = np.append(opens[1:], len(symbols))
    return Level(symbols, np.repeat(ends, ends - opens), np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(symbols)))


def _name(*parts: np.ndarray) -> np.ndarray:
    """Numbers that are equal where all ``parts`` are."""
    named = parts[0]
    for part in parts[1:]:
        named = np.unique(named * (part.max(initial=0) + 1) + part, return_inverse=True)[1]
    return named


class Grammar:
    """Levels of a sequence of non-negative whole numbers."""

    def __init__(self, sequence: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        symbols = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
        self.levels: list[Level] = []
        # Once no symbol stands twice, two places can't agree any more.
        while len(symbols) and symbols.max() + 1 < len(symbols):
            starts = np.diff(symbols, prepend=-1) != 0
            if starts.all():
                # A pair is joined where its left symbol is drawn left and its right one right.
                left = rng.random(symbols.max() + 1) < 0.5
                starts[1:] = ~(left[symbols[:-1]] & ~left[symbols[1:]])
            level = _level(symbols, starts)
            self.levels.append(level)
            heads, sizes = level.first[:-1], np.diff(level.first)
            symbols = _name(symbols[heads], symbols[heads + sizes - 1], sizes)
        self.levels.append(_level(symbols, np.ones(len(symbols), bool)))

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the sequence has in common from places ``i`` and ``j`` on, for each pair of different places."""
        start, i, j = i, i.copy(), j.copy()
        stopped = np.full(len(i), len(self.levels) - 1)
        going = np.arange(len(i))
        for height, level in enumerate(self.levels[:-1]):
            inside = going
            while len(inside):
                a, b = i[inside], j[inside]
                end = np.maximum(a, b) >= len(level.symbols)
                a, b, inside_now = a[~end], b[~end], inside[~end]
                stopped[inside[end]] = height
                inside = inside_now[(level.first[level.parent[a]] != a) | (level.first[level.parent[b]] != b)]
                moved = self._advance(level, i, j, inside)
                stopped[inside[~moved]] = height
                inside = inside[moved]
            going = going[stopped[going] > height]
            i[going], j[going] = level.parent[i[going]], level.parent[j[going]]
        for height in range(len(self.levels) - 1, -1, -1):
            level = self.levels[height]
            here = np.flatnonzero(stopped >= height)
            if height + 1 < len(self.levels):
                down = np.flatnonzero(stopped > height)
                i[down], j[down] = level.first[i[down]], level.first[j[down]]
            while len(here):
                here = here[np.maximum(i[here], j[here]) < len(level.symbols)]
                here = here[self._advance(level, i, j, here)]
        return i - start

    @staticmethod
    def _advance(level: Level, i: np.ndarray, j: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Move those of ``pairs`` whose symbols agree past what is left of the shorter run; says which moved."""
        a, b = i[pairs], j[pairs]
        same = level.symbols[a] == level.symbols[b]
        a, b, pairs = a[same], b[same], pairs[same]
        step = np.minimum(level.run_end[a] - a, level.run_end[b] - b)
        i[pairs] += step
        j[pairs] += step
        return same
