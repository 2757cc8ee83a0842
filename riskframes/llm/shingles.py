"""Words, five-word shingles and MinHash values of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(20240501)
LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
LETTER[65:91] = LETTER[97:123]  # A-Z count as a-z
LETTER[SPACE] = 0
POWER = np.cumprod(np.full(1 << 16, 0xD1342543DE82EF95, np.uint64))
PLACE = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the word at each of the positions ``first``, about a megabyte of text at a time."""
    out = np.empty(len(first), np.uint64)
    ends = np.append(first[1:], len(data))
    at = 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(ends, first[at] + SLICE_BYTES, side="right")))
        part, starts = data[first[at] : ends[to - 1]], first[at:to] - first[at]
        place = np.arange(len(part)) - np.repeat(starts, ends[at:to] - first[at:to])
        out[at:to] = np.add.reduceat(LETTER[part] * POWER[place & 0xFFFF], starts)
        at = to
    return mix(out)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a null text has none.

    A text of fewer than five words has one shingle, the whole of it.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    for start in range(0, len(texts), 256):
        edge = bounds[start : start + 257]
        part, edge = data[edge[0] : edge[-1]], edge - edge[0]
        inside = ~SPACE[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        begins = edge[:-1][edge[:-1] < edge[1:]]
        opens[begins] = inside[begins]
        first = np.flatnonzero(opens)
        words = _word_hashes(part, first)
        at = np.searchsorted(first, edge)
        for lo, hi in zip(at, at[1:], strict=False):
            own = words[lo:hi]
            if len(own) >= WORDS:
                n = len(own) - WORDS + 1
                own = sum(own[k : k + n] * PLACE[k] for k in range(WORDS))
            elif len(own):
                own = np.array([(own * PLACE[: len(own)]).sum() + np.uint64(len(own))], np.uint64)
            yield np.unique(mix(own))
