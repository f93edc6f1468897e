"""Hashes of words and word runs, computed for whole arrays at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word between ASCII white space."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = ~_SPACE[data]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # A word's bytes weigh ascending powers of an odd base; sums of all bytes so
    # far give each word's sum, and the inverse power moves it to the same place.
    powers = _powers(len(data))
    sums = np.concatenate([[_U(0)], np.cumsum((data.astype(np.uint64) + _U(1)) * powers[0][:len(data)])])
    return mix((sums[ends] - sums[starts]) * powers[1][starts])


_cached: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    if not _cached or len(_cached[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _cached.append(np.cumprod(steps))
        del _cached[:-2]
    return _cached


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words. A shorter text
    is one run; a text without words has none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = words[:len(words) - width + 1].copy()
    for i in range(1, width):
        runs = mix(runs * _U(_BASE) + words[i:len(words) - width + 1 + i])
    return np.unique(runs)
