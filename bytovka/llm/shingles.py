"""Word shingles of a text as sets of 64-bit hashes, computed with whole-array operations."""

from __future__ import annotations

import numpy as np

_draw = np.random.default_rng(20240501)
#: A number for every byte, and odd factors for the places of a word in its shingle.
BYTES = _draw.integers(0, 1 << 63, 256, np.uint64)
FACTORS = _draw.integers(0, 1 << 63, 16, np.uint64) | np.uint64(1)
#: Space and the control characters from tab to carriage return separate words.
GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, ``n`` at least."""
    if len(_powers["up"]) < n:
        for name, base in (("up", BASE), ("down", INVERSE)):
            table = np.full(2 * n, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of a text, in order; A-Z count as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    word = np.concatenate([[False], ~GAP[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = powers(len(data) + 1)
    # Sums up to each byte; a word's own sum is a difference, moved back to the text's start.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles; fewer words are one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.full(n, np.uint64(min(width, len(words))))
    for i in range(min(width, len(words))):
        total += words[i : i + n] * FACTORS[i]
    return np.unique(mix(total))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
