"""Vectorised hashing of words and word shingles.

A word is a run of bytes other than space and the control characters 9 to 13. Words are
compared by 64-bit hashes: each byte is weighted by its place in the word and the sum is
mixed, so two different words share a hash with a chance of about 2^-56.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SHORT = 0x6C6F6E65776F7264
_weights = np.empty(0, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spread(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values for ``seed``."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(0x1000003)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15))


def _place_weights(longest: int) -> np.ndarray:
    global _weights
    if len(_weights) < longest:
        _weights = spread(max(longest, 256) * 2, 1) | np.uint64(1)
    return _weights


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text``, in order."""
    codes = np.frombuffer(text, dtype=np.uint8)
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    within = np.flatnonzero(inside)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(within)) - np.repeat(firsts, lengths)
    weighted = (codes[within].astype(np.uint64) + np.uint64(1)) * _place_weights(int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, firsts))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, with A-Z lower-cased.

    A text with fewer words gives its whole word sequence as one shingle; a text without
    words, or none, gives an empty set.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(words):
        return words
    width = min(size, len(words))
    runs = len(words) - width + 1
    total = np.zeros(runs, dtype=np.uint64)
    for k, factor in enumerate(spread(width, 2) | np.uint64(1)):
        total += words[k : k + runs] * factor
    if width < size:
        total ^= np.uint64(_SHORT + width)
    return np.unique(mix(total))
