"""Vectorised hashing of words and word shingles for tasks that run on the executors.

All functions take the UTF-8 bytes of one text. Memory is proportional to that
one text, and nothing loops over words in Python.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Byte values with A-Z in lower case, plus one so that a zero byte still counts.
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = _inverses = np.ones(1, dtype=np.uint64)


def _hash_words(raw: np.ndarray) -> np.ndarray:
    """One hash per word: the word's bytes as a polynomial, taken from running sums over the block."""
    global _powers, _inverses
    if len(_powers) < len(raw):
        steps = np.full((2, max(len(raw), 1 << 14)), [[_BYTE_BASE], [pow(_BYTE_BASE, -1, 1 << 64)]], dtype=np.uint64)
        steps[:, 0] = 1
        _powers, _inverses = np.multiply.accumulate(steps, axis=1)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[raw] * _powers[: len(raw)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _inverses[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word in order, A-Z and a-z being equal.

    Long texts are hashed block by block, each block ending with a white-space character.
    """
    raw = np.frombuffer(text, dtype=np.uint8)
    found = [np.empty(0, dtype=np.uint64)]
    while len(raw):
        end = _BLOCK
        while end < len(raw) and not _SPACE[raw[end - 1 : end + _BLOCK]].any():
            end += _BLOCK
        if end < len(raw):
            end += int(np.argmax(_SPACE[raw[end - 1 : end + _BLOCK]]))
        if len(words := _hash_words(raw[:end])):
            found.append(words)
        raw = raw[end:]
    return np.concatenate(found) if len(found) != 2 else found[1]


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends, in bytes."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def line_ends(text: bytes) -> np.ndarray:
    """For each line of a text, the number of words up to its end."""
    raw = np.frombuffer(text, dtype=np.uint8)
    inside = ~_SPACE[raw]
    inside[1:] &= _SPACE[raw[:-1]]
    breaks = np.flatnonzero(raw == 10)
    return np.searchsorted(np.flatnonzero(inside), np.append(breaks, len(raw)))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of `size` words, in order. There must be that many words."""
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    weight = 1
    for k in range(size):
        total += words[k : k + len(total)] * np.uint64(weight)
        weight = weight * _WORD_BASE % (1 << 64)
    return mix(total)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    found = np.sort(shingle_hashes(words, min(size, len(words))))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted distinct sets share at least `percent` of their union, in whole numbers."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


class MinMaxSketch:
    """Banded signatures that keep both the smallest and the largest value under each permutation.

    Each of the two agrees between two sets with a probability equal to their
    Jaccard similarity, so one evaluation of a permutation gives two signature
    values. `rows` values (an even number) make one band.
    """

    def __init__(self, bands: int, rows: int, seed: int = 20240229):
        if rows % 2:
            raise ValueError("rows must be even: each permutation gives two values")
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        count = bands * rows // 2
        self.factor = rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.shift = rng.integers(0, 1 << 63, count, dtype=np.uint64)
        self.weight = rng.integers(0, 1 << 63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.band = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest and the largest value of a set under each permutation, in turn."""
        low = np.full(len(self.factor), np.iinfo(np.uint64).max, dtype=np.uint64)
        high = np.zeros(len(self.factor), dtype=np.uint64)
        for start in range(0, len(shingles), 256):
            values = shingles[start : start + 256, None] * self.factor
            values += self.shift
            np.minimum(low, values.min(axis=0), out=low)
            np.maximum(high, values.max(axis=0), out=high)
        return mix(np.stack([low, high], axis=1).reshape(-1))

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One signature, as a row, for each stretch of `shingles` that begins at one of `starts`."""
        found = np.empty((len(starts), 2 * len(self.factor)), dtype=np.uint64)
        for k, (factor, shift) in enumerate(zip(self.factor, self.shift, strict=True)):
            values = shingles * factor + shift
            found[:, 2 * k] = np.minimum.reduceat(values, starts)
            found[:, 2 * k + 1] = np.maximum.reduceat(values, starts)
        return mix(found)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band of the signature of a non-empty set, or of each row of signatures."""
        bands = signature.reshape(*signature.shape[:-1], self.bands, self.rows)
        return mix((bands * self.weight).sum(axis=-1, dtype=np.uint64) ^ self.band).view(np.int64)
