"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

import numpy as np

WIDTH = 5  # words in a shingle

_SHIFTS = np.array([30, 27, 31], np.uint64)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACE = 32
# A-Z as a-z, white space as a space, all other bytes as they are.
_FOLDED = bytes(_SPACE if b in (9, 10, 11, 12, 13) else b + 32 if 65 <= b <= 90 else b for b in range(256))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _SHIFTS[0])) * _FACTORS[0]
    x = (x ^ (x >> _SHIFTS[1])) * _FACTORS[1]
    return x ^ (x >> _SHIFTS[2])


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` once each, in order; sorts ``x`` in place."""
    x.sort()
    first = np.empty(len(x), bool)
    first[:1] = True
    np.not_equal(x[1:], x[:-1], out=first[1:])
    return x[first]


class Shingler:
    """Hashes of the distinct word shingles of a text.

    A word's hash is a polynomial of its bytes, read off running sums over the whole text, so all
    words are hashed at once.
    """

    def __init__(self) -> None:
        self.bytes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self._reach(1 << 16)

    def _reach(self, n: int) -> None:
        self.up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE, np.uint64)]))
        self.down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)]))

    def words(self, text: bytes) -> np.ndarray:
        """A hash of each word of the text, in order."""
        data = np.frombuffer(text.translate(_FOLDED), np.uint8)
        if len(data) >= len(self.up):
            self._reach(2 * len(data))
        inside = np.zeros(len(data) + 2, bool)
        np.not_equal(data, _SPACE, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.bytes.take(data) * self.up[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def set_of(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct hashes of the text's shingles; with fewer words than one holds, of all its words."""
        words = self.words(text) if text else np.empty(0, np.uint64)
        if not len(words):
            return words
        width = min(WIDTH, len(words))
        out = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            out = out * _FACTORS[2] + words[i : len(words) - width + 1 + i]
        return distinct(mixed(out))
