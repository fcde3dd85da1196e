"""Word shingles of many texts at once, as sorted 64-bit hashes.

Words are runs of characters other than blanks (space, tab to carriage
return), compared without the case of A-Z.  A text's set holds its distinct
runs of ``k`` words; a text of fewer words has one element, its whole word
sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((seed * 0xA0761D6478BD642F + 0x9E3779B97F4A7C15) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Hashes the words of a block of texts in a few passes over its bytes."""

    def __init__(self, k: int):
        self.k = k
        letters = np.arange(256, dtype=np.uint64)
        letters[65:91] += np.uint64(32)
        self.values = mixed(letters, 7)
        self.blank = np.zeros(256, bool)
        self.blank[[32, *range(9, 14)]] = True
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
                row = np.full(n, base, np.uint64)
                row[0] = 1
                setattr(self, name, np.cumprod(row, dtype=np.uint64))

    def words(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and each text's first word (with the total at the end)."""
        n = len(raw)
        self._grow(n + 1)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~self.blank[raw]
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[raw] * self.powers[:n], out=total[1:])
        hashes = mixed((total[ends] - total[starts]) * self.inverses[starts])
        return hashes, np.searchsorted(starts, bounds)

    def sets(self, raw: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text."""
        words, first = self.words(raw, bounds)
        k = self.k
        runs = np.zeros(max(len(words) - k + 1, 0), np.uint64)
        for j in range(k):
            runs = runs * _MIX + words[j : len(words) - k + 1 + j] if len(runs) else runs
        runs = mixed(runs, 1)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= k:
                yield np.unique(runs[a : b - k + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for w in words[a:b]:
                    whole = mixed(np.array([whole]) * _MIX + w, 2)[0]
                yield np.array([whole], np.uint64)
            else:
                yield words[:0]


def set_key(tokens: np.ndarray) -> bytes:
    """A 128-bit key that equal sets share."""
    return int(mixed(tokens, 3).sum(dtype=np.uint64)).to_bytes(8, "big") + int(mixed(tokens, 4).sum(dtype=np.uint64)).to_bytes(8, "big")
