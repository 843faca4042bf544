"""A compressed full-text index over number sequences, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 16


class BitRanks:
    """Packed bits that tell how many of the first ``i`` are set."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self._words.view(np.uint8)[:len(packed)] = packed
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def __call__(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """A sequence of numbers below ``size`` as one bit vector per binary digit."""

    def __init__(self, sequence: np.ndarray, size: int):
        self._levels = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (sequence >> digit) & 1 == 1
            self._levels.append((digit, BitRanks(bits), len(bits) - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        symbols = np.arange(size)
        self._starts = self._follow(symbols, np.zeros(size, dtype=np.int64))

    def _follow(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        for digit, ranks, zeros in self._levels:
            ones = ranks(i)
            i = np.where((symbols >> digit) & 1 == 1, zeros + ones, i - ones)
        return i

    def rank(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``i`` numbers."""
        return self._follow(symbols, i) - self._starts[symbols]


class FMIndex:
    """Finds patterns of up to ``depth`` numbers in ``text``.

    ``text`` must end with a 0, and patterns hold none: zeros end the sequences
    that make up the text.  Suffixes are sorted by their first ``depth`` numbers only, which is all
    that patterns of that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._values, ranks = np.unique(text, return_inverse=True)
        padded = np.concatenate([ranks, np.zeros(depth, dtype=ranks.dtype)]).astype(np.int64)
        key = ranks.astype(np.int64)
        for shift in range(1, depth):  # the rank of the first shift + 1 numbers
            key = np.unique(key * len(self._values) + padded[shift:shift + len(text)], return_inverse=True)[1]
        self.order = np.argsort(key, kind="stable")
        self._first = np.concatenate([[0], np.cumsum(np.bincount(ranks, minlength=len(self._values)))])
        self._before = WaveletMatrix(ranks[self.order - 1], len(self._values))

    def intervals(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of ``order`` that holds the places where it starts."""
        lows, highs = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
        for start in range(0, len(patterns), CHUNK):
            part = patterns[start:start + CHUNK]
            symbols = np.minimum(np.searchsorted(self._values, part), len(self._values) - 1)
            known = (self._values[symbols] == part).all(axis=1)
            low, high = self._first[symbols[:, -1]], self._first[symbols[:, -1] + 1]
            for symbol in symbols.T[-2::-1]:
                low = self._first[symbol] + self._before.rank(symbol, low)
                high = self._first[symbol] + self._before.rank(symbol, high)
            lows[start:start + CHUNK] = low
            highs[start:start + CHUNK] = np.where(known, high, low)
        return lows, highs
