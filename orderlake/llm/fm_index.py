"""A compressed full-text index over sequences of words, with vectorised backward search."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed 64 to a word, with the ones before each word counted."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FMIndex:
    """The Burrows-Wheeler transform of a text of symbols in a wavelet matrix.

    Suffixes are sorted by their first ``depth`` symbols only, which is all that
    patterns of at most ``depth`` symbols tell apart."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, known = text.astype(np.int64), 1
        while known < depth:
            following = np.concatenate([rank[known:] + 1, np.zeros(min(known, n), np.int64)])
            rank = np.unique(rank * (n + text.max() + 2) + following, return_inverse=True)[1]
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (symbols >> bit) & 1
            self.levels.append((bit, BitVector(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def occurrences(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a position of the transform."""
        begin = np.zeros_like(at)
        for bit, level in self.levels:
            one = (symbol >> bit) & 1 == 1
            ones_at, ones_begin = level.ones(at), level.ones(begin)
            at = np.where(one, level.zeros + ones_at, at - ones_at)
            begin = np.where(one, level.zeros + ones_begin, begin - ones_begin)
        return at - begin

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols its interval of sorted suffixes. A pattern whose end is already
        unique is not followed further: its interval then has the one place where it may stand."""
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            open_ = np.flatnonzero(high - low > 1)
            if not len(open_):
                break
            symbol = patterns[open_, column]
            low[open_] = self.first[symbol] + self.occurrences(symbol, low[open_])
            high[open_] = self.first[symbol] + self.occurrences(symbol, high[open_])
        return low, high
