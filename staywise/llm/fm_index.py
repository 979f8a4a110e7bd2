"""A compressed full-text index over words, searched for many patterns at once.

The text's suffixes are sorted by their first 32 words, which is enough to find
patterns of up to 31.  The word before each suffix, in that order, goes into a
wavelet matrix: one row of bits for each bit of a word's number, with counts every
64 bits.  Backward search extends a pattern to the left by two rank queries.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    def __init__(self, words: np.ndarray) -> None:
        """``words``: small non-negative integers; 0 separates texts."""
        self.size = len(words)
        self.suffixes = sorted_suffixes(words)
        last = words[self.suffixes - 1]
        kinds = int(words.max(initial=0)) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=kinds))])
        self.levels = []
        first = np.zeros(kinds, dtype=np.int64)
        for bit in reversed(range(max(1, (kinds - 1).bit_length()))):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32)
            level = (bit, packed, counts, len(ones) - int(ones.sum()))
            self.levels.append(level)
            first = self._down(level, np.arange(kinds), first)
            last = np.concatenate([last[~ones], last[ones]])
        self.first = first

    @staticmethod
    def _down(level: tuple, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, packed, counts, zeros = level
        block = at >> 6
        ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
        return np.where(words >> bit & 1, zeros + ones, at - ones)

    def _extended(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with each word and go on below ``at`` end."""
        here = at
        for level in self.levels:
            here = self._down(level, words, here)
        return self.before[words] + here - self.first[words]

    def repeated(self, words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patterns ``words[start : start + length]`` that occur twice or more.

        Returns their numbers and the ends of their suffix intervals.  A pattern is
        dropped as soon as one occurrence is left, its own.
        """
        left = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for step in reversed(range(length)):
            word = words[starts[left] + step]
            low, high = self._extended(word, low), self._extended(word, high)
            open_ = high - low > 1
            left, low, high = left[open_], low[open_], high[open_]
        return left, low, high


def sorted_suffixes(words: np.ndarray, depth: int = 32) -> np.ndarray:
    """Starts of all suffixes of the circular text, by their first ``depth`` words."""
    rank, known = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        key = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -known)
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        known *= 2
        if len(rank) and rank.max() == len(rank) - 1:
            break
    return order
