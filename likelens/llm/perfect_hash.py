"""A minimal perfect hash: ``n`` known keys get the numbers 0 to ``n - 1``, at some 3 bits a key.

Keys fall on the bits of a level that has two bits for each of them.  Keys that fall alone set their
bit; the others go on to the next level.  A key's number is how many bits are set before its own.
"""

from __future__ import annotations

import numpy as np

from likelens.llm.arrow_text import STEP, mix

ONE, SIX, LOW = np.uint64(1), np.uint64(6), np.uint64(63)


def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return mix(keys + STEP * np.array([level + 1], np.uint64)) % np.uint64(64 * n_words)


class PerfectHash:
    """Numbers keys by the bits of all levels, kept as 64-bit words one level after the other."""

    def __init__(self, bits: np.ndarray, level_words: np.ndarray):
        self.bits, self.level_words = bits, level_words
        set_bits = np.bitwise_count(bits).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Make a hash of distinct 64-bit unsigned keys."""
        levels = []
        while len(keys):
            n_words = len(keys) // 32 + 1
            place = _places(keys, len(levels), n_words).astype(np.int64)
            alone = np.bincount(place, minlength=64 * n_words) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(np.concatenate([np.zeros(0, np.uint64), *levels]),
                   np.array([len(level) for level in levels], np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was not known gets any number, or -1."""
        numbers, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, n_words in enumerate(self.level_words):
            place = _places(keys[left], level, int(n_words))
            word, bit = start + (place >> SIX).astype(np.int64), place & LOW
            bits = self.bits[word]
            there = (bits >> bit & ONE).astype(bool)
            below = np.bitwise_count(bits & ((ONE << bit) - ONE))
            numbers[left[there]] = (self.before[word] + below)[there]
            left, start = left[~there], start + n_words
        return numbers
