"""Minimal perfect hashing: n distinct keys get the numbers 0 to n - 1, in about four bits a key.

Each level is a bit array twice as long as the keys it gets.  A key that no other
key of the level meets sets its bit; the rest go on to the next level.  The number
of a key is the count of bits set before its own.  Keys that were never added get
some number too, so callers compare the key stored under it.
"""

from __future__ import annotations

import numpy as np

from seqroll.llm.hashing import mix

_STEP = 0x9E3779B97F4A7C15


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _STEP & (1 << 64) - 1)
    return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """`keys` are distinct integers from 0 to 2 ** 63 - 1."""
        left = keys.astype(np.uint64)
        self.sizes: list[int] = []
        parts = []
        while len(left):
            size = (2 * len(left) + 63) // 64 * 64
            slots = _slots(left, len(self.sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            self.sizes.append(size)
            parts.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[slots]]
        self.words = np.concatenate([np.empty(0, "<u8"), *parts])
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that was never added gets any number, or 0."""
        keys = keys.astype(np.uint64)
        numbers = np.zeros(len(keys), np.int64)
        left, first = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = _slots(keys[left], level, size) + first
            word, bit = self.words[slots >> 6], np.uint64(1) << (slots & 63).astype(np.uint64)
            found = word & bit != 0
            numbers[left[found]] = (self.before[slots >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[found]
            left, first = left[~found], first + size
        return numbers
