"""A minimal perfect hash function for 128-bit keys, using about 3.3 bits per key.

Implemented as a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing
for massive key sets", 2017). Each key is assigned to the first level where it has no collision, and
its slot is the rank of its bit, i.e. the number of preceding set bits.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from edgemate.llm.arrays import mix64, sizes_to_offsets

_BITS_PER_KEY = 2


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to 0..n-1. Each key is a row of two uint64 values."""

    level_bits: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from ``keys``, which must be distinct."""
        levels = []
        while len(keys) or not levels:
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls([len(level) for level in levels], words)

    @cached_property
    def _bits_before_word(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_bits):
            word, bit = np.divmod(
                level_start + _positions(keys[unresolved], level, size), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self.words[word] & bit_mask) != 0
            rank = self._bits_before_word[word] + np.bitwise_count(
                self.words[word] & (bit_mask - 1)
            )
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
            level_start = level_start + size
        return slots
