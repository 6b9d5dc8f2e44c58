"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tablelearn.llm.words import splitmix64

# Bits allocated per unassigned key at each level. All levels together use about 3.3 bits per key.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known 128-bit keys one-to-one onto slots 0 to n - 1, without storing the keys.

    A key sets a bit at the first level where it has no collision, and its slot is that bit's rank
    (the number of set bits before it). Each key is a row of two unsigned 64-bit integers.
    """

    bits: np.ndarray
    level_sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("The keys of a perfect hash must be distinct")
            size = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            bits.view("<u8"), np.array([len(level) for level in levels], np.int64)
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to the slot of an arbitrary known key."""
        slots = np.full(len(keys), -1)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_idx, bit_idx = np.divmod(
                level_offset + _hash_positions(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            ranks = self._bits_before[word_idx[is_set]] + np.bitwise_count(
                prefix_bits[is_set]
            )
            slots[pending[is_set]] = ranks - 1
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.bits).astype(np.int64)
        return np.cumsum(counts) - counts


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(keys[:, 0] + splitmix64(keys[:, 1] + level)) % size).astype(
        np.int64
    )
