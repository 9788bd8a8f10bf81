"""A minimal perfect hash for 128-bit keys, implemented as a cascade of bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from liftwatch.llm.words import counts_to_offsets, mix_bits

# Bits allocated per remaining key at each level. The total across all levels is about 3.3 bits per key.
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys, each a row of two uint64 values, to unique slots from ``0`` to ``n - 1``.

    Each key sets the bit it hashes to in the first level where it has no collision. Its slot is the
    rank of that bit: the number of set bits before it.
    """

    level_sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        keys, levels = np.unique(keys, axis=0), []
        while len(keys) or not levels:
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels]), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(counts_to_offsets(self.level_sizes), self.level_sizes)
        ):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                start + _hash_to_slots(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._ranks[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots

    @cached_property
    def _ranks(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self.bits))


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_bits(keys[:, 0] ^ mix_bits(keys[:, 1] + level)) % int(size)).astype(
        np.int64
    )
