"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1 using under four bits per key.

Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one key. Colliding keys move to
the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset, Rizk, Chikhi and
Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

_BITS_PER_KEY = 2

# SplitMix64 constants: the increment and the (shift, multiplier) pair for each round.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def _level_bits(num_keys: int) -> int:
    return -(-_BITS_PER_KEY * num_keys // 64) * 64


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = keys.astype(np.uint64) + np.uint64(
        _SPLITMIX_INCREMENT * (level + 1) % 2**64
    )
    for shift, multiplier in _SPLITMIX_ROUNDS:
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return (hashes % np.uint64(num_bits)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as the concatenated bit arrays of all levels in 64-bit `words`."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the distinct values in an array of 64-bit keys."""
        keys = np.unique(keys)
        levels = [np.empty(0, bool)]
        while len(keys):
            num_bits = _level_bits(len(keys))
            positions = _hash_to_bit_positions(keys, len(levels) - 1, num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(np.packbits(np.concatenate(levels), bitorder="little").view("<u8"))

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.concatenate(
            ([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        )

    def __len__(self) -> int:
        return int(self._ranks[-1])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or a known key's slot, so callers must verify the match."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        first_word = 0
        for level in count():
            num_bits = _level_bits(len(self) - int(self._ranks[first_word]))
            if not num_bits or not len(pending):
                return slots
            word, bit = np.divmod(
                _hash_to_bit_positions(keys[pending], level, num_bits)
                + 64 * first_word,
                64,
            )
            prefix_bits = self.words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >= 2**63
            slots[pending[is_set]] = (
                self._ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            first_word = first_word + num_bits // 64
