"""A minimal perfect hash of 64-bit keys (BBHash; Limasset et al., 2017), for use inside tasks.

Each level is a bit array. A key that has a position of a level to itself sets that bit, and the keys that
collide go on to the next level. The slot of a key is the number of set bits before its own, so ``n`` keys
get the slots 0 to ``n - 1`` from about five bits each.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import MULTIPLIER, sizes_to_offsets

# A level has this many bits for each key that reaches it.
_BITS_PER_KEY = 4


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    mixed = keys.view(np.uint64) + np.uint64(int(MULTIPLIER) * (level + 1) % 2**64)
    for _ in range(2):
        mixed = (mixed ^ mixed >> np.uint64(32)) * MULTIPLIER
    return ((mixed >> np.uint64(32)) * np.uint64(64 * n_words) >> np.uint64(32)).view(
        np.int64
    )


class PerfectHash(NamedTuple):
    """The bits of all levels end to end, as 64-bit ``words``, and the number of words in each level."""

    words: np.ndarray
    level_words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash of distinct keys. Their order does not matter."""
        levels = []
        while len(keys) or not levels:
            n_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_single = np.bincount(positions, minlength=64 * n_words) == 1
            if not is_single.any() and len(np.unique(keys)) < len(keys):
                raise ValueError("keys must be distinct")
            levels.append(np.packbits(is_single, bitorder="little").view("<i8"))
            keys = keys[~is_single[positions]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. A key that the hash was not built from gets -1 or the slot of another."""
        words = self.words.view(np.uint64)
        set_before = sizes_to_offsets(np.bitwise_count(words))
        first_words = sizes_to_offsets(self.level_words)
        slots = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for level, n_words in enumerate(self.level_words.tolist()):
            positions = _bit_positions(keys[waiting], level, n_words)
            word = first_words[level] + (positions >> 6)
            up_to_own = words[word] << (63 - (positions & 63)).view(np.uint64)
            is_set = up_to_own.view(np.int64) < 0
            slots[waiting[is_set]] = (
                set_before[word] + np.bitwise_count(up_to_own) - 1
            )[is_set]
            waiting = waiting[~is_set]
        return slots

    def verified_slots(self, keys: np.ndarray, keys_by_slot: np.ndarray) -> np.ndarray:
        """Like ``slots``, but raises ``KeyError`` unless every slot holds the very key that led to it."""
        slots = self.slots(keys)
        if (slots < 0).any() or (keys_by_slot[slots] != keys).any():
            raise KeyError("a key is not among those that the hash was built from")
        return slots
