"""A minimal perfect hash function built from cascading bit arrays (Limasset et al., 2017).

Each level has two bits per remaining key. A key that hashes to a bit without a collision sets it,
and colliding keys move to the next level. A key's slot is the rank of its bit (the number of set
bits before it), so n keys map to slots 0 to n - 1. This takes about 3.3 bits per key and 1.6 probes
per lookup.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from isohyet.llm.ragged import lengths_to_offsets, mix64


def _hash_to_bit_index(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    salt = mix64(np.array([level + 1], np.uint64))
    return (mix64(keys ^ salt) % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    level_words: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over unsigned 64-bit keys, ignoring duplicates."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_words = len(keys) // 32 + 1
            bit_indices = _hash_to_bit_index(keys, len(levels), n_words)
            is_unique = np.bincount(bit_indices, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bit_indices]]
        sizes = np.array([len(level) for level in levels], "<u8")
        return cls(sizes, np.concatenate([np.empty(0, "<u8"), *levels]))

    @classmethod
    def from_bytes(cls, content: bytes) -> "PerfectHash":
        words = np.frombuffer(content, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialise the level count, level sizes and bit arrays as 64-bit words."""
        header = len(self.level_words).to_bytes(8, "little")
        return header + self.level_words.tobytes() + self.bits.tobytes()

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word, shift = np.divmod(
                _hash_to_bit_index(keys[pending], level, n_words) + 64 * level_offset,
                64,
            )
            mask = np.uint64(1) << shift.astype(np.uint64)
            is_set = self.bits[word] & mask != 0
            rank = self._set_before[word] + np.bitwise_count(
                self.bits[word] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
            if not len(pending):
                break
        return slots
