"""A minimal perfect hash: distinct 64-bit keys to the places 0 to n - 1, with no place left empty.

Keys are thrown into an array of bits. Those that fall alone set their bit;
the others go on to the next, smaller array. A key's place is the number of
bits set before its own. The keys themselves are kept in this order, so that
a key outside the set is told apart from one inside.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ABSENT = -1


def _throw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """A bit of the level's array for each key, by mixing all bits of the key."""
    x = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    words: np.ndarray  # the bits of all levels
    before: np.ndarray  # bits set before each word
    levels: list[tuple[int, int]]  # first bit and size of each level
    keys: np.ndarray  # by place

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct ``keys``."""
        rest, levels, bits, start = keys, [], [], 0
        while len(rest):
            size = 64 * (1 + 2 * len(rest) // 64)
            at = _throw(rest, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            levels.append((start, size))
            rest, start = rest[~alone[at]], start + size
        flat = np.concatenate(bits) if bits else np.zeros(64, bool)
        words = np.packbits(flat, bitorder="little").view("<u8")
        set_bits = np.bitwise_count(words).astype(np.int64)
        made = cls(words, np.cumsum(set_bits) - set_bits, levels, np.empty(0, np.int64))
        ordered = np.empty(len(keys), np.int64)
        ordered[made._places(keys)] = keys
        made.keys = ordered
        return made

    def _places(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), ABSENT, np.int64)
        open_ = np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            bit = start + _throw(keys[open_], level, size)
            word, offset = bit >> 6, (bit & 63).astype(np.uint64)
            here = (self.words[word] >> offset) & np.uint64(1) == 1
            word, below = word[here], (np.uint64(1) << offset[here]) - np.uint64(1)
            out[open_[here]] = self.before[word] + np.bitwise_count(self.words[word] & below)
            open_ = open_[~here]
        return out

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, ``ABSENT`` for keys outside the set."""
        out = self._places(keys)
        known = out >= 0
        known[known] = self.keys[out[known]] == keys[known]
        return np.where(known, out, ABSENT)
