"""A minimal perfect hash over 64-bit keys, built and probed with numpy.

Keys are placed in levels of bit arrays. A key stays at the first level where
no other key shares its position; the number of set bits before that position
is its index. It takes about four bits a key and stores no keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventlens.llm.text import mix

_LEVELS = 64
_ROOM = 2


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x632BE5AB)) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    sizes: tuple[int, ...]
    words: np.ndarray   # the bit arrays of all levels, one after another
    before: np.ndarray  # set bits before each word

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels = [], []
        while len(keys):
            if len(sizes) == _LEVELS:
                raise ValueError("keys must be distinct")
            size = -(-max(64, _ROOM * len(keys)) // 64) * 64
            at = _position(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at]]
        words = np.concatenate([*levels, np.zeros(1, np.uint64)])
        counts = np.bitwise_count(words).astype(np.int64)
        return PerfectHash(tuple(sizes), words, (np.cumsum(counts) - counts).astype(np.uint32))

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index from 0; any index or -1 for a key never built in."""
        out = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = _position(keys[left], level, size) + start
            bit = np.uint64(1) << (at & 63).astype(np.uint64)
            word = self.words[at >> 6]
            hit = (word & bit) != 0
            inside = np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            out[left[hit]] = self.before[at[hit] >> 6] + inside
            left, start = left[~hit], start + size
        return out
