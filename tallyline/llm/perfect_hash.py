"""Minimal perfect hash functions over 128-bit keys, for whole arrays at once.

Built in levels (Limasset et al., 2017): every key left over picks a bit of the level, keys that are
alone on theirs stay, the others go on to the next level. A key's number is the rank of its bit among all
set bits, so n keys get the numbers 0 to n - 1 and the function takes about 5 bits a key. Any other key may land on a
set bit too; the keys are stored by number to tell them apart.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np

from tallyline.llm.words import mix

ROOM = 2  # bits of a level for each key that reaches it


def _bit(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    spread = mix(first ^ mix(second + np.uint64(level)))
    return (((spread >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)


@dataclass
class PerfectHash:
    """levels: their sizes in bits. words, before: the bits of all levels and the set bits before each 64 of them.
    first, second: the halves of each key by its number."""

    levels: list[int]
    words: np.ndarray
    before: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        """A function over distinct keys, at most 2^31 of them."""
        levels, alone, left = [], [], np.arange(len(first))
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            at = _bit(first[left], second[left], len(levels), size)
            once = np.bincount(at, minlength=size) == 1
            levels.append(size)
            alone.append(once)
            left = left[~once[at]]
            if len(levels) > 200:
                raise ValueError("keys must be distinct")
        words = np.packbits(np.concatenate([*alone, np.zeros(0, dtype=bool)]), bitorder="little").view(np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int32)])
        out = cls(levels, words, before, first, second)
        number = out._candidates(first, second)
        out.first, out.second = np.empty_like(first), np.empty_like(second)
        out.first[number], out.second[number] = first, second
        return out

    def __len__(self) -> int:
        return len(self.first)

    def _candidates(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.full(len(first), -1, dtype=np.int64)
        left, offset = np.arange(len(first)), 0
        for level, size in enumerate(self.levels):
            at = _bit(first[left], second[left], level, size) + offset
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(lower)
            left, offset = left[~hit], offset + size
        return out

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that the function wasn't built from."""
        number = self._candidates(first, second)
        known = np.flatnonzero(number >= 0)
        same = (self.first[number[known]] == first[known]) & (self.second[number[known]] == second[known])
        number[known[~same]] = -1
        return number

    def pack(self) -> bytes:
        return pickle.dumps(vars(self))

    @staticmethod
    def unpack(packed: bytes) -> PerfectHash:
        return PerfectHash(**pickle.loads(packed))
