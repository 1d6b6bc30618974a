"""Words of many texts at once, found and hashed on the byte buffers that Spark hands to Python.

A word is a run of characters other than space and the control characters 9 to 13. All of these are
single bytes in UTF-8, so a batch of texts is split without decoding it. Nothing here loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _CODES[_LOWER]
_SECOND_CODES = np.random.Generator(np.random.PCG64(20240301)).integers(0, 1 << 63, 256, dtype=np.uint64)[_LOWER] * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown when a longer slice comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down


_POWER_TABLE = _PowerTable()


@dataclass
class Texts:
    """Some consecutive texts: their bytes, where each begins and ends, and their words.

    first: index of the first text in the batch. offsets: len(texts) + 1 positions in data.
    starts, ends: positions of each word in data. word_at: len(texts) + 1 positions in starts.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_at: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.word_at))

    def hashes(self, lower: bool = True, second: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with lower, A-Z count as a-z. second: another hash, independent of the first."""
        codes = _SECOND_CODES if second else _LOWER_CODES if lower else _CODES
        out = np.empty(len(self.starts), dtype=np.uint64)
        low = 0
        while low < len(out):  # a stretch of words at a time: the sums take 24 times the bytes that they cover
            begin = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.ends, begin + HASH_BYTES, side="right")))
            starts, ends = self.starts[low:high] - begin, self.ends[low:high] - begin
            up, down = _POWER_TABLE.reach(int(ends[-1]) + 1)
            sums = np.zeros(len(up), dtype=np.uint64)
            np.cumsum(codes[self.data[begin : begin + ends[-1]]] * up[:-1], out=sums[1:])
            out[low:high] = mix((sums[ends] - sums[starts]) * down[starts])
            low = high
        return out


def split_words(data: np.ndarray, offsets: np.ndarray, first: int = 0) -> Texts:
    """Find the words of texts that lie one after another in data."""
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[offsets] = True  # a word never runs on into the next text
    at = np.flatnonzero(edge)
    runs = solid[at[:-1]] if len(data) else np.zeros(0, dtype=bool)
    starts, ends = at[:-1][runs], at[1:][runs]
    return Texts(first, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def letter_table(kept: bytes) -> np.ndarray:
    """A byte table that lower-cases A-Z and turns ASCII characters into spaces, but for those in kept (in lower case)."""
    table = _LOWER.astype(np.uint8)
    table[:128][~np.isin(table[:128], list(kept))] = 32
    return table


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, table: np.ndarray | None = None) -> Iterator[Texts]:
    """The texts of an Arrow column in slices of about slice_bytes; NULL counts as an empty text. table: replaces
    each byte before words are looked for."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    n = len(column)
    if not n:
        return
    at = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + slice_bytes, side="right")) - 1)
        part = raw[at[low] : at[high]]
        yield split_words(part if table is None else table[part], at[low : high + 1] - at[low], low)
        low = high
