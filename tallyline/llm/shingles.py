"""Sets of hashed word shingles and their MinHash sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyline.llm.words import Texts, mix, slices

SHINGLE_WORDS = 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: all values, and texts.n + 1 positions among them.

    A text with fewer words than width has one shingle, its whole word sequence; a text without
    words has none.
    """
    words = texts.hashes()
    full = words.copy()
    for k in range(1, width):
        n = max(len(words) - k, 0)
        full[:n] = full[:n] * _STEP + words[k:]
    full = mix(full)
    counts = np.diff(texts.word_at)
    at = np.concatenate([[0], np.cumsum(np.where(counts >= width, counts - width + 1, np.minimum(counts, 1)))])
    out = np.empty(at[-1], dtype=np.uint64)
    for i, (begin, n) in enumerate(zip(texts.word_at.tolist(), counts.tolist(), strict=False)):
        if n >= width:
            part = full[begin : begin + n - width + 1]
            part.sort()
            out[at[i] : at[i + 1]] = part
        elif n:
            value = np.uint64(n)
            for word in words[begin : begin + n]:
                value = mix(np.array([value ^ word]))[0]
            out[at[i]] = value
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[at[:-1][np.diff(at) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])
    return out[fresh], kept[at]


class MinHasher:
    """bands x rows minimum hashes of a set; a band's rows are hashed into one bucket key."""

    def __init__(self, bands: int, rows: int, seed: int = 11) -> None:
        self.bands, self.rows = bands, rows
        random = np.random.Generator(np.random.PCG64(seed))
        self.factors = random.integers(0, 1 << 63, (bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.marks = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def minima(self, values: np.ndarray, block: int = 2048) -> np.ndarray:
        """The smallest value of each hash function over a set that isn't empty."""
        best = (values[:block] * self.factors).min(axis=1)
        for low in range(block, len(values), block):
            np.minimum(best, (values[low : low + block] * self.factors).min(axis=1), out=best)
        return best

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """Bucket keys of many sets: (n, bands * rows) minima to (n, bands) keys."""
        parts = minima.reshape(len(minima), self.bands, self.rows)
        key = np.broadcast_to(self.marks, parts.shape[:2]).copy()
        for r in range(self.rows):
            key = mix(key ^ parts[:, :, r])
        return key

    @staticmethod
    def sketch(minima: np.ndarray) -> np.ndarray:
        """One byte of each minimum, enough to tell whether two sets agree there."""
        return (mix(minima) >> np.uint64(56)).astype(np.uint8)


def binary_array(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """An Arrow binary column from one buffer and the positions (in bytes) between its values."""
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def sketch_batches(batches: Iterator[pa.RecordBatch], hasher: MinHasher, width: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, two hashes of the whole set, sketch, bucket keys)."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            values, at = shingle_sets(texts, width)
            sizes = np.diff(at)
            filled = np.flatnonzero(sizes)
            minima = np.zeros((texts.n, hasher.bands * hasher.rows), dtype=np.uint64)
            for i in filled.tolist():
                minima[i] = hasher.minima(values[at[i] : at[i + 1]])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt)))]) for salt in (1, 2)]
            keys = hasher.keys(minima).view(np.int64)
            band_at = np.arange(texts.n + 1, dtype=np.int32) * hasher.bands
            n_minima = minima.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(texts.first, texts.n),
                pa.array(sizes.astype(np.int64)),
                *(pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums),
                binary_array(hasher.sketch(minima).ravel(), np.arange(texts.n + 1) * n_minima),
                pa.ListArray.from_arrays(pa.array(band_at), pa.array(keys.ravel())),
            ], names=["id", "n_shingles", "set_a", "set_b", "sketch", "bands"])


def set_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(text, other columns...) to (the other columns..., the set as packed 64-bit values)."""
    for batch in batches:
        rest = [batch.column(i) for i in range(1, batch.num_columns)]
        for texts in slices(batch.column(0)):
            values, at = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays(
                [c.slice(texts.first, texts.n) for c in rest] + [binary_array(values, at * 8)],
                names=[*batch.schema.names[1:], "shingles"])
