"""Draw the documents of a corpus that look most like a target corpus.

Importance resampling over hashed n-grams (Xie et al., 2023): each n-gram falls into one of a fixed
number of buckets, a bucket's gain says how much more of the target than of the corpus lies in it,
and a document's weight is the mean gain of its n-grams. Weights plus Gumbel noise, highest first,
are a draw without replacement in proportion to exp(weight).

A bucket is the CRC-32 of the n-gram's bytes. No n-gram is ever cut out or hashed by itself: each
document, its words joined by single spaces, is scanned once and the CRC is noted before and after
every word. CRC-32 is linear over GF(2): crc(AB) = shift(crc(A), length of B) xor crc(B), so the CRC of
an n-gram is that of the prefix up to its end, once the prefix before it is shifted and cancelled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import Texts, letter_table, slices
from tallyline.session import work_root
from tallyline.sources.tables import read_table

CRC_POLYNOMIAL = 0xEDB88320
LETTERS_AND_DIGITS = letter_table(b"abcdefghijklmnopqrstuvwxyz0123456789")


@dataclass(frozen=True)
class Draw:
    """buckets: number of n-gram buckets. longest: words of the longest n-gram. scale: gains and noise are whole
    numbers, scale to a natural logarithm. percent: share to draw of the documents with at least least_words."""

    buckets: int = 10_000
    longest: int = 2
    scale: int = 1000
    percent: int = 25
    least_words: int = 20
    seed: int = 7


class CrcShift:
    """What appending n bytes does to a CRC, apart from the bytes themselves."""

    def __init__(self) -> None:
        value = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
        for _ in range(8):
            value = (value >> np.uint32(1)) ^ np.where(value & np.uint32(1), np.uint32(CRC_POLYNOMIAL), np.uint32(0))
        self.doublings = [value]  # [k] shifts by 2^k bytes: a table for each byte of the CRC

    def _apply(self, k: int, crc: np.ndarray) -> np.ndarray:
        table = self.doublings[k]
        return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]

    def __call__(self, crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        out = crc.copy()
        for k in range(int(n_bytes.max(initial=0)).bit_length()):
            if k == len(self.doublings):
                self.doublings.append(self._apply(k - 1, self.doublings[-1]))
            some = np.flatnonzero((n_bytes >> k) & 1)
            out[some] = self._apply(k, out[some])
        return out


def running_crcs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The CRC of each text's words so far, joined by spaces: before each word (with the space) and after it."""
    before, after = [], []
    data = texts.data.tobytes()
    for low, high in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
        crc = 0
        for word in data[low:high].split():
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
    return np.array(before, dtype=np.uint32), np.array(after, dtype=np.uint32)


def ngram_crcs(texts: Texts, longest: int, shift: CrcShift) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to longest: the text that each run of n words is in, and the CRC of its words joined by spaces."""
    before, after = running_crcs(texts)
    text = texts.text_of_word
    length = texts.ends - texts.starts
    end = np.cumsum(length + 1) - 1  # as if all words of the slice were joined by spaces
    for n in range(1, longest + 1):
        first = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :]) if len(text) >= n else np.zeros(0, dtype=int)
        last = first + n - 1
        yield text[first], after[last] ^ shift(before[first], end[last] - end[first] + length[first])


def bucket_batches(batches: Iterator[pa.RecordBatch], draw: Draw) -> Iterator[pa.RecordBatch]:
    """Texts to (bucket, number of n-grams in it), all texts of a task together."""
    shift, total = CrcShift(), np.zeros(draw.buckets, dtype=np.int64)
    for batch in batches:
        for texts in slices(batch.column(0), table=LETTERS_AND_DIGITS):
            for _, crc in ngram_crcs(texts, draw.longest, shift):
                total += np.bincount(crc % draw.buckets, minlength=draw.buckets)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def weight_batches(batches: Iterator[pa.RecordBatch], draw: Draw, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(text, id) to (id, number of words, number of n-grams, weight)."""
    shift = CrcShift()
    for batch in batches:
        for texts in slices(batch.column(0), table=LETTERS_AND_DIGITS):
            n, gain = np.zeros(texts.n, dtype=np.int64), np.zeros(texts.n, dtype=np.int64)
            for text, crc in ngram_crcs(texts, draw.longest, shift):
                n += np.bincount(text, minlength=texts.n)
                sums = np.concatenate([[0], np.cumsum(gains[crc % draw.buckets])])
                at = np.searchsorted(text, np.arange(texts.n + 1))
                gain += sums[at[1:]] - sums[at[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(texts.first, texts.n), pa.array(np.diff(texts.word_at)), pa.array(n), pa.array(gain // np.maximum(n, 1))],
                names=["id", "n_words", "n_features", "weight"])


def bucket_counts(texts: DataFrame, text_column: str, draw: Draw) -> np.ndarray:
    """n-grams of all texts by bucket; as long as there are buckets, whatever the corpus size."""
    found = texts.select(F.col(text_column).cast("string")).mapInArrow(lambda batches: bucket_batches(batches, draw), "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(draw.buckets, dtype=np.int64)
    out[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray, draw: Draw) -> np.ndarray:
    """How much more of the target than of the corpus lies in each bucket, as scaled logarithms of smoothed shares."""
    all_corpus, all_target = int(corpus.sum()) + draw.buckets, int(target.sum()) + draw.buckets
    return np.array([math.floor(draw.scale * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """rows with rank, their place in the whole order, without a task that sees all of them."""
    spread = rows.repartitionByRange(*[F.expr(x) for x in order]).sortWithinPartitions(*[F.expr(x) for x in order]) \
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = {r["part"]: r["n"] for r in spread.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]).tolist()
    return spread.withColumn("rank", F.get(F.lit(before), part.cast("int")) + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_place")


def importance_draw(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    target_text_column: str = "text", draw: Draw = Draw()) -> DataFrame:
    """(id, n_features, weight, score, rank) for each document; rank 1, 2, 3... by falling score for those that are drawn.

    The noise depends on the id alone, so reruns agree; equal scores go by id. A NULL or blank text
    has no n-grams and a weight of 0. NULL ids get one noise and come first among equal scores; rows that repeat an id are ranked one
    by one. An empty target gives weights that favour rare n-grams; empty documents give an empty result.
    """
    work_root(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, text_column, draw), bucket_counts(target, target_text_column, draw), draw)
    kind = documents.schema[id_column].dataType.simpleString()
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    weighed = documents.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id")) \
        .mapInArrow(lambda batches: weight_batches(batches, draw, gains), f"id {kind}, n_words long, n_features long, weight long") \
        .withColumn("score", F.col("weight") + F.floor(-draw.scale * F.log(-F.log((noise + 0.5) / 4294967296)))) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    enough = F.col("n_words") >= draw.least_words
    wanted = weighed.where(enough).count() * draw.percent // 100
    drawn = ranked(weighed.where(enough), ["-score", "id", "row"])
    return drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))) \
        .unionByName(weighed.where(~enough).withColumn("rank", F.lit(None).cast("long"))) \
        .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their n-grams look like those of the benchmark; the others without rank."""
    return importance_draw(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
