"""Benchmark items hidden in a corpus, found by edit distance over words.

The CGK embedding (Chakraborty, Goldenberg, Koucky, 2016) walks through a word sequence: each step
outputs the current word, and a random bit that depends on step and word says whether to move on.
Two sequences a few edits apart fall back into step, so their outputs differ in few places, and
sampling the same few outputs of both gives a bucket key that they often share. Repeating this
with new walks reaches the wanted recall.

Windows as long as the items start at every word of every text. Before walking, a window must
pass a count that no true match fails: d edits destroy at most 2d of an item's word pairs, so
enough known pairs must be there. Only windows that then share a key with an item are sent on,
and each is verified by its exact edit distance to that item.

Items of a few words are like too much by chance; they are found word for word only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.shingles import binary_array
from tallyline.llm.words import mix, slices
from tallyline.sources.tables import read_table

_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Search:
    """percent: least similarity, 100 - 100 * edits / item words. least_words: shorter items
    must occur unchanged. recall: wanted share of matches at that similarity, when two
    walks agree in a share of agreement of their steps and samples of them form a key. table_bits: size
    of the two tables of known pairs and keys that every task gets, 2^table_bits entries each; with far
    more items they fill up, which costs time but no match."""

    percent: int = 80
    least_words: int = 8
    recall: float = 0.99
    agreement: float = 0.5
    samples: int = 2
    table_bits: int = 22
    seed: int = 5

    @property
    def repeats(self) -> int:
        return math.ceil(math.log(1 - self.recall) / math.log(1 - self.agreement**self.samples))

    def edits(self, words: int) -> int:
        return words * (100 - self.percent) // 100

    def size_class(self, words: int) -> tuple[int, int]:
        """The shortest and longest item lengths that are searched together with this one."""
        low = self.least_words
        while (high := max(low, low * 5 // 4 - 1)) < words:
            low = high + 1
        return low, high


def walk_keys(windows: np.ndarray, words: int, search: Search) -> np.ndarray:
    """(n, width) word hashes, 0 past the end, to (n, repeats) bucket keys from about the first words of each."""
    n, width = windows.shape
    random = np.random.Generator(np.random.PCG64([search.seed, words]))
    steps = 2 * words
    rows = np.arange(n)
    keys = np.empty((n, search.repeats), dtype=np.uint64)
    for r in range(search.repeats):
        sampled = set(random.choice(steps, min(search.samples, steps), replace=False).tolist())
        key = np.full(n, (words << 8) + r, dtype=np.uint64)
        at = np.zeros(n, dtype=np.int64)
        for step in range(max(sampled) + 1):
            if step % 64 == 0:
                bits = mix(windows ^ np.uint64((r << 20) + step + 1))
            if step in sampled:
                key = mix(key ^ windows[rows, at])
            at += ((bits[rows, at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
            np.minimum(at, width - 1, out=at)
        keys[:, r] = key
    return keys


def least_edits(items: np.ndarray, lengths: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Edits between each item (padded with 0) and the part of its region that is most like it."""
    n, width = regions.shape
    column = np.arange(width + 1)
    row = np.zeros((n, width + 1), dtype=np.int64)  # a match may begin anywhere
    best = np.zeros(n, dtype=np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (items[:, i : i + 1] != regions), out=new[:, 1:])
        row = np.minimum.accumulate(new - column, axis=1) + column
        best = np.where(lengths == i + 1, row.min(axis=1), best)
    return best


def _slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (values >> np.uint64(64 - bits)).astype(np.int64)


def item_batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """(item id, text) to (item id, its word hashes, hashes of its word pairs, bucket keys, size class)."""
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for texts in slices(batch.column(1)):
            words = texts.hashes()
            for i in range(texts.n):
                item = words[texts.word_at[i] : texts.word_at[i + 1]]
                if len(item) >= search.least_words:
                    low, high = search.size_class(len(item))
                    padded = np.zeros((1, high + search.edits(high)), dtype=np.uint64)
                    padded[0, : len(item)] = item
                    pairs = mix(item[:-1] * _PAIR + item[1:])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[texts.first + i]], type=pa.int64()), pa.array([item.tobytes()]),
                        *(pa.array([x.view(np.int64)], type=pa.list_(pa.int64())) for x in (pairs, walk_keys(padded, low, search)[0])),
                        pa.array([low], type=pa.int32())], names=["item_id", "item", "pairs", "keys", "low"])


def sequence_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the words from each place on, as many as length."""
    n = max(len(words) - length + 1, 0)
    key = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        key = mix(key ^ words[k : k + n])
    return key


def short_item_batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """(item id, text) to (item id, hash of all words, number of words) of the items under the least length."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            words, sizes = texts.hashes(), np.diff(texts.word_at)
            for length in range(1, search.least_words):
                some = np.flatnonzero(sizes == length)
                if len(some):
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(some + texts.first)), pa.array(sequence_keys(words, length)[texts.word_at[some]].view(np.int64)),
                        pa.array(np.full(len(some), length, dtype=np.int32))], names=["item_id", "v", "low"])


def sequence_batches(batches: Iterator[pa.RecordBatch], search: Search, lengths: list[int], table) -> Iterator[pa.RecordBatch]:
    """(document id, text) to (document id, first word, hash) of the word sequences that may be a short item."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            words, text = texts.hashes(), texts.text_of_word
            for length in lengths:
                key = sequence_keys(words, length)
                at = np.flatnonzero((table.value[_slots(key, search.table_bits)] > 0) & (text[: len(key)] == text[length - 1 :][: len(key)]))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[at] + texts.first)), pa.array(at - texts.word_at[text[at]]), pa.array(key[at].view(np.int64))],
                    names=["id", "first_word", "v"])


def window_batches(batches: Iterator[pa.RecordBatch], search: Search, classes: list[int], pair_table, key_table) -> Iterator[pa.RecordBatch]:
    """(document id, text) to (document id, first word, region of word hashes, key) for each window
    that has enough known word pairs and shares a key with an item."""
    known_pairs, known_keys = pair_table.value, key_table.value
    for batch in batches:
        for texts in slices(batch.column(1)):
            words = texts.hashes()
            if len(words) < 2:
                continue
            pairs = mix(words[:-1] * _PAIR + words[1:])
            held = np.concatenate([known_pairs[_slots(pairs, search.table_bits)], np.zeros(1, dtype=np.uint32)])
            held[texts.word_at[1:][texts.word_at[1:] > 0] - 1] = 0
            last = np.repeat(texts.word_at[1:], np.diff(texts.word_at))
            for k, low in enumerate(classes):
                known = (held >> np.uint32(k % 32)).astype(np.uint8) & np.uint8(1)
                _, high = search.size_class(low)
                edits = search.edits(high)
                need = max(1, low - 1 - 2 * edits)
                seen = np.concatenate([[0], np.cumsum(known, dtype=np.int32), np.full(low + edits, known.sum(), dtype=np.int32)])
                starts = np.flatnonzero(seen[low + edits : low + edits + len(words)] - seen[: len(words)] >= need)
                for begin in range(0, len(starts), 16384):
                    yield _windows(batch.column(0), texts, words, last, starts[begin : begin + 16384], low, high, edits, search, known_keys)


def _windows(ids: pa.Array, texts, words, last, starts, low, high, edits, search, known_keys) -> pa.RecordBatch:
    def cut(first: np.ndarray, width: int) -> np.ndarray:
        at = first[:, None] + np.arange(width)
        return np.where(at < last[starts][:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))

    keys = walk_keys(cut(starts, high + edits), low, search)
    window, which = np.nonzero(known_keys[_slots(keys, search.table_bits)])
    text = np.searchsorted(texts.word_at, starts, side="right") - 1
    # Shifted windows share keys with the same item. Of those that begin within a few words and have a key, the one
    # with most keys goes on, with a region that holds what any of them could match.
    shift = (starts - texts.word_at[text]) % (edits + 1)
    place = starts - shift
    shared = np.bincount(window, minlength=len(starts))[window]
    order = np.lexsort((-shared, keys[window, which], place[window]))
    window, which = window[order], which[order]
    first = np.ones(len(window), dtype=bool)
    first[1:] = (place[window[1:]] != place[window[:-1]]) | (keys[window[1:], which[1:]] != keys[window[:-1], which[:-1]])
    window, which = window[first], which[first]
    before = np.maximum(place - edits, texts.word_at[text])
    regions = cut(before, high + 4 * edits)[window]
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(texts.first + text[window])), pa.array((starts - texts.word_at[text])[window]),
        binary_array(regions.ravel(), np.arange(len(window) + 1) * regions.shape[1] * 8),
        pa.array(keys[window, which].view(np.int64))], names=["id", "first_word", "region", "key"])


def verified_batches(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    """(document id, first word, item id, item, region) to (document id, item id, first word, item words, edits) of true matches."""
    for batch in batches:
        items = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(3)]
        regions = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(4)]
        for low in range(0, len(items), 2048):
            part, near = items[low : low + 2048], regions[low : low + 2048]
            lengths = np.array([len(x) for x in part])
            a = np.zeros((len(part), lengths.max()), dtype=np.uint64)
            b = np.zeros((len(part), max(len(x) for x in near)), dtype=np.uint64)
            for i, (x, y) in enumerate(zip(part, near, strict=True)):
                a[i, : len(x)], b[i, : len(y)] = x, y
            edits = least_edits(a, lengths, b)
            true = pa.array(np.flatnonzero(100 * edits <= (100 - search.percent) * lengths) + low)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).take(true) for k in (0, 2, 1)] + [pa.array(x[true.to_numpy() - low]) for x in (lengths, edits)],
                names=["id", "item_id", "first_word", "item_words", "edits"])


def _table(spark: SparkSession, values: DataFrame, classes: list[int], bits: int):
    """Broadcast table of the hashes in v: a bit for each size class that has it (32 bits, shared by later
    classes). It has 2^bits entries however many values there are."""
    slot = F.shiftrightunsigned(F.col("v"), 64 - bits)
    found = values.groupBy(slot.alias("slot")).agg(F.collect_set("low").alias("low")).toPandas()
    table = np.zeros(1 << bits, dtype=np.uint32)
    table[found["slot"].to_numpy(dtype=np.int64)] = [sum({1 << classes.index(x) % 32 for x in low}) for low in found["low"]]
    return spark.sparkContext.broadcast(table)


def _short_matches(documents: DataFrame, benchmark: DataFrame, search: Search) -> DataFrame | None:
    """The matches of items under the least length; None without such items."""
    items = benchmark.mapInArrow(lambda batches: short_item_batches(batches, search), "item_id long, v long, low int").checkpoint()
    lengths = sorted(r.low for r in items.select("low").distinct().collect())
    if not lengths:
        return None
    table = _table(documents.sparkSession, items, lengths, search.table_bits)
    found = documents.mapInArrow(lambda batches: sequence_batches(batches, search, lengths, table), "id long, first_word long, v long")
    return found.groupBy("id", "v").agg(F.min("first_word").alias("first_word")).join(items, "v").select(
        "id", "item_id", "first_word", F.col("low").cast("long").alias("item_words"), F.lit(0).cast("long").alias("edits"))


def contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text_column: str = "text", search: Search = Search()) -> DataFrame:
    """(id, item_id, first_word, item_words, edits): one row for each document and benchmark item that
    it holds, at the place with the fewest edits.

    Words are compared without regard to case or line breaks. Items under the least length must
    occur word for word. NULL texts match nothing; NULL ids are reported as they are. Rows that repeat an id count as one
    document. Without items or documents the result is empty.
    """
    spark = documents.sparkSession
    benchmark = benchmark.select(F.col(item_column).cast("long"), F.col(item_text_column).cast("string"))
    documents = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    items = benchmark.mapInArrow(
        lambda batches: item_batches(batches, search),
        "item_id long, item binary, pairs array<long>, keys array<long>, low int").checkpoint()
    classes = sorted(r.low for r in items.select("low").distinct().collect())
    pairs = _table(spark, items.select(F.explode("pairs").alias("v"), "low"), classes, search.table_bits)
    keys = _table(spark, items.select(F.explode("keys").alias("v"), "low"), classes, search.table_bits)
    windows = documents.mapInArrow(
        lambda batches: window_batches(batches, search, classes, pairs, keys),
        "id long, first_word long, region binary, key long")
    candidates = windows.join(items.select("item_id", "item", F.explode("keys").alias("key")), "key") \
        .groupBy("id", "first_word", "item_id").agg(F.any_value("item").alias("item"), F.any_value("region").alias("region"))
    matches = candidates.select("id", "first_word", "item_id", "item", "region").mapInArrow(
        lambda batches: verified_batches(batches, search),
        "id long, item_id long, first_word long, item_words long, edits long")
    short = _short_matches(documents, benchmark, search)
    if short is not None:
        matches = matches.unionByName(short)
    best = F.min(F.struct("edits", "first_word", "item_words"))
    return matches.groupBy("id", "item_id").agg(best.alias("m")).select(
        F.col("id").alias(id_column), "item_id", "m.first_word", "m.item_words", "m.edits")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", telling_words: int = 5,
                      search: Search = Search()) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay. Each row is judged by its own text, whatever its id.

    Items of fewer than telling_words words occur in any text by chance and cost no document its place; contaminated() reports them.
    """
    text_hash = F.xxhash64(documents[text_column].cast("string"))
    hashed = documents.select(text_hash.alias("_held"), text_column)
    found = contaminated(hashed, benchmark, "_held", text_column, search=search).where(F.col("item_words") >= telling_words) \
        .select("_held").distinct()
    return documents.join(found, text_hash == F.col("_held"), "left_anti")


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or with up to a fifth of its words changed."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
