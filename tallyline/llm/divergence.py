"""How much the sources of a language differ in their vocabulary, counted exactly.

1. The terms of each language that enough of its documents hold are found by an exact count.
2. They are dealt into shards, and each shard gets a minimal perfect hash function. The functions go to all
   tasks, which read the texts again and count every term of a source in a slot of its own: plain
   arrays instead of dictionaries of strings. Stored keys keep other words out.
3. Counts meet by blocks of slots, where all sources of a language are compared at once.

Functions for more than round_terms terms don't go out together; the texts are then read once for each
such part of the vocabulary, so the broadcast keeps its size whatever the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.perfect_hash import PerfectHash
from tallyline.llm.shingles import binary_array
from tallyline.llm.words import letter_table, slices
from tallyline.session import work_root
from tallyline.sources.tables import read_table

LETTERS = letter_table(b"abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Audit:
    """least_documents: documents of its language that a term must be in. best: terms listed for each source.
    shard_terms: about how many terms a perfect hash function covers. round_terms: terms that are broadcast at
    once, of about 17 bytes each. block: most slots that are compared at once. held_terms, held_slots: how much a task
    gathers before it passes its counts on."""

    least_documents: int = 3
    best: int = 200
    shard_terms: int = 1 << 16
    round_terms: int = 1 << 23
    block: int = 4096
    held_terms: int = 1 << 19
    held_slots: int = 1 << 25


def term_batches(batches: Iterator[pa.RecordBatch], audit: Audit) -> Iterator[pa.RecordBatch]:
    """(text, language) to (language, term, number of texts with it), each text counted for a term once."""
    held: dict[str, Counter] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for lang, terms in held.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang]).take(pa.array(np.zeros(len(terms), dtype=np.int32))), pa.array(list(terms), type=pa.binary()).cast(pa.string()),
                pa.array(list(terms.values()), type=pa.int64())], names=["lang", "term", "n"])
        held.clear()

    for batch in batches:
        langs = batch.column(1).to_pylist()
        for texts in slices(batch.column(0), table=LETTERS):
            data, at = texts.data.tobytes(), texts.offsets.tolist()
            for i in range(texts.n):
                held.setdefault(langs[texts.first + i], Counter()).update(set(data[at[i] : at[i + 1]].split()))
            if sum(map(len, held.values())) > audit.held_terms:
                yield from out()
    yield from out()


def _shard(first: np.ndarray, bits: int) -> np.ndarray:
    return (first >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(first), dtype=np.int32)


def shard_batches(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """(term, language) to (language, term, shard)."""
    for batch in batches:
        for terms in slices(batch.column(0)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(terms.first, terms.n) for k in (1, 0)] + [pa.array(_shard(terms.hashes(), bits))], names=["lang", "term", "shard"])


def function_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, shard, terms) to (language, shard, number of terms, terms by their number, perfect hash function)."""
    for batch in batches:
        for i in range(batch.num_rows):
            terms = batch.column(2)[i].values
            words = next(slices(terms, slice_bytes=terms.nbytes + 1))
            keys = words.hashes(), words.hashes(second=True)
            function = PerfectHash.build(*keys)
            order = np.argsort(function.find(*keys))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), pa.array([len(terms)], type=pa.int64()),
                pa.array([terms.take(pa.array(order))], type=pa.list_(pa.string())), pa.array([function.pack()])],
                names=["lang", "shard", "n", "terms", "function"])


class Slots:
    """Finds the slot of each word of a language, -1 for words without one. functions: (shard, first slot, packed function)."""

    def __init__(self, bits: int, functions: list[tuple[int, int, bytes]]) -> None:
        self.bits = bits
        self.functions = {shard: (begin, PerfectHash.unpack(packed)) for shard, begin, packed in functions}
        self.first = min(begin for begin, _ in self.functions.values())
        self.end = max(begin + len(f) for begin, f in self.functions.values())

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.full(len(first), -1, dtype=np.int64)
        shard = _shard(first, self.bits)
        order = np.argsort(shard, kind="stable")
        at = np.searchsorted(shard[order], np.arange((1 << self.bits) + 1))
        for k, (begin, function) in self.functions.items():
            own = order[at[k] : at[k + 1]]
            number = function.find(first[own], second[own])
            out[own] = np.where(number >= 0, number + begin, -1)
        return out


def count_batches(batches: Iterator[pa.RecordBatch], functions, bits: int, block: int, audit: Audit) -> Iterator[pa.RecordBatch]:
    """(text, language, source) to (language, source, block, slots, counts, their sum): how often the source has the terms in a block of slots."""
    slots = {lang: Slots(bits, own) for lang, own in functions.value.items()}
    held: dict[tuple[str, str], np.ndarray] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            some = np.flatnonzero(counts)
            values, some = counts[some], some + slots[lang].first
            blocks, at = np.unique(some // block, return_index=True)
            at = np.append(at, len(some))
            same = pa.array(np.zeros(len(blocks), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang]).take(same), pa.array([source]).take(same), pa.array(blocks),
                binary_array((some % block).astype(np.int32), at * 4), binary_array(values, at * 4),
                pa.array(np.add.reduceat(values, at[:-1], dtype=np.int64) if len(some) else np.zeros(0, dtype=np.int64))],
                names=["lang", "source", "block", "slots", "counts", "total"])
        held.clear()

    for batch in batches:
        groups = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True))
        for texts in slices(batch.column(0), 1 << 20, LETTERS):
            keys, text = (texts.hashes(), texts.hashes(second=True)), texts.text_of_word
            number = {group: i for i, group in enumerate(dict.fromkeys(groups[texts.first : texts.first + texts.n]))}
            group = np.array([number[g] for g in groups[texts.first : texts.first + texts.n]])[text]
            order = np.argsort(group, kind="stable")
            at = np.searchsorted(group[order], np.arange(len(number) + 1))
            for (lang, source), i in number.items():
                if lang in slots:
                    own = order[at[i] : at[i + 1]]
                    found = slots[lang].find(keys[0][own], keys[1][own])
                    counts = held.setdefault((lang, source), np.zeros(slots[lang].end - slots[lang].first, dtype=np.uint32))
                    np.add.at(counts, found[found >= 0] - slots[lang].first, 1)
            if sum(map(len, held.values())) > audit.held_slots:
                yield from out()
    yield from out()


def shares(counts: np.ndarray, all_terms: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / all_terms) for counts under all_terms, three digits at a time so that nothing overflows."""
    out, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, all_terms)
        out = out * 1000 + digits
    return out + 1


def _gaps(of: np.ndarray, others: np.ndarray) -> np.ndarray:
    gap = of - others
    return gap * gap // others


class Comparison:
    """The sources of one language: sums of their gaps to each other, and the best terms so far of each."""

    def __init__(self, sources: dict[str, int], n_terms: int, best: int) -> None:
        self.sources, self.best = list(sources), best
        self.number = {source: i for i, source in enumerate(sources)}
        self.all_terms = np.array(list(sources.values()), dtype=np.int64)[:, None] + n_terms
        self.all_language = np.array(sum(sources.values()) + n_terms)
        self.pairs = np.zeros((len(sources), len(sources)), dtype=np.int64)
        self.terms = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in sources]

    def add(self, first_slot: int, counts: np.ndarray) -> None:
        """counts: a row for each source, a column for each slot from first_slot on."""
        share, language = shares(counts, self.all_terms), shares(counts.sum(axis=0), self.all_language)
        for i in range(len(counts)):
            self.pairs[i] += _gaps(share[i], share).sum(axis=1)
            more = np.flatnonzero((counts[i] > 0) & (share[i] > language))
            slots, values = (np.concatenate(x) for x in zip(self.terms[i], (more + first_slot, _gaps(share[i, more], language[more])), strict=True))
            if len(values) > self.best:  # equal values stay, their order depends on the terms
                least = np.partition(values, -self.best)[-self.best]
                slots, values = slots[values >= least], values[values >= least]
            self.terms[i] = slots, values

    def rows(self, lang: str) -> Iterator[pa.RecordBatch]:
        """(language, source, other source or NULL, slot or NULL, value)."""
        names = pa.array(self.sources)
        for i in range(len(self.sources)):
            slots, values = self.terms[i]
            n = len(self.sources) + len(slots)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * n), pa.array([self.sources[i]] * n), pa.concat_arrays([names, pa.nulls(len(slots), pa.string())]),
                pa.concat_arrays([pa.nulls(len(names), pa.int64()), pa.array(slots)]), pa.array(np.concatenate([self.pairs[i], values]))],
                names=["lang", "source", "other", "slot", "value"])


def compare_batches(batches: Iterator[pa.RecordBatch], langs: dict[str, tuple[dict[str, int], int]], block: int, best: int) -> Iterator[pa.RecordBatch]:
    """(language, source, block, slots, counts), sorted by language and block, to the rows of each language's Comparison.
    langs: (counted terms of each source, number of terms) by language."""
    now, at, held = None, None, None
    for batch in batches:
        for lang, source, part, slots, counts in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if (lang, part) != at:
                if at is not None:
                    now.add(at[1] * block, held)
                if at is None or lang != at[0]:
                    if at is not None:
                        yield from now.rows(at[0])
                    sources, n_terms = langs[lang]
                    now = Comparison(sources, n_terms, best)
                at, held = (lang, part), np.zeros((len(sources), min(block, n_terms - part * block)), dtype=np.int64)
            held[now.number[source], np.frombuffer(slots, dtype=np.int32)] += np.frombuffer(counts, dtype=np.uint32)
    if at is not None:
        now.add(at[1] * block, held)
        yield from now.rows(at[0])


def source_divergence(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
                      audit: Audit = Audit()) -> DataFrame:
    """(lang, source, part, item, value, rank): part pair compares the source with each other source of its language, part
    term lists the terms that it uses most beyond the language's share.

    With p the share of a term in the source and q that in the other source or the language, both smoothed
    and in whole billionths, a term's value is floor((p - q)^2 / q), and that of a pair the sum over all terms.
    NULLs count as empty. A source without terms has a smoothed share of each; a
    language without terms has pairs of value 0. Repeated rows count as documents of their own. An empty table gives an empty result.
    Tasks hold a number for each two sources of a language, like the result itself.
    """
    work_root(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))))
    kept = texts.select("text", "lang").mapInArrow(lambda batches: term_batches(batches, audit), "lang string, term string, n long") \
        .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= audit.least_documents).select("term", "lang").checkpoint()
    most = max((r["count"] for r in kept.groupBy("lang").count().collect()), default=0)
    bits = max(0, -(-most // audit.shard_terms) - 1).bit_length()
    functions = kept.mapInArrow(lambda batches: shard_batches(batches, bits), "lang string, term string, shard int") \
        .groupBy("lang", "shard").agg(F.collect_list("term").alias("terms")) \
        .mapInArrow(function_batches, "lang string, shard int, n long, terms array<string>, function binary").checkpoint()
    # Shards are few: one for about shard_terms terms.
    sizes = functions.select("lang", "shard", "n") \
        .withColumn("begin", F.sum("n").over(Window.partitionBy("lang").orderBy("shard")) - F.col("n")) \
        .withColumn("round", F.floor((F.sum("n").over(Window.orderBy("lang", "shard")) - 1) / audit.round_terms)).checkpoint()
    groups = texts.groupBy("lang", "source").count().select("lang", "source").checkpoint()
    sources = max((r["count"] for r in groups.groupBy("lang").count().collect()), default=1)
    block = max(64, min(audit.block, audit.held_slots // sources))
    rounds = sorted(r["round"] for r in sizes.select("round").distinct().collect())
    parts = [_counts(texts, functions.join(sizes.where(F.col("round") == k).select("lang", "shard", "begin"), ["lang", "shard"]), bits, block, audit) for k in rounds]
    pairs = groups.join(groups.withColumnRenamed("source", "other"), "lang").where("source != other")
    if parts:
        counts = parts[0]
        for part in parts[1:]:
            counts = counts.union(part)
        langs = _totals(groups, counts, sizes)
        compared = counts.drop("total").repartition("lang", "block").sortWithinPartitions("lang", "block") \
            .mapInArrow(lambda batches: compare_batches(batches, langs, block, audit.best), "lang string, source string, other string, slot long, value long").checkpoint()
        sums = compared.where("other is not null").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
        pairs = pairs.join(sums, ["lang", "source", "other"], "left")
        terms = functions.join(sizes.select("lang", "shard", "begin"), ["lang", "shard"]).select("lang", "begin", F.posexplode("terms").alias("number", "item")) \
            .select("lang", (F.col("begin") + F.col("number")).alias("slot"), "item")
        listed = compared.where("slot is not null").join(terms, ["lang", "slot"]).select("lang", "source", "item", "value")
    else:
        pairs = pairs.withColumn("value", F.lit(0).cast("long"))
        listed = pairs.limit(0).select("lang", "source", F.col("other").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value")) \
        .withColumn("rank", rank).select(*columns) \
        .union(listed.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= audit.best).select(*columns))


def _counts(texts: DataFrame, functions: DataFrame, bits: int, block: int, audit: Audit) -> DataFrame:
    """The counts of the terms of some functions in each source, by blocks of slots."""
    by_lang: dict[str, list[tuple[int, int, bytes]]] = {}
    for row in functions.select("lang", "shard", "begin", "function").toLocalIterator():
        by_lang.setdefault(row["lang"], []).append((row["shard"], row["begin"], bytes(row["function"])))
    functions = texts.sparkSession.sparkContext.broadcast(by_lang)
    return texts.select("text", "lang", "source").mapInArrow(
        lambda batches: count_batches(batches, functions, bits, block, audit),
        "lang string, source string, block long, slots binary, counts binary, total long").checkpoint()


def _totals(groups: DataFrame, counts: DataFrame, sizes: DataFrame) -> dict[str, tuple[dict[str, int], int]]:
    """(counted terms of each source, number of terms) of each language with terms; a number for each source."""
    terms = {r["lang"]: r["n"] for r in sizes.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("total").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    out: dict[str, tuple[dict[str, int], int]] = {lang: ({}, n) for lang, n in terms.items()}
    for row in totals.toLocalIterator():
        if row["lang"] in out:
            out[row["lang"]][0][row["source"]] = row["total"]
    return out


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of each language differ: every pair of them, and the 200 terms that set each most apart."""
    return source_divergence(read_table(spark, base_dir, "documents"))
