"""Log-probabilities of texts by logistic context mixing.

A text is predicted bit by bit, most significant bit of each byte first, up to an end mark. One
predictor for each context length knows how often the next bit was 0 or 1 after exactly the last few
bytes. Their predictions are added in the logistic domain with weights that a
gate chooses, by the longest context seen before and the place of the bit in its byte; a last
table refines the sum by how such predictions turned out. The weights are learnt online over the
training texts, each prediction made from counts without the bit itself, and then frozen, so a score
doesn't depend on the order of the documents.

All that a prediction depends on is the last few bytes. The distinct runs of bytes in all texts are
therefore counted once, in a table that grows with them; counts of shorter contexts are sums over it
and are joined to it. Training learns from each run with its count, and each run is predicted once.
The most frequent runs go to every task with their scores; the others are looked up by a join.

Word counts of the training texts give a plain unigram score beside it. Words that make up at
least one in 2^20 of the training words go to every task, which can't be more than 2^20 words;
the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.quality import fold
from tallyline.llm.words import Texts, mix, slices
from tallyline.session import work_root
from tallyline.sources.tables import read_table

END = 255  # a byte that UTF-8 never uses
PLACES = 25  # of a prediction in the last table
SLICE_BYTES = 1 << 20  # each byte of a slice takes about 100 bytes while its runs are looked up


@dataclass(frozen=True)
class Model:
    """orders: context lengths in bytes, at most 6; 0 is the current word so far, within the longest of
    the others. run_bits: at most 2^run_bits runs go to every task.
    common_bits: share from which words are common, 2^-common_bits."""

    orders: tuple[int, ...] = (0, 2, 3, 5)
    run_bits: int = 21
    common_bits: int = 20
    rate: float = 0.02


def runs(texts: Texts, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end mark: the longest bytes before it and the byte, as one
    number; and where each text begins among these. Before its first byte a text has end marks."""
    sizes = np.diff(texts.offsets)
    begin = np.cumsum(np.concatenate([[longest], sizes + longest]))  # of each text among texts and marks
    padded = np.full(begin[-1] + 1, END, dtype=np.uint8)
    moved = np.arange(len(texts.data)) + np.repeat(begin[:-1] - texts.offsets[:-1], sizes)
    padded[moved] = texts.data
    wide = padded.astype(np.uint64)
    key = wide[longest:].copy()
    for back in range(1, longest + 1):
        key |= wide[longest - back : len(wide) - back] << np.uint64(8 * back)
    used = np.ones(len(key), dtype=bool)
    marks = begin[:-1] + sizes - longest
    for k in range(1, longest):
        at = marks + k
        used[at[at < len(key)]] = False
    used[marks[-1] + 1 :] = False
    return key[used], np.concatenate([[0], np.cumsum(sizes + 1)])


def known_part(run: Column, order: int, longest: int) -> Column:
    """What a predictor knows of a run, with the last byte."""
    if order:
        return run.bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
    keep = F.lit((1 << 8 * (longest + 1)) - 1)
    for back in range(longest, 0, -1):
        space = F.shiftright(run, 8 * back).bitwiseAND(F.lit(255)).isin(32, 10)
        keep = F.when(space, F.lit((1 << 8 * (back + 1)) - 1)).otherwise(keep)
    return run.bitwiseAND(keep)


def shared_bits(key: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For sorted keys, each a context and a byte: how often the context came with a byte that has the
    same first 0, 1, ... 8 bits."""
    out = np.empty((len(key), 9), dtype=np.int64)
    for n in range(9):
        node = key >> (8 - n)
        at = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        out[:, n] = np.repeat(np.add.reduceat(times, at), np.diff(np.append(at, len(key))))
    return out


def shared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, count), sorted, to (key, shared_bits); a context may run on into the next batch."""
    held = np.zeros((2, 0), dtype=np.int64)
    for batch in chain(_larger(batches), [None]):
        whole = held.shape[1]
        if batch is not None:
            held = np.hstack([held, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])])
            whole = int(np.searchsorted(held[0], held[0, -1] >> 8 << 8))
        (key, times), held = held[:, :whole], held[:, whole:]
        if whole:
            at = pa.array(np.arange(whole + 1, dtype=np.int32) * 9)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.ListArray.from_arrays(at, pa.array(shared_bits(key, times).ravel()))], names=["key", "seen"])


def with_contexts(counted: DataFrame, model: Model) -> DataFrame:
    """(run, n) to (run, n, seen_0, seen_1, ...): the shared_bits of each order's context."""
    longest = max(model.orders)

    def table(k: int, order: int) -> DataFrame:
        sums = counted.groupBy(known_part(F.col("run"), order, longest).alias("key")).agg(F.sum("n").alias("n"))
        return sums.repartition(F.shiftright("key", 8)).sortWithinPartitions("key") \
            .mapInArrow(shared_batches, "key long, seen array<long>").select(F.col("key").alias(f"key_{k}"), F.col("seen").alias(f"seen_{k}"))

    # Each length is joined to the next longer one, so that no context meets all the runs that end in it.
    nested = None
    for order, k in sorted((order, k) for k, order in enumerate(model.orders) if order):
        longer = table(k, order)
        if nested is not None:
            longer = longer.join(nested, known_part(F.col(f"key_{k}"), shorter, longest) == F.col(f"key_{last}")).drop(f"key_{last}")
        nested, shorter, last = longer, order, k
    out = nested.withColumnRenamed(f"key_{last}", "run")
    for k, order in enumerate(model.orders):
        if not order:
            out = out.join(table(k, order), known_part(F.col("run"), order, longest) == F.col(f"key_{k}"))
    return out.select("run", F.get(f"seen_{last}", F.lit(8)).alias("n"), *[f"seen_{k}" for k in range(len(model.orders))])


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What counts say about the next bit; 0 where nothing was seen."""
    return np.log((ones + np.float32(0.2)) / (zeros + np.float32(0.2)))


def gates(said: np.ndarray, place: int) -> np.ndarray:
    """The set of weights for each row of predictions: by how many predictors know the context, and the place."""
    return np.count_nonzero(said[:, :-1], axis=1) * 8 + place


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -16, 16)))


def _place_of(x: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(x, -12, 12) + 12).astype(np.int64)


def first_weights(model: Model) -> np.ndarray:
    n = len(model.orders)
    return np.tile(np.append(np.full(n, 1.0 / n), 0.0), (8 * (n + 1), 1))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, times = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    codes, distinct = pd.factorize(key)
    return distinct, np.bincount(codes, times, minlength=len(distinct)).astype(np.int64)


def run_batches(batches: Iterator[pa.RecordBatch], model: Model, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """(text, whether to learn from it) to (run, count in texts to learn from), summed as far as most distinct
    runs fit in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for texts in slices(batch.column(0), SLICE_BYTES):
            key, at = runs(texts, max(model.orders))
            codes, distinct = pd.factorize(key)
            held.append((distinct, np.bincount(codes, np.repeat(learn[texts.first : texts.first + texts.n], np.diff(at)), minlength=len(distinct))))
            if sum(len(h[0]) for h in held) > most:
                held = [_merged(held)]
                if len(held[0][0]) > most // 2:
                    yield _counted(*held.pop())
    if held:
        yield _counted(*_merged(held))


def _counted(key: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(times)], names=["run", "n"])


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs, their counts and (orders, runs, 9) shared_bits."""
    seen = np.stack([c.flatten().to_numpy().reshape(-1, 9) for c in batch.columns[2:]])
    return batch.column(0).to_numpy(), batch.column(1).to_numpy(), seen


def predictions(bit: np.ndarray, seen: np.ndarray, place: int, without: int = 0) -> np.ndarray:
    """What each order says about the bit at a place of the last byte, and a constant. The bit itself is left
    out of the counts so many times."""
    same = np.maximum(seen[:, :, place + 1] - without, 0)
    other = seen[:, :, place] - seen[:, :, place + 1]
    said = np.full((len(bit), len(seen) + 1), 0.3)
    said[:, :-1] = log_odds(np.where(bit == 1, other, same), np.where(bit == 1, same, other)).T
    return said


def _larger(batches: Iterator[pa.RecordBatch], rows: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def weight_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """(run, count, shared_bits...) to the weights learnt online over them and how their predictions turned out;
    one row a partition. Each run is predicted from counts that are without one occurrence of itself."""
    weights, turned = first_weights(model), np.zeros((8, PLACES, 2))
    total_seen = 0.0
    for batch in _larger(batches):
        key, times, seen = _columns(batch)
        order = np.argsort(mix(key.view(np.uint64)))  # the joins leave like runs together
        key, times, seen = key[order], times[order].astype(np.float64), seen[:, order]
        total_seen += times.sum()
        for place in range(8):
            bit = key >> (7 - place) & 1
            said = predictions(bit, seen, place, without=1)
            gate = gates(said, place)
            for low in range(0, len(key), 4096):
                b, x, g, n = bit[low : low + 4096], said[low : low + 4096], gate[low : low + 4096], times[low : low + 4096]
                total = (weights[g] * x).sum(axis=1)
                off = (b - _squash(total)) * n
                step = np.column_stack([np.bincount(g, off * x[:, k], minlength=len(weights)) for k in range(x.shape[1])])
                weights += model.rate * step / np.maximum(np.bincount(g, n, minlength=len(weights)), 1)[:, None]
                np.add.at(turned[place], (_place_of(total), b), n)
    if total_seen:
        yield pa.RecordBatch.from_arrays([pa.array([total_seen]), pa.array([weights.ravel()]), pa.array([turned.ravel()])], names=["seen", "weights", "turned"])


def log_probability(key: np.ndarray, seen: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """Decimal logarithm of the chance of the last byte of each run, given its shared_bits for each order."""
    out = np.zeros(len(key))
    for low in range(0, len(key), 1 << 14):  # few enough for the processor's cache
        part, counts = key[low : low + (1 << 14)], seen[:, low : low + (1 << 14)]
        for place in range(8):
            bit = part >> (7 - place) & 1
            said = predictions(bit, counts, place)
            total = np.einsum("ij,ij->i", weights[gates(said, place)], said)
            one = 0.5 * _squash(total) + 0.5 * refined[place, _place_of(total)]
            out[low : low + (1 << 14)] += np.log10(np.where(bit == 1, one, 1 - one))
    return out


def chance_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, refined: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(run, count, shared_bits...) to (run, count, log_probability)."""
    for batch in batches:
        key, _, seen = _columns(batch)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(log_probability(key, seen, weights, refined))], names=["run", "n", "log"])


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to (word hash, count), and how many texts there were under hash 0."""
    for batch in batches:
        parts = [texts.hashes() for texts in slices(batch.column(0), SLICE_BYTES)]
        words, times = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(words, np.uint64(0)).view(np.int64)), pa.array(np.append(times, len(batch)))], names=["word", "n"])


def _found(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in a sorted table, and whether it is there."""
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _lists(values: np.ndarray, left: np.ndarray, at: np.ndarray) -> pa.Array:
    """The values that are left of each text, which begins at at."""
    ends = np.concatenate([[0], np.cumsum(left)])[at]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[left].view(np.int64)))


def score_batches(batches: Iterator[pa.RecordBatch], common, frequent, model: Model) -> Iterator[pa.RecordBatch]:
    """(text, id) to the id, its number of tokens, the model's score over frequent runs, how many tokens are
    common and the sum of log10(count + 1) over them, the hashes of its other words, and its other runs."""
    words, counts = common.value
    some_runs, chances = frequent.value
    logs = np.log10(counts + 1.0)
    for batch in batches:
        for texts in slices(batch.column(0), SLICE_BYTES):
            key, at = runs(texts, max(model.orders))
            codes, distinct = pd.factorize(key)
            place, held = _found(distinct, some_runs)
            score = np.concatenate([[0], np.cumsum(np.where(held, chances[place], 0)[codes])])
            hashes = texts.hashes()
            place, known = _found(hashes, words)
            n_known = np.concatenate([[0], np.cumsum(known)])
            base = np.concatenate([[0], np.cumsum(np.where(known, logs[place], 0))])
            w = texts.word_at
            n, n_common = np.diff(w), n_known[w[1:]] - n_known[w[:-1]]
            yield pa.RecordBatch.from_arrays([
                batch.column(1).slice(texts.first, texts.n), pa.array(n + 1), pa.array(score[at[1:]] - score[at[:-1]]), pa.array(n_common),
                pa.array(base[w[1:]] - base[w[:-1]]), _lists(hashes, ~known, w), _lists(key, ~held[codes], at)],
                names=["id", "n_tokens", "score", "n_common", "common_logs", "others", "other_runs"])


def text_scores(documents: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", model: Model = Model()) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    score is the model's log10 probability of the whole text. Tokens are the words and one end;
    base_score sums log10((c + 1) / (N + V + 1)) over them. Both learn from the rows where
    learn_from holds. A NULL text counts as empty. Rows with NULL ids, and rows that repeat one,
    are scored one by one. An empty table gives an empty result; without training texts every bit
    is even odds.
    """
    spark = documents.sparkSession
    work_root(spark)
    training = documents.where(learn_from).select(F.col(text_column).cast("string"))
    vocabulary = training.mapInArrow(word_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    n_train, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = vocabulary.where(F.col("n") * F.lit(1 << model.common_bits) >= F.lit(n_train)).toPandas()  # at most 2^common_bits rows
    order = np.argsort(frequent["word"].to_numpy(dtype=np.int64).view(np.uint64))
    common = (np.append(frequent["word"].to_numpy(dtype=np.int64).view(np.uint64)[order], np.uint64((1 << 64) - 1)),
              np.append(frequent["n"].to_numpy(dtype=np.int64)[order], 0))
    ends = vocabulary.where("word = 0").select("n").first()
    end_log = float(np.log10((ends["n"] if ends else 0) + 1.0))

    # A run that is only in texts to be scored has a count of 0.
    counted = documents.select(F.col(text_column).cast("string"), F.coalesce(learn_from, F.lit(False))).mapInArrow(
        lambda batches: run_batches(batches, model), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).checkpoint()
    known = with_contexts(counted, model).checkpoint()
    learnt = known.where("n > 0").mapInArrow(lambda batches: weight_batches(batches, model), "seen double, weights array<double>, turned array<double>")
    sums = learnt.select("seen", F.posexplode(F.arrays_zip("weights", "turned")).alias("i", "v")).groupBy("i").agg(
        (F.sum(F.col("v.weights") * F.col("seen")) / F.sum("seen")).alias("weight"), F.sum("v.turned").alias("turned")).orderBy("i").toPandas()
    weights, turned = first_weights(model), np.zeros((8, PLACES, 2))
    if len(sums):
        weights = sums["weight"].to_numpy()[: weights.size].reshape(weights.shape)
        turned = sums["turned"].to_numpy()[: turned.size].reshape(turned.shape)
    prior = _squash(np.arange(PLACES) - 12.0)
    refined = (turned[:, :, 1] + 20 * prior) / (turned.sum(axis=2) + 20)

    chances = known.mapInArrow(lambda batches: chance_batches(batches, weights, refined), "run long, n long, log double") \
        .withColumn("level", F.floor(F.log2(F.col("n") + 1))).checkpoint()
    least, room = 64, 1 << model.run_bits
    for level, n in sorted(chances.groupBy("level").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = level
    frequent = chances.where(F.col("level") >= least).select("run", "log").toArrow().sort_by("run")  # at most 2^run_bits rows

    words = spark.sparkContext.broadcast(common)
    some_runs = spark.sparkContext.broadcast((np.append(frequent["run"].to_numpy().view(np.uint64), np.uint64((1 << 64) - 1)),
                                              np.append(frequent["log"].to_numpy(), 0)))
    kind = documents.schema[id_column].dataType.simpleString()
    scored = documents.select(F.col(text_column).cast("string"), F.col(id_column)).mapInArrow(
        lambda batches: score_batches(batches, words, some_runs, model),
        f"id {kind}, n_tokens long, score double, n_common long, common_logs double, others array<long>, other_runs array<long>") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("others").alias("word")).join(vocabulary, "word") \
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"))
    rare_runs = scored.select("row", F.explode("other_runs").alias("run")).join(chances.where(F.col("level") < least), "run") \
        .groupBy("row").agg(F.sum("log").alias("rare_score"))
    base = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(end_log) - F.col("n_tokens") * F.lit(float(np.log10(n_train + n_distinct + 1.0)))
    return scored.join(rare, "row", "left").join(rare_runs, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends is not None))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and unigram log-probability of every document, learnt on six sevenths of them; held_out marks the rest."""
    held_out = fold(F.col("doc_id"), 7) == 2
    return text_scores(read_table(spark, base_dir, "documents"), ~held_out).withColumn("held_out", held_out)
