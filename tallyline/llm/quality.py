"""A text quality classifier learnt from trusted positives and unlabelled text.

Non-negative positive-unlabelled learning (Kiryo et al., 2017): with class prior p, the risk of a
score g is p E+[loss(g, +1)] + max(0, E[loss(g, -1)] - p E+[loss(g, -1)]), where E+ runs over trusted
positives and E over unlabelled text. The second part estimates the risk on unseen negatives; it
can't be negative, so when a step would make it so, the model steps back instead.

The score is linear in piecewise-linear functions of text statistics and the loss is squared, so
the risk needs only the first two moments of the features. Spark sums them over all texts; the
fit itself is small whatever the corpus size. 2 * P(good) - 1 minimises that loss, so the score
reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import Texts, mix, slices
from tallyline.session import work_root
from tallyline.sources.tables import read_table

BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b".,;:'\"-()",
                b"!?", b"#*$%&|<>", b"=+/\\_@[]{}^~`", bytes(range(128, 256)))
KNOTS = 9
N_STATISTICS = len(BYTE_CLASSES) + 7


@dataclass(frozen=True)
class Fit:
    """ridge: weight of the penalty on large coefficients. steps: of the fit."""

    ridge: float = 1e-3
    steps: int = 300
    rate: float = 0.2


def statistics(texts: Texts) -> np.ndarray:
    """N_STATISTICS numbers from 0 to 1 for each text: byte classes, word lengths and repetition."""
    counts = np.zeros((texts.n, 256))
    at = texts.offsets.tolist()
    for i in range(texts.n):
        counts[i] = np.bincount(texts.data[at[i] : at[i + 1]], minlength=256)
    classes = np.zeros((256, len(BYTE_CLASSES)))
    for k, members in enumerate(BYTE_CLASSES):
        classes[list(members), k] = 1
    n_bytes = np.maximum(np.diff(texts.offsets), 1)

    n_words = np.diff(texts.word_at)
    some = np.maximum(n_words, 1)
    length = (texts.ends - texts.starts).astype(float)
    hashes = texts.hashes()
    again = np.zeros(len(hashes))
    again[1:] = hashes[1:] == hashes[:-1]
    pairs = hashes.copy()
    pairs[1:] = mix(hashes[1:] ^ (hashes[:-1] * np.uint64(3)))
    totals = [np.concatenate([[0], np.cumsum(x)]) for x in (length, length <= 3, length > 12, again)]
    mean, short, long, repeated = (t[texts.word_at[1:]] - t[texts.word_at[:-1]] for t in totals)
    fresh = np.zeros((texts.n, 2))
    for i, (low, high) in enumerate(zip(texts.word_at[:-1].tolist(), texts.word_at[1:].tolist(), strict=True)):
        for k, values in enumerate((hashes, pairs)):
            part = np.sort(values[low:high])
            fresh[i, k] = 1 + np.count_nonzero(part[1:] != part[:-1]) if high > low else 0
    # Long texts repeat more words by nature; n ** 0.8 distinct words are taken as many.
    distinct = np.minimum(fresh[:, 0] / some**0.8, 1)
    return np.column_stack([
        counts @ classes / n_bytes[:, None], np.minimum(mean / some / 20, 1), short / some, long / some, repeated / some,
        distinct, fresh[:, 1] / some, np.minimum(np.log1p(n_words) / 12, 1)])


def expand(values: np.ndarray) -> np.ndarray:
    """Each statistic as weights on KNOTS places between 0 and 1, closer together near 0, after a constant."""
    place = np.sqrt(np.clip(values, 0, 1))[:, :, None] * (KNOTS - 1)
    hats = np.maximum(0, 1 - np.abs(place - np.arange(KNOTS)))
    return np.hstack([np.ones((len(values), 1)), hats.reshape(len(values), -1)])


def statistic_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, other columns...) to (the other columns..., statistics)."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            values = pa.array(statistics(texts).astype(np.float32).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * N_STATISTICS), values)
            rest = [batch.column(i).slice(texts.first, texts.n) for i in range(1, batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*rest, lists], names=[*batch.schema.names[1:], "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_STATISTICS)


def moment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(trusted, statistics) to the summed outer products of the features, as (trusted, i, j, value) rows."""
    size = 1 + N_STATISTICS * KNOTS
    sums = np.zeros((2, size, size))
    for batch in batches:
        x, trusted = expand(_matrix(batch.column(1))), batch.column(0).to_numpy(zero_copy_only=False)
        sums[0] += x.T @ x
        sums[1] += x[trusted].T @ x[trusted]
    at = np.nonzero(sums)
    yield pa.RecordBatch.from_arrays([*(pa.array(a.astype(np.int32)) for a in at), pa.array(sums[at])], names=["trusted", "i", "j", "value"])


def fit_scores(unlabelled: np.ndarray, trusted: np.ndarray, prior: float, fit: Fit = Fit()) -> np.ndarray:
    """Coefficients that minimise the non-negative risk, from mean outer products whose first row holds the means."""
    size = len(unlabelled)
    penalty = fit.ridge * np.eye(size)
    penalty[0, 0] = 1e-9
    inverse = np.linalg.inv(unlabelled + penalty)
    weights = np.zeros(size)
    for _ in range(fit.steps):
        u, t = unlabelled @ weights, trusted @ weights
        negative = (weights @ u + 2 * u[0] + 1) - prior * (weights @ t + 2 * t[0] + 1)
        slope = 2 * (u + unlabelled[0]) - 2 * prior * (t + trusted[0])
        if negative >= 0:
            slope = slope + 2 * prior * (t - trusted[0]) + 2 * penalty @ weights
        else:
            slope = -slope
        weights = weights - fit.rate * 0.5 * inverse @ slope
    return weights


def score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(other columns..., statistics) to (the other columns..., score)."""
    for batch in batches:
        score = np.clip((expand(_matrix(batch.column(batch.num_columns - 1))) @ weights + 1) / 2, 0, 1)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], names=[*batch.schema.names[:-1], "score"])


def fold(key: Column, folds: int) -> Column:
    """A fold number from a checksum of the key as text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def quality_scores(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                   text_column: str = "text", fit: Fit = Fit()) -> DataFrame:
    """(id, score) for every document: the chance that its text is good.

    labels has the id column and quality (1 good, 0 not). Only labels of rows where learn_from, a
    condition on the id, holds are used: the good ones as trusted positives and the share of good
    ones as the class prior. All texts where it holds serve as the unlabelled text. A NULL text
    counts as empty, rows with a NULL id are scored like others, repeated rows get equal scores. An
    empty table gives an empty result; without any good label every score is 0.5.
    """
    return _text_scores(documents, labels, learn_from, id_column, text_column, fit).select(id_column, "score")


def _text_scores(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str, text_column: str, fit: Fit) -> DataFrame:
    """quality_scores with a hash of the text, which tells rows apart that share an id."""
    work_root(documents.sparkSession)
    known = labels.where(learn_from & F.col("quality").isNotNull()).groupBy(id_column).agg(F.max("quality").alias("quality"))
    text = F.col(text_column).cast("string")
    columns = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, _text_hash long"
    measured = documents.select(text, F.col(id_column), F.xxhash64(text).alias("_text_hash")).mapInArrow(
        statistic_batches, f"{columns}, statistics array<float>").checkpoint()
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    trusted = known.where("quality = 1").select(id_column, F.lit(True).alias("trusted"))
    sums = measured.where(learn_from).join(trusted, id_column, "left").select(F.coalesce("trusted", F.lit(False)).alias("trusted"), "statistics") \
        .mapInArrow(moment_batches, "trusted int, i int, j int, value double").groupBy("trusted", "i", "j").agg(F.sum("value").alias("value")).toPandas()
    size = 1 + N_STATISTICS * KNOTS
    moments = np.zeros((2, size, size))
    moments[sums["trusted"].to_numpy(dtype=int), sums["i"].to_numpy(dtype=int), sums["j"].to_numpy(dtype=int)] = sums["value"]
    weights = np.zeros(size)
    if moments[1, 0, 0]:
        weights = fit_scores(moments[0] / moments[0, 0, 0], moments[1] / moments[1, 0, 0], prior, fit)
    return measured.mapInArrow(lambda batches: score_batches(batches, weights), f"{columns}, score double")


def without_poor_texts(documents: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                       text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score at least least; all columns stay. Rows that share an id, or have none, are judged one by one."""
    poor = _text_scores(documents, labels, learn_from, id_column, text_column, Fit()).where(F.col("score") < least)
    poor = poor.select(F.col(id_column).alias("_poor"), F.col("_text_hash").alias("_poor_text")).distinct()
    same_text = F.xxhash64(documents[text_column].cast("string")) == F.col("_poor_text")
    return documents.join(poor, documents[id_column].eqNullSafe(F.col("_poor")) & same_text, "left_anti")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt on two thirds of them; held_out marks the others."""
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
