"""Content and boilerplate lines, labelled by a linear-chain conditional random field.

Each text is a sequence of lines. A line's features vote for content or boilerplate, and so does
the label of the line before it; Viterbi decoding finds the best labelling of the whole text. A
text is kept when enough of it is content. Plain counts catch texts that are too short or repeat
themselves before the model is asked.

The field is trained on a bounded sample of labelled documents: lines of good ones count as
content, lines of bad ones as boilerplate. Stray good lines in bad documents are outvoted by the
many like them in good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import Texts, mix, slices
from tallyline.sources.tables import read_table

N_FEATURES = 15
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>", "mark": b"!?=+/\\_@[]{}^~`"}


@dataclass(frozen=True)
class Rules:
    """least_words, repeat_percent: base rules. content: least share of a text's word characters in
    content lines. sample: most documents of each label that the field is trained on."""

    least_words: int = 50
    repeat_percent: int = 50
    content: float = 0.5
    sample: int = 1000
    steps: int = 60


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_FLAGS = {name: _flags(members) for name, members in _KINDS.items()}


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _found_again(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which occur earlier."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    later, twice = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


@dataclass
class Lines:
    """Lines that hold a word: the text of each, its word characters and its features; and the texts' counts."""

    text: np.ndarray
    chars: np.ndarray
    features: np.ndarray
    counts: np.ndarray


def read_lines(texts: Texts) -> Lines:
    """Counts are words, word characters, symbols, repeated lines, and words in repeated runs of three."""
    data, at = texts.data, texts.offsets
    n_words = np.diff(texts.word_at)
    words = texts.hashes(lower=False)
    of_word = texts.text_of_word
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(inside, texts.starts, 1)
    np.add.at(inside, texts.ends, -1)
    chars = _sums((np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80))
    kinds = {name: _sums(table[data]) for name, table in _FLAGS.items()}

    own = mix(of_word.astype(np.uint64) + np.uint64(1))
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        runs = mix(mix(mix(words[:-2] ^ own[:-2]) + words[1:-1]) + words[2:])
        within = np.flatnonzero(of_word[:-2] == of_word[2:])
        twice = np.zeros(len(runs), dtype=bool)
        twice[within], _ = _found_again(runs[within])
        for k in range(3):
            repeated[k : len(words) - 2 + k] |= twice
    repeats = _sums(repeated)

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([at[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.minimum(np.append(begins[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, begins)])
    first, last = np.searchsorted(texts.starts, begins), np.searchsorted(texts.starts, ends)
    begins, ends, first, last = (x[last > first] for x in (begins, ends, first, last))
    text = np.searchsorted(at, begins, side="right") - 1
    whole = Texts(0, data, at, begins, ends, at).hashes(lower=False) if len(begins) else np.zeros(0, dtype=np.uint64)
    _, again = _found_again(mix(whole ^ mix(text.astype(np.uint64) + np.uint64(1))))

    size, n = np.maximum(ends - begins, 1), last - first
    share = {name: (s[ends] - s[begins]) / size for name, s in kinds.items()}
    line_chars = chars[ends] - chars[begins]
    closed = np.isin(data[texts.ends[last - 1] - 1], list(b".!?:;\"'")) if len(n) else np.zeros(0, dtype=bool)
    features = np.column_stack([
        np.ones(len(n)), n < 3, n < 8, n > 30, share["upper"] > 0.15, share["upper"] > 0.4, share["digit"] > 0.2, share["symbol"] > 0.01,
        share["symbol"] > 0.05, share["mark"] > 0.05, closed, again, (repeats[last] - repeats[first]) / np.maximum(n, 1),
        line_chars / np.maximum(n, 1) > 9, line_chars / np.maximum(n, 1) < 3]).astype(float)
    counts = np.column_stack([
        n_words, chars[at[1:]] - chars[at[:-1]], kinds["symbol"][at[1:]] - kinds["symbol"][at[:-1]],
        np.bincount(text[again], minlength=texts.n), repeats[texts.word_at[1:]] - repeats[texts.word_at[:-1]]])
    return Lines(text, line_chars, features, counts)


def _steps(sizes: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Sequences side by side: their first positions, longest sequence first, and how many reach each step."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    reach = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    return starts[order], reach.tolist()


def viterbi(votes: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The best labels of sequences that lie one after another. votes: (lines, 2) scores; moves[a, b]: of b after a."""
    starts, reach = _steps(sizes)
    best, back = votes.copy(), np.zeros(votes.shape, dtype=np.int8)
    for t in range(1, len(reach)):
        now = starts[: reach[t]] + t
        options = best[now - 1][:, :, None] + moves
        back[now] = options.argmax(axis=1)
        best[now] += options.max(axis=1)
    labels = np.zeros(len(votes), dtype=np.int8)
    for t in range(len(reach) - 1, -1, -1):
        now = starts[: reach[t]] + t
        following = reach[t + 1] if t + 1 < len(reach) else 0
        labels[now[following:]] = best[now[following:]].argmax(axis=1)
        labels[now[:following]] = back[now[:following] + 1, labels[now[:following] + 1]]
    return labels


def train(features: np.ndarray, labels: np.ndarray, sizes: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features, 2) and moves (2, 2) that make the labels likely, by gradient ascent on the field's likelihood."""
    starts, reach = _steps(sizes)
    n, width = features.shape
    truth = np.eye(2)[labels]
    inner = np.ones(n, dtype=bool)
    inner[np.cumsum(sizes) - sizes] = False
    later = np.flatnonzero(inner)
    seen = truth[later - 1].T @ truth[later]
    params = np.zeros(2 * width + 4)
    speed, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        votes, moves = features @ params[: 2 * width].reshape(width, 2), params[2 * width :].reshape(2, 2)
        ahead, behind = votes.copy(), np.zeros_like(votes)
        for t in range(1, len(reach)):
            now = starts[: reach[t]] + t
            ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + moves, axis=1)
        for t in range(len(reach) - 1, 0, -1):
            now = starts[: reach[t]] + t
            behind[now - 1] = np.logaddexp.reduce(moves + (votes[now] + behind[now])[:, None, :], axis=2)
        joint = ahead + behind
        total = np.logaddexp.reduce(joint, axis=1, keepdims=True)
        pair = np.exp(ahead[later - 1][:, :, None] + moves + (votes + behind)[later][:, None, :] - total[later][:, :, None]).sum(axis=0)
        slope = np.concatenate([(features.T @ (truth - np.exp(joint - total))).ravel(), (seen - pair).ravel()]) / n - 1e-4 * params
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        params = params + 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return params[: 2 * width].reshape(width, 2), params[2 * width :].reshape(2, 2)


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, quality) to (lines, quality, features of all lines) for training."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            lines = read_lines(texts)
            sizes = np.bincount(lines.text, minlength=texts.n)
            at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * N_FEATURES
            yield pa.RecordBatch.from_arrays([
                pa.array(sizes), batch.column(1).slice(texts.first, texts.n),
                pa.ListArray.from_arrays(pa.array(at), pa.array(lines.features.ravel()))], names=["lines", "quality", "features"])


def judged_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, moves: np.ndarray, rules: Rules) -> Iterator[pa.RecordBatch]:
    """(text, id) to the id, the counts, the share of content and both verdicts."""
    for batch in batches:
        for texts in slices(batch.column(0)):
            lines = read_lines(texts)
            boilerplate = viterbi(lines.features @ weights, moves, np.bincount(lines.text, minlength=texts.n))
            chars = np.bincount(lines.text, lines.chars, minlength=texts.n)
            content = np.bincount(lines.text, lines.chars * (boilerplate == 0), minlength=texts.n) / np.maximum(chars, 1)
            n_words, repeats = lines.counts[:, 0], lines.counts[:, 4]
            failed = (n_words < rules.least_words) | (100 * repeats > rules.repeat_percent * n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(texts.first, texts.n), *(pa.array(c.astype(np.int64)) for c in lines.counts.T), pa.array(failed),
                 pa.array(~failed & (content >= rules.content)), pa.array(content)],
                names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"])


def content_verdicts(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     rules: Rules = Rules()) -> DataFrame:
    """Counts, share of content and verdict of every document.

    labels has the id column and quality (1 good, 0 not). Without labels of both kinds every line
    counts as content. A NULL or blank text has no words and fails; NULL ids are judged like others,
    and so is each row that repeats one. An empty table gives an empty result.
    """
    def some(quality: int) -> DataFrame:
        return labels.where((F.col("quality") == quality) & F.col(id_column).isNotNull()).select(F.col(id_column).alias("_id"), "quality") \
            .orderBy(F.xxhash64("_id")).limit(rules.sample)

    chosen = F.broadcast(some(0).union(some(1)))  # never more than 2 * rules.sample rows
    known = documents.join(chosen, documents[id_column] == F.col("_id")).select(F.col(text_column).cast("string"), F.col("quality").cast("int")) \
        .mapInArrow(_line_batches, "lines long, quality int, features array<double>").where("lines > 0").toPandas()
    weights, moves = np.zeros((N_FEATURES, 2)), np.zeros((2, 2))
    if known["quality"].nunique() == 2:
        sizes = known["lines"].to_numpy()
        features = np.concatenate(known["features"].to_list()).reshape(-1, N_FEATURES)
        weights, moves = train(features, np.repeat(1 - known["quality"].to_numpy(), sizes), sizes, rules.steps)
    kind = documents.schema[id_column].dataType.simpleString()
    judged = documents.select(F.col(text_column).cast("string"), F.col(id_column).alias("id")).mapInArrow(
        lambda batches: judged_batches(batches, weights, moves, rules),
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double")
    return judged.withColumnRenamed("id", id_column)


def document_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line statistics of every document and whether enough of it is content to keep it."""
    return content_verdicts(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
