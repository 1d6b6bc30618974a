"""The main text of web pages, by a minimum cut between content and boilerplate.

Every text block of a page is a node. A classifier says how much likelier it is content than boilerplate;
that is its capacity to the source or the sink. Neighbours in the page, and blocks of one element, are
tied to each other, the more closely the nearer they are in the element tree. The smallest cut is the
labelling that agrees best with both, so that a short line amid an article stays and one amid a menu goes.

The classifier learns from the pages themselves: markup such as <article> or <nav> labels many
blocks, and their looks (length, links, kind, punctuation) carry over to pages without such markup.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.html_blocks import Block, blocks
from tallyline.sources.tables import read_table

SHAPE = (3, 5, 8, 4, 2)  # values of each property in looks()
# Log odds of content for each value, before any page has been seen.
BELIEF = ((0, 4, -4), (0, 0.5, 0.5, -0.5, -0.5), (-1, -1, -0.5, 0, 0.5, 1, 1.5, 1.5), (0.5, 0, -1, -2), (-0.5, 0.5))


@dataclass(frozen=True)
class Labelling:
    """neighbours: tie of two blocks in a row, for each step between them in the element tree less. siblings: tie of two blocks in
    one element. learnt_pages: about how many pages the classifier learns from. doubt: how fast it
    leaves its first belief, as a number of blocks."""

    neighbours: float = 1.0
    siblings: float = 0.5
    learnt_pages: int = 20_000
    doubt: float = 1.0


def looks(block: Block) -> int:
    """The properties of a block as one number: hint, kind, length, share of links, end of a sentence."""
    links = block.linked / len(block.text)
    values = (block.hint % 3, block.kind, min(7, (block.text.count(" ") + 1).bit_length() - 1), 0 if not links else 1 + (links > 1 / 3) + (links > 2 / 3),
              int(block.text[-1] in ".!?:;…。！？\"”"))
    return int(np.ravel_multi_index(values, SHAPE))


def fit(counts: np.ndarray, labelling: Labelling) -> np.ndarray:
    """Log odds of content for all looks, from how often each occurs. Hints give the labels; each block
    is learnt from once with its hint and once without, at half the weight."""
    values = np.array(np.unravel_index(np.arange(math.prod(SHAPE)), SHAPE))
    features = np.hstack([v[:, None] == np.arange(n) for v, n in zip(values, SHAPE, strict=True)]).astype(float)
    belief = np.concatenate(BELIEF).astype(float)
    label, bare = (values[0] == 1).astype(float), features.copy()
    bare[:, : SHAPE[0]] = np.eye(SHAPE[0])[0]
    known = np.flatnonzero((values[0] > 0) & (counts > 0))
    x, y, n = np.vstack([features[known], bare[known]]), np.tile(label[known], 2), np.tile(counts[known] / 2, 2)
    weights = belief.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (n * (y - p)) - labelling.doubt * (weights - belief)
        curve = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + labelling.doubt * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, float(np.abs(step).max()))
    return features @ weights


def least_cut(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the source's side of a minimum cut. gains: capacity to the source, or to the sink where it's negative."""
    held = [0.0] * len(gains)
    for i, j, tie in ties:
        held[i] += tie
        held[j] += tie
    # A node whose own capacity is at least that of all its ties follows it in some minimum cut.
    free = {i: k for k, i in enumerate(i for i, gain in enumerate(gains) if abs(gain) < held[i])}
    out = [gain > 0 for gain in gains]
    if not free:
        return out
    source, sink = len(free), len(free) + 1
    rest = [gains[i] for i in free]
    ends: list[int] = []
    room: list[float] = []
    links: list[list[int]] = [[] for _ in range(len(free) + 2)]

    def connect(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            links[start].append(len(ends))
            ends.append(end)
            room.append(capacity)

    for i, j, tie in ties:
        if i in free and j in free:
            connect(free[i], free[j], tie, tie)
        elif i in free or j in free:
            inner, outer = (i, j) if i in free else (j, i)
            rest[free[inner]] += tie if out[outer] else -tie
    for k, gain in enumerate(rest):
        if gain:
            connect(*((source, k) if gain > 0 else (k, sink)), abs(gain), 0.0)
    while (level := _levels(source, links, ends, room))[sink] >= 0:
        _push(source, sink, level, links, ends, room)
    for i, k in free.items():
        out[i] = level[k] >= 0
    return out


def _levels(source: int, links: list[list[int]], ends: list[int], room: list[float]) -> list[int]:
    """Steps from the source over links with room; -1 where none lead."""
    level = [-1] * len(links)
    level[source] = 0
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for link in links[node]:
            if room[link] > 1e-9 and level[ends[link]] < 0:
                level[ends[link]] = level[node] + 1
                queue.append(ends[link])
    return level


def _push(source: int, sink: int, level: list[int], links: list[list[int]], ends: list[int], room: list[float]) -> None:
    """Fill all shortest paths from source to sink."""
    tried = [0] * len(links)
    path: list[int] = []
    node = source
    while True:
        if node == sink:
            flow = min(room[link] for link in path)
            for link in path:
                room[link] -= flow
                room[link ^ 1] += flow
            full = next(k for k, link in enumerate(path) if room[link] <= 1e-9)
            node = ends[path[full] ^ 1]
            del path[full:]
        elif tried[node] < len(links[node]):
            link = links[node][tried[node]]
            if room[link] > 1e-9 and level[ends[link]] == level[node] + 1:
                path.append(link)
                node = ends[link]
            else:
                tried[node] += 1
        elif path:
            node = ends[path.pop() ^ 1]
            tried[node] += 1
        else:
            return


def main_text(html: str, odds: list[float], labelling: Labelling = Labelling()) -> str:
    """The content blocks of a page, joined by spaces. odds: log odds of content by looks."""
    found = blocks(html)
    ties, last = [], {}
    for i, block in enumerate(found):
        if i:
            before = found[i - 1]
            ties.append((i - 1, i, labelling.neighbours / (1 + abs(block.depth - before.depth) + (block.element != before.element))))
        if last.get(block.element, i - 1) != i - 1:
            ties.append((last[block.element], i, labelling.siblings))
        last[block.element] = i
    content = least_cut([odds[looks(block)] for block in found], ties)
    return " ".join(block.text for block, stays in zip(found, content, strict=True) if stays)


def looks_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages to (looks, number of blocks)."""
    counts: Counter[int] = Counter()
    for batch in batches:
        for html in batch.column(0):
            counts.update(map(looks, blocks(html.as_py() or "")))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), type=pa.int64()), pa.array(list(counts.values()), type=pa.int64())], names=["looks", "n"])


def text_batches(batches: Iterator[pa.RecordBatch], odds: list[float], labelling: Labelling) -> Iterator[pa.RecordBatch]:
    """(html, other columns...) to (the other columns..., main text)."""
    for batch in batches:
        texts = [main_text(html.as_py() or "", odds, labelling) for html in batch.column(0)]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, type=pa.string())], names=[*batch.schema.names[1:], "_main_text"])


def content_odds(pages: DataFrame, html_column: str, labelling: Labelling = Labelling()) -> list[float]:
    """Log odds of content by looks, learnt from about learnt_pages pages, picked by a hash of the page."""
    n = pages.count()
    share = min(1.0, labelling.learnt_pages / max(n, 1))
    picked = pages.select(F.col(html_column).cast("string").alias("html")).where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = np.zeros(math.prod(SHAPE))
    for row in picked.mapInArrow(looks_batches, "looks long, n long").groupBy("looks").agg(F.sum("n").alias("n")).collect():
        counts[row["looks"]] = row["n"]
    return fit(counts, labelling).tolist()


def extract_main_text(pages: DataFrame, html_column: str = "html", labelling: Labelling = Labelling()) -> DataFrame:
    """The other columns of pages with text, the main text, and n_chars, its length; columns of these names are replaced.

    A NULL, empty or text-free page gives an empty text. Broken markup never fails. Repeated pages get equal
    texts. An empty table gives an empty result.
    """
    odds = content_odds(pages, html_column, labelling)
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    columns = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept), "_main_text string"])
    return pages.select(F.col(html_column).cast("string").alias("_html"), *(F.col(f"`{c}`") for c in kept)) \
        .mapInArrow(lambda batches: text_batches(batches, odds, labelling), columns) \
        .withColumnRenamed("_main_text", "text").withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
