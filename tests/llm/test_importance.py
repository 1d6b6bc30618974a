"""Importance draws against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tallyline.llm.importance import CrcShift, Draw, importance_draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["Red fox; red FOX 12 é", "", None, "  \n", "fox", "ÀB c" * 40, "a b c d e f " * 3000, "a b c d e f " * 3000, "x" * 70_000 + " y"]


def ngrams(text: str | None, longest: int) -> list[bytes]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows: list[tuple], target: list, draw: Draw) -> list[tuple]:
    features = [[crc32(x) % draw.buckets for x in ngrams(text, draw.longest)] for _, text in rows]
    corpus, wanted = Counter(b for f in features for b in f), Counter(crc32(x) % draw.buckets for t in target for x in ngrams(t, draw.longest))
    s, t = sum(corpus.values()) + draw.buckets, sum(wanted.values()) + draw.buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(draw.buckets)]
    out = []
    for (key, text), found in zip(rows, features, strict=True):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(ngrams(text, 1))])
    enough = sorted((r for r in out if r[4] >= draw.least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(enough[: len(enough) * draw.percent // 100])}
    return sorted(((*r[:4], rank.get(id(r))) for r in out), key=str)


def test_crc_shift_appends_zero_bytes():
    shift, lengths = CrcShift(), np.array([0, 1, 2, 7, 64, 1000, 70_001])
    got = shift(np.full(len(lengths), crc32(b"some text"), dtype=np.uint32), lengths)
    assert [int(x) ^ crc32(bytes(int(n))) for x, n in zip(got, lengths, strict=True)] == [crc32(b"some text" + bytes(int(n))) for n in lengths]


def test_draw_equals_plain_python(spark):
    rows = [*enumerate(TEXTS), (None, "nothing known of this row"), (7, TEXTS[7]), *((100 + i, f"fox {i} " * (i % 9)) for i in range(60))]
    target = ["the red fox", None, "a fox 12"]
    documents = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, weight int, id string")
    for draw in (Draw(), Draw(buckets=97, longest=3, percent=60, least_words=2)):
        got = importance_draw(documents, spark.createDataFrame([(t,) for t in target], "text string"), draw=draw)
        assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, target, draw)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert importance_draw(none, some).count() == 0
    assert [r["rank"] for r in importance_draw(some, none).collect()] == [None]
