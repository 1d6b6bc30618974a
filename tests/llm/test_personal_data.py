"""Personal data: the query against plain patterns, what the field adds, and its chances against exhaustive ones."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np

from tallyline.llm.personal_data import KINDS, document_personal_data, luhn, personal_data, propagate
from tallyline.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    return kind == "email" or (14 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 10 <= len(digits) <= 15)


def test_query_equals_plain_patterns(spark, data_dir):
    small = os.path.join(os.path.dirname(data_dir), "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small, "documents").select("doc_id", "text").collect()}
    got = document_personal_data(spark, small).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id]
        spans = sorted((m.start(), k, m.end()) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text) if _holds(kind, m[0]))
        written = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == i for _, k, _ in spans) for i in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(filter(None, row.spans.split(",")))
        assert row.n_spans == len(list(filter(None, row.spans.split(","))))


def test_field_finds_what_patterns_pass_over(spark):
    # All values are made up for the test.
    r = random.Random(5)

    def number(n: int, good: bool) -> str:
        while True:
            digits = "".join(r.choices("123456789", k=n))
            if luhn(digits) == good:
                return digits

    rows = [f"call +1 ({r.randint(200, 999)}) 555-{r.randint(1000, 9999)} or pay by {number(16, True)} or write to u{i}@mail.example.com" for i in range(60)]
    rows += [f"order {number(16, False)} of 2024-05-{i % 28 + 10}, look at example.com for part {i}" for i in range(60)]
    clean = range(60, 120)
    card = number(16, True)
    hard = {
        "call (212) 555-0147 now": ["(212) 555-0147"],
        "+1 (826) 555-4081 190.137.223.20": ["+1 (826) 555-4081"],
        f"{number(16, False)} {card} is in it": [card],
        "mail joe [at] mail.example [dot] com today": ["joe [at] mail.example [dot] com"],
        "joe@mail.example.com, that is joe at mail dot example dot com": ["joe@mail.example.com", "joe at mail dot example dot com"],
        "from +1 (305) 555-0188, again 305.555.0188": ["+1 (305) 555-0188", "305.555.0188"],
    }
    rows += hard
    found = {x.doc_id: [rows[x.doc_id][s.start : s.end] for s in x.spans]
             for x in personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert not any(found[i] for i in clean)
    assert {rows[i]: [v for v in found[i] if v in hard[rows[i]]] for i in range(120, len(rows))} == hard


def test_chances_equal_exhaustive_ones_on_trees():
    r = np.random.default_rng(3)
    for n in (1, 2, 5, 6):
        own = r.normal(size=(n, 3))
        right = np.arange(1, n)
        left = np.array([r.integers(0, k) for k in right], dtype=int)
        strength = r.uniform(0, 3, n - 1)
        total = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=n):
            y = np.array(labels)
            total[np.arange(n), y] += np.exp(own[np.arange(n), y].sum() + strength[y[left] == y[right]].sum())
        assert np.allclose(propagate(own, left, right, strength, 50), total / total.sum(axis=1, keepdims=True), atol=1e-3)
