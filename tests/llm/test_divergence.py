"""Source divergence against plain Python, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tallyline.llm.divergence import Audit, shares, source_divergence
from tallyline.llm.perfect_hash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], audit: Audit) -> set[tuple]:
    held, counts = defaultdict(Counter), {}
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held[lang or ""].update(set(terms))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
    out = set()
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= audit.least_documents]
        sources = {s: c for (at, s), c in counts.items() if at == lang}

        def share(count: Counter, kept: list[str] = kept) -> list[int]:
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10**9 * (count[t] + 1) // total for t in kept]

        def gaps(p: list[int], q: list[int]) -> list[int]:
            return [(a - b) ** 2 // b for a, b in zip(p, q, strict=True)]

        whole = share(sum(sources.values(), Counter()))
        for source, count in sources.items():
            pairs = [(-sum(gaps(share(count), share(other))), name.encode(), name) for name, other in sources.items() if name != source]
            terms = [(-gap, t.encode(), t) for t, gap, p, q in zip(kept, gaps(share(count), whole), share(count), whole, strict=True) if count[t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[: audit.best])):
                out |= {(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)}
    return out


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 63, (2, 30_000), dtype=np.uint64)
    for n in (0, 1, 2, 63, 20_000):
        function = PerfectHash.unpack(PerfectHash.build(keys[0, :n], keys[1, :n]).pack())
        assert sorted(function.find(keys[0, :n], keys[1, :n]).tolist()) == list(range(n)) and len(function) == n
        assert (function.find(keys[0, 20_000:], keys[1, 20_000:]) == -1).all()
        assert (function.find(keys[0, :n], keys[1, :n] + np.uint64(1)) == -1).all()


def test_shares_stay_exact_with_large_counts():
    counts, total = np.array([0, 5, 10**14, 3 * 10**14]), 3 * 10**14 + 7
    assert shares(counts, np.array(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_divergence_equals_plain_python(spark):
    r = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}é" for i in range(300)]
    rows = [(" ".join(r.choices(words, weights=range(1, 301), k=r.randrange(40))), r.choice(["en", "de", None]), f"s{r.randrange(4)}") for _ in range(150)]
    rows += [(None, "en", "s9"), ("", "xx", "a"), ("rare only", "xx", None), ("rare", "yy", "b"), ("The THE the @x_y " * 5000, "en", "s1"), rows[0], rows[0]]
    documents = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, term int, item string")
    # The second setting has many shards, rounds, blocks and partial results.
    for audit in (Audit(), Audit(best=7, shard_terms=16, round_terms=50, block=64, held_terms=30, held_slots=100)):
        got = [tuple(row) for row in source_divergence(documents, audit=audit).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, audit)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
