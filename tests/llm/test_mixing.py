"""Where a quota ends within a block, against a plain running sum."""

from __future__ import annotations

import random

from tallyline.llm.mixing import last_taken, place_documents


def test_last_taken_equals_running_sum(spark):
    r = random.Random(11)
    rows, cut, expected = [], [], {}
    for block in range(12):
        spread = 63 if block % 2 else 55  # every second block has all its draws in a few slices
        draws = sorted({r.randrange(-(1 << spread), 1 << spread) for _ in range(block * 8 + 1)})
        sizes = [r.choice([0, 1, 5, 200]) for _ in draws]
        sizes[-1] += 1
        source = None if block % 3 == 0 else "a"
        rows += [(source, block, d, n) for d, n in zip(draws, sizes, strict=True)]
        room = r.random() * sum(sizes) * (block != 5)
        cut.append((source, block, float(room)))
        total = 0
        for d, n in zip(draws, sizes, strict=True):
            total += n
            if total - n / 2 <= room:
                expected[source, block] = d
    got = last_taken(spark.createDataFrame(rows, "source string, block int, draw long, size long"),
                     spark.createDataFrame(cut, "source string, block int, room double")).collect()
    assert {(x.source, x.block): x.last for x in got} == expected


def test_documents_without_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} of some words", "ab"[i % 2]) for i in range(400)]
    placed = place_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken = {s: sum(x.size * len(x.placements) for x in placed if x.source == s) for s in "ab"}
    assert all(abs(taken[x.source] - x.target) <= 5 for x in placed)
