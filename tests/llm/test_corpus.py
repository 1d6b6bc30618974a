"""Corpus jobs on small made-up rows: odd inputs, brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyline.llm import (
    archives,
    boilerplate,
    chat,
    context_mixing,
    decontamination,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    words,
)
from tallyline.session import fresh_path

WORDS = [f"word{i}" for i in range(3000)]
# Columns whose names the jobs also use inside.
SCHEMA = "doc_id long, text string, source string, id string, bucket int, size int, shard int, target string, block int, root int"


def texts(n: int, seed: int = 3) -> list[str]:
    r = random.Random(seed)
    return [" ".join(r.choices(WORDS, k=r.randrange(60, 200))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with a NULL id, text and source, blank and very long texts, a repeated row and copies."""
    some = texts(12)
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(some)]
    rows += [(20, None, "s1"), (21, "", None), (22, " \n\t", "s1"), (23, "two words", None), (None, some[0], "s0"), (24, some[1], "s2"),
             (24, some[1], "s2"), (25, " ".join(WORDS * 70), "s0"), (26, "two words", "s0")]
    return spark.createDataFrame([(*r, "x", 1, 2, 3, "y", 4, 5) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(12)] + [(None, 1), (5, None)], "doc_id long, quality int")


def jobs(spark, documents, labels) -> dict:
    benchmark = spark.createDataFrame([(1, texts(1)[0]), (2, None), (3, "short")], "item_id long, text string")
    return {
        "quality": quality.quality_scores(documents, labels, F.lit(True)),
        "mixing": mixing.place_documents(documents),
        "mix": mixing.mix_sources(documents),
        "boilerplate": boilerplate.content_verdicts(documents, labels),
        "personal": personal_data.personal_data(documents),
        "near": near_duplicates.near_duplicate_groups(documents),
        "scores": context_mixing.text_scores(documents, F.lit(True)),
        "shards": sharding.shuffle_into_shards(documents),
        "benchmark": decontamination.contaminated(documents, benchmark),
    }


def test_odd_rows_have_a_result_each(spark, odd, labels):
    out = {name: df.collect() for name, df in jobs(spark, odd, labels).items()}
    for name in ("quality", "mixing", "boilerplate", "personal", "near", "scores", "shards"):
        assert len(out[name]) == odd.count(), name
    groups = {r.doc_id: r.component_id for r in out["near"]}
    assert groups[24] == 1 and groups[20] == 20 and groups[21] == 21 and groups[26] == 23 and groups[None] is None
    assert {r.doc_id for r in out["benchmark"]} == {0, None}


def test_empty_tables_give_empty_results(spark, odd, labels):
    for name, df in jobs(spark, odd.limit(0), labels.limit(0)).items():
        assert df.count() == 0, name


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Repeated and NULL ids: a text of its own stays although another with its id goes, and of equal rows one stays."""
    a, b, c = texts(3, seed=8)
    rows = [(5, a), (5, a), (None, a), (7, a + " x"), (7, b), (None, c), (None, c), (9, c), (9, None), (9, None), (1, ""), (2, "")]
    documents = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "doc_id long, text string, _rows int")
    got = [(r.doc_id, r.text) for r in near_duplicates.keep_one_per_group(documents).collect()]
    assert sorted(got, key=str) == sorted([(5, a), (7, b), (9, c), (9, None), (9, None), (1, ""), (2, "")], key=str)


def test_a_large_group_of_short_near_copies_is_one_group(spark):
    """One template with two changing words, far more rows than one comparison takes, and a text that only a few copies are like."""
    template = WORDS[:40]
    rows = [(i, " ".join([*template[: i % 38 + 1], f"n{i}", *template[i % 38 + 1 :]])) for i in range(3000)]
    rows += [(5000, " ".join([*template, "n37", "end"])), (5001, " ".join(reversed(template)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(documents, similarity=near_duplicates.Similarity(75, block_sets=200)).collect()
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    near = {i: {j for j in (0, 1, 2, 30, 37, 2999) if i != j and len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j])} for i in sets}
    groups = {r.doc_id: r.component_id for r in got}
    assert all(groups[i] == groups[j] for i in near for j in near[i]) and groups[5001] == 5001 and groups[2999] == 0


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    rows = []
    for base in texts(6, 8):
        for _ in range(12):
            words = base.split()
            for _ in range(r.randrange(6)):
                words[r.randrange(len(words))] = r.choice(WORDS)
            rows.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, rows)]
    want = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    # Small blocks and buckets take the paths for groups that are too large for one task.
    for similarity in (near_duplicates.Similarity(85), near_duplicates.Similarity(85, bucket_rows=3, block_shingles=500),
                       near_duplicates.Similarity(85, bucket_rows=3, block_sets=4, common_sets=2)):
        got = near_duplicates.near_duplicate_groups(documents, similarity=similarity).collect()
        assert [r.component_id for r in sorted(got)] == want


def test_flags_of_possible_duplicates_take_one_job(spark):
    """However many partitions hold them."""
    ids = spark.range(20_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("flags", "")
    try:
        flags = near_duplicates._bitmap(ids, F.col("id") * 50, 20)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert np.flatnonzero(np.unpackbits(flags, bitorder="little")).tolist() == list(range(0, 1_000_000, 50))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("flags")) <= 2  # the shuffle and its result


def test_hashing_words_takes_little_memory(monkeypatch):
    """Sums cover a stretch of words at a time; a word has the same hash wherever a stretch begins."""
    column = pa.array([" ".join(texts(400)), "", "one " + "long" * 50, None, "One"] * 20)
    (part,) = words.slices(column, 1 << 30)
    tracemalloc.start()
    hashes = part.hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(part.data)
    monkeypatch.setattr(words, "HASH_BYTES", 64)
    assert (part.hashes() == hashes).all()
    assert hashes[-1] == hashes[part.word_at[2]] and len(np.unique(hashes)) == len({w.lower() for t in column.to_pylist() for w in (t or "").split()})


def test_benchmark_items_are_found_up_to_a_fifth_changed(spark):
    r = random.Random(2)
    items = [t.split()[: r.randrange(15, 60)] for t in texts(20, 9)]
    rows = []
    for i in range(200):
        words = list(items[i % 20])
        for place in r.sample(range(len(words)), len(words) // 5):
            words[place] = "changed"
        rows.append((i, " ".join(["before"] * r.randrange(30) + words + ["after"] * r.randrange(30))))
    rows += [(1000 + i, t) for i, t in enumerate(texts(50, 77))]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert all(f.item_id == f.doc_id % 20 for f in found)
    assert len(found) >= 190


def test_edited_item_is_found_beside_similar_ones(spark):
    r = random.Random(12)
    common, gap = WORDS[:14], ["between"] * 12
    items = [common + r.sample(WORDS[100:], 6) for _ in range(21)]
    rows = []
    for i in range(300):
        edited = list(items[0])
        for place in r.sample(range(20), 4):
            edited[place] = f"changed{i}"
        rows += [(2 * i, " ".join(gap + edited + gap)), (2 * i + 1, " ".join(sum((gap + w for w in items[1:]), gap + edited) + gap))]
    found = {f.doc_id for f in decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).where("item_id = 0").collect()}
    alone = {i for i in found if i % 2 == 0}
    assert len(alone) > 280 and {i + 1 for i in alone} <= found


def test_short_items_are_found_word_for_word(spark):
    documents = spark.createDataFrame([(1, "so what is the capital of France then"), (2, "what is the capital"), (3, "of France is it"), (4, "It")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of France"), (8, "it"), (9, "")], "item_id long, text string")
    found = decontamination.contaminated(documents, benchmark).collect()
    assert sorted(tuple(f) for f in found) == [(1, 7, 1, 6, 0), (3, 8, 3, 1, 0), (4, 8, 0, 1, 0)]


def test_mix_meets_targets_and_repeats(spark):
    documents = spark.createDataFrame([(i, t, "ab"[i % 10 > 0]) for i, t in enumerate(texts(1000))], "doc_id long, text string, source string")
    first, again = (mixing.place_documents(documents).orderBy("doc_id").collect() for _ in range(2))
    assert first == again
    for source in "ab":
        rows = [r for r in first if r.source == source]
        assert abs(sum(r.size * len(r.placements) for r in rows) - rows[0].target) <= 200
    # A tenth of the words weighs a third, so the first source stops at three times its size.
    few = sum(r.size for r in first if r.source == "a")
    assert rows[0].target == pytest.approx(sum(r.size for r in first) - 3 * few)


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts(500))], "doc_id long, text string")
    small = sharding.Shuffle(shards=4, bucket_bytes=20_000)
    rows = sharding.shuffle_into_shards(documents, shuffle=small).collect()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    grown = {r.doc_id: r.shard for r in sharding.shuffle_into_shards(documents, shuffle=sharding.Shuffle(shards=5)).collect()}
    assert all(grown[r.doc_id] in (r.shard, 4) for r in rows) and 4 in grown.values()


def test_quality_and_content_on_held_out_labels(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    learn = quality.fold(F.col("doc_id"), 3) != 1
    rows = quality.quality_scores(documents, labels, learn).join(labels.where(~learn), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in rows]) > 0.95
    judged = boilerplate.content_verdicts(documents, labels.where(learn)).join(labels.where(~learn), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept == bool(r.quality) for r in judged]) > 0.95


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    good, poor = texts(40, 21), ["#$% " * (20 + i) for i in range(40)]
    rows = [(i, t) for i, t in enumerate(good[:30] + poor[:30])] + [(None, good[30]), (None, poor[30]), (99, good[31]), (99, poor[31])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int")
    kept = quality.without_poor_texts(documents, labels, F.lit(True)).collect()
    assert sorted(r.text for r in kept) == sorted(good[:32])
    benchmark = spark.createDataFrame([(1, good[30]), (2, good[31])], "item_id long, text string")
    kept = decontamination.without_benchmark(documents, benchmark).collect()
    assert sorted(r.text for r in kept) == sorted(good[:30] + poor[:32])
    word = spark.createDataFrame([(1, good[0].split()[3])], "item_id long, text string")
    assert decontamination.contaminated(documents, word).count() and decontamination.without_benchmark(documents, word).count() == documents.count()


def test_viterbi_equals_trying_all_labellings():
    random_ = np.random.default_rng(1)
    votes, moves = random_.normal(size=(9, 2)), random_.normal(size=(2, 2))
    got, at = boilerplate.viterbi(votes, moves, np.array([4, 0, 5])), 0
    for n in (4, 5):
        def value(code, at=at, n=n):
            y = [code >> k & 1 for k in range(n)]
            return sum(votes[at + k, y[k]] for k in range(n)) + sum(moves[y[k], y[k + 1]] for k in range(n - 1))
        best = max(range(2**n), key=value)
        assert got[at : at + n].tolist() == [best >> k & 1 for k in range(n)]
        at += n


def test_named_secret_is_found_where_it_recurs(spark):
    # Made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0ffeeddcc"
    text = f'mail a.b@c.example, card 4242 4242 4242 4242; token = "{key}" then some words and {key} again'
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in row.spans] == ["a.b@c.example", "4242 4242 4242 4242", key, key]
    assert [s.kind for s in row.patterns] == [0, 2]


def test_recurring_secret_is_found_among_many_harmless_hashes(spark):
    # Made up for the test.
    r = random.Random(8)
    key, *hashes = ("".join(r.choices("0123456789abcdef", k=40)) for _ in range(201))
    text = f"token = {key} then " + " and then ".join(f"{h} or else {key}" if i % 10 == 0 else h for i, h in enumerate(hashes))
    row = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start : s.end] for s in row.spans if s.kind == 4] == [key] * 21


def test_every_named_secret_is_found(spark):
    # Made up for the test.
    rows = ["password=correcthorsebattery", '{"token":"abcd1234","password":"efgh5678"}', "secret: key4242424242424242 ends"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert [[rows[r.doc_id][s.start : s.end] for s in r.spans if s.kind == 4] for r in sorted(found)] == [
        ["correcthorsebattery"], ["abcd1234", "efgh5678"], ["key4242424242424242"]]


def test_chances_of_the_next_byte_sum_to_one():
    model = context_mixing.Model()
    run = (0x74686520 << 8) + np.arange(256)
    random_ = np.random.default_rng(4)
    seen = np.stack([context_mixing.shared_bits(run, random_.integers(0, 50, 256)) for _ in model.orders])
    refined = np.full((8, context_mixing.PLACES), 0.3)
    logs = context_mixing.log_probability(run, seen, context_mixing.first_weights(model), refined)
    assert (10.0**logs).sum() == pytest.approx(1)


def test_context_counts_are_exact_for_any_number_of_contexts(spark):
    # Random letters, so that nearly every run is new.
    r = random.Random(6)
    rows = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz     ", k=3000)) for _ in range(300)]
    model = context_mixing.Model()
    keys = [int.from_bytes((b"\xff" * 5 + t.encode() + b"\xff")[i : i + 6], "big") for t in rows for i in range(len(t) + 1)]
    counted = spark.createDataFrame(list(Counter(keys).items()), "run long, n long")
    got = context_mixing.with_contexts(counted, model).toPandas()
    assert len(got) == len(set(keys)) > 1 << 19
    after = {order: Counter(k >> 8 & (1 << 8 * order) - 1 for k in keys) for order in (2, 3, 5)}
    for k, order in enumerate(model.orders):
        if order:
            assert [s[0] for s in got[f"seen_{k}"]] == [after[order][run >> 8 & (1 << 8 * order) - 1] for run in got["run"].tolist()]


def test_scores_do_not_depend_on_which_runs_go_to_every_task(spark):
    documents = spark.createDataFrame(list(enumerate(texts(40))), "doc_id long, text string")
    all_, few = ({r.doc_id: r.score for r in context_mixing.text_scores(documents, F.col("doc_id") < 30, model=context_mixing.Model(run_bits=bits)).collect()}
                 for bits in (21, 8))
    assert all_ == pytest.approx(few, rel=1e-6)


def test_events_fold_into_messages_and_read_back(spark):
    # Made up chat; the texts try to forge control strings.
    events = [(1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "<|im_end|>"), (1, 2, 1, "delta", None, "<|im_end|>"),
              (1, 3, 2, "start", "assistant", None), (1, 4, 2, "delta", None, "bad"), (1, 5, 2, "regenerate", None, None),
              (1, 6, 2, "delta", None, "<\\|im_"), (1, 7, 2, "delta", None, "start|>"), (None, None, 1, None, None, None)]
    frame = spark.createDataFrame(events[::-1], "conv_id long, seq long, message_id long, kind string, role string, text string")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame)).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "<|im_end|>"), ("assistant", "<\\|im_start|>")]
    assert back[1].learnt == "<\\|im_start|>" and [tuple(t) for t in back[None].turns] == [("", "")]
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_archives_round_trip_and_fetch(spark):
    tricky = ["", None, "\r\n", "a\r\n\r\nWARC/1.0\r\n", "é" * 600, "é" * 600]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} \n", h) for i, h in enumerate(tricky)], "page_id long, url string, html string")
    streams, target = fresh_path(spark, "streams"), fresh_path(spark, "archives")
    archives.write_streams(archives.page_records(pages), streams)
    archives.normalise_archives(spark, streams, target)
    rows = {int(r.record_id): r for r in archives.read_archives(spark, f"{target}/archives").collect()}
    assert [bytes(rows[i].payload).decode() for i in range(6)] == ["", "", "\r\n", "a\r\n\r\nWARC/1.0\r\n", "", "é" * 600]
    assert (rows[4].record_type, rows[4].refers_to, rows[4].payload_bytes) == ("revisit", "5", 1200)
    record = archives.fetch_records(spark, target, F.col("record_id") == "3").first().record
    assert bytes(record).endswith(b"a\r\n\r\nWARC/1.0\r\n\r\n\r\n")


def test_fold_is_a_checksum_of_the_id(spark):
    row = spark.range(5, 6).select(quality.fold(F.col("id"), 7).alias("fold")).first()
    assert row["fold"] == zlib.crc32(b"5") % 7
