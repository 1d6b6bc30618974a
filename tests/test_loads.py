"""Load jobs: idempotent snapshot loads with audit counts, incremental merges against the
set-wise result, tombstones, override sync, and account linking against a brute-force closure."""

from __future__ import annotations

import os
import random
import re
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators import runlog
from tallyline.operators.identity import component_stars, connected_components
from tallyline.operators.key_places import find_places, in_partitions
from tallyline.operators.snapshot_load import load_snapshots, snapshot_table
from tallyline.operators.table_merge import merge_extracts, upsert_table
from tallyline.operators.version_merge import newest_versions
from tallyline.plans.loads import sync_overrides
from tallyline.session import fresh_path
from tallyline.sources.tables import read_table
from tallyline.sources.writers import write_table


def test_snapshot_load_twice_counts_and_keeps(spark, data_dir):
    landing = os.path.join(data_dir, "account_snapshots.parquet")
    root = fresh_path(spark, "test_load")
    first, last = date(2026, 7, 1), date(2026, 7, 3)
    load_snapshots(spark, landing, f"{root}/t", f"{root}/log", first, last)
    again = load_snapshots(spark, landing, f"{root}/t", f"{root}/log", first, last)
    log = runlog.read(spark, f"{root}/log").orderBy("logged_at").collect()
    runs = [log[:3], log[3:]]
    assert all(r.status == "SUCCESS" for r in log)
    assert sum(r.inserted_rows for r in runs[0]) > 0 and sum(r.inserted_rows for r in runs[1]) == 0
    assert sum(r.updated_rows for r in runs[1]) == sum(r.inserted_rows + r.updated_rows for r in runs[0])
    expected = snapshot_table(read_table(spark, data_dir, "account_snapshots").where(F.col("dt").between(first, last)))
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_snapshot_load_refuses_unbounded_range(spark, data_dir):
    landing = os.path.join(data_dir, "account_snapshots.parquet")
    try:
        load_snapshots(spark, landing, "/nonexistent", "/nonexistent", None, date(2026, 7, 1))
    except ValueError:
        return
    raise AssertionError("an unbounded load must be refused")


def test_empty_upload_date_is_logged(spark, data_dir):
    landing = os.path.join(data_dir, "account_snapshots.parquet")
    root = fresh_path(spark, "test_empty")
    load_snapshots(spark, landing, f"{root}/t", f"{root}/log", date(2030, 1, 1), date(2030, 1, 1))
    assert [r.status for r in runlog.read(spark, f"{root}/log").collect()] == ["EMPTY"]


COLUMNS = ["k", "v", "updated_at"]
SCHEMA = "k long, v long, updated_at timestamp_ntz, dt date"


def _sequential(rows):
    """The merge rule applied one extract at a time, in plain Python."""
    stored = {}
    for d in sorted({r[3] for r in rows}):
        batch = {}
        for k, v, u, _ in (r for r in rows if r[3] == d):
            cand = (u is not None, u or datetime.min, v is not None, v if v is not None else 0)
            if k not in batch or cand > batch[k][0]:
                batch[k] = (cand, (k, v, u))
        for k, (_, row) in batch.items():
            if k not in stored:
                stored[k] = row
            elif row[2] is not None and stored[k][2] is not None and row[2] > stored[k][2]:
                stored[k] = row
    return sorted(stored.values())


row_strategy = st.tuples(
    st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: datetime(2026, 1, 1, h))),
    st.integers(0, 3).map(lambda d: date(2026, 1, 1) + timedelta(days=d)),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=12))
def test_set_wise_merge_equals_sequential(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in newest_versions(df, "k", COLUMNS).collect())
    assert got == _sequential(rows)


@settings(max_examples=10, deadline=None)
@given(st.lists(row_strategy, min_size=1, max_size=12), st.integers(0, 3))
def test_incremental_merge_equals_set_wise(spark, rows, split):
    """Stored table from the early extracts, then one batch with the rest, equals merging all."""
    cut = date(2026, 1, 1) + timedelta(days=split)
    df = spark.createDataFrame(rows, SCHEMA)
    early, late = df.where(F.col("dt") < F.lit(cut)), df.where(F.col("dt") >= F.lit(cut))
    stored = newest_versions(early, "k", COLUMNS)
    touched = merge_extracts(stored, late, "k", COLUMNS).drop("_action")
    result = stored.join(touched.select("k"), "k", "left_anti").unionByName(touched)
    assert sorted(tuple(r) for r in result.collect()) == _sequential(rows)


def test_partitioned_upsert_moves_trip_between_months(spark):
    """A trip whose date moves to another month keeps one row, in the new partition."""
    root = fresh_path(spark, "test_upsert")
    schema = "k long, trip_date date, updated_at timestamp_ntz, dt date"
    part = ("trip_month", F.date_format(F.col("trip_date"), "yyyy-MM"))
    cols = ["k", "trip_date", "updated_at"]
    first = spark.createDataFrame([(1, date(2026, 1, 31), datetime(2026, 2, 1), date(2026, 2, 1))], schema)
    moved = spark.createDataFrame([(1, date(2026, 2, 1), datetime(2026, 2, 3), date(2026, 2, 3)),
                                   (None, date(2026, 2, 1), datetime(2026, 2, 3), date(2026, 2, 3))], schema)
    upsert_table(spark, first, f"{root}/t", f"{root}/log", "k", cols, date(2026, 2, 1), "test", part)
    stats = upsert_table(spark, moved, f"{root}/t", f"{root}/log", "k", cols, date(2026, 2, 3), "test", part)
    rows = spark.read.parquet(f"{root}/t").collect()
    assert len(rows) == 1 and rows[0].trip_month == "2026-02"
    assert (stats["updated"], stats["rejected"]) == (1, 1)


def test_override_sync_inserts_updates_deletes(spark):
    # Made-up override decisions for the test.
    schema = "company_code string, override string, reason string, decided_by string, decided_on date, updated_at timestamp_ntz"
    table = fresh_path(spark, "test_overrides")
    before = spark.createDataFrame([("A", "test", "r", None, date(2026, 1, 1), None),
                                    ("B", "keep", "r", None, date(2026, 1, 1), None)], schema)
    sync_overrides(spark, before, table)
    after = spark.createDataFrame([("A", "exclude", "r2", None, date(2026, 2, 1), None),
                                   ("C", "keep", "r", None, date(2026, 2, 1), None)], schema)
    actions = {r.company_code: r.action for r in sync_overrides(spark, after, table).collect()}
    assert actions == {"A": "update", "B": "delete", "C": "insert"}
    assert sorted(r.company_code for r in spark.read.parquet(table).collect()) == ["A", "C"]


def _closure(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_closure_on_random_graphs(spark):
    rnd = random.Random(7)
    for size in (5, 30, 60):
        nodes = [f"A{i:03d}" for i in range(size)]
        edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(size // 2)]
        edges += [(nodes[i], nodes[i + 1]) for i in range(0, size - 1, 3)]  # long chains
        v = spark.createDataFrame([(n,) for n in nodes], "company_code string")
        e = spark.createDataFrame(edges, "u string, v string")
        got = {r.company_code: r.component_id for r in connected_components(v, e).collect()}
        assert got == _closure(nodes, edges)


def test_a_round_of_linking_reads_each_edge_once_a_step(spark):
    """A chain that takes a few rounds; every step runs a task for each partition of the edges, not two."""
    chain = spark.range(0, 40, 1, 16).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("linking", "")
    try:
        stars = component_stars(chain)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, stars.collect())) == [(0, n) for n in range(1, 41)]
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("linking") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= 16


def test_company_day_partition_is_replaced(spark, data_dir):
    """Writing one date twice leaves one copy, equal to that date's rows of the full table."""
    from tallyline.plans.loads import company_daily_rows, write_company_day

    root = fresh_path(spark, "test_company_day")
    day = date(2024, 3, 1)
    write_company_day(spark, data_dir, f"{root}/t", f"{root}/log", day)
    write_company_day(spark, data_dir, f"{root}/t", f"{root}/log", day)
    stored = spark.read.parquet(f"{root}/t")
    full = company_daily_rows(spark, data_dir).where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
    got = stored.select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert [(r.status, r.inserted_rows) for r in runlog.read(spark, f"{root}/log").collect()] == [("SUCCESS", stored.count())] * 2


def test_runs_of_extracts_equal_merging_them_in_turn(spark):
    """Counts per extract against a plain loop; versions are missing, equal, older and newer."""
    from tallyline.operators.table_merge import extract_runs

    rnd = random.Random(5)
    rows = [(rnd.choice([None, *range(12)]), date(2026, 1, 1 + rnd.randrange(9)),
             rnd.choice([None, *(datetime(2026, 1, d) for d in range(1, 8))])) for _ in range(150)]
    stored, want = {}, []
    for day in sorted({r[1] for r in rows}):
        batch = {}
        for key, dt, version in rows:
            if dt == day and key is not None:
                batch[key] = max(batch.get(key) or datetime.min, version or datetime.min)
        new = [k for k in batch if k not in stored]
        changed = [k for k in batch if k in stored and stored[k] > datetime.min and batch[k] > stored[k]]
        stored |= {k: batch[k] for k in new + changed}
        want.append((day, len(new), len(changed), sum(1 for r in rows if r[1] == day and r[0] is None)))
    got = extract_runs(spark.createDataFrame(rows, "trip_id long, dt date, updated_at timestamp_ntz"), "trip_id").collect()
    assert sorted(tuple(r) for r in got) == want


def test_one_merge_of_many_extracts_logs_and_stores_what_merging_in_turn_does(spark, data_dir):
    from tallyline.plans import loads

    key, columns, part, _ = loads.SOURCE_TABLES["trips"]
    extracts = read_table(spark, data_dir, "trips")
    days = sorted(r.dt for r in extracts.select("dt").distinct().collect())
    days = [*days[:4], *days[-3:]]
    extracts = extracts.where(F.col("dt").isin(days)).persist()
    root = fresh_path(spark, "turns")

    def merge(batch, table: str, day: date, **options) -> None:
        upsert_table(spark, batch, f"{root}/{table}", f"{root}/{table}_log", key, list(columns), day, "merge", loads._partition_expr(part), **options)

    for day in days:
        merge(extracts.where(F.col("dt") == F.lit(day)), "turns", day)
    merge(extracts.where(F.col("dt") < F.lit(days[3])), "ranges", days[2], log_extracts=True)
    merge(extracts.where(F.col("dt") >= F.lit(days[3])), "ranges", days[-1], log_extracts=True, sort_by=["company_seq", "trip_date"])
    one, other = (spark.read.parquet(f"{root}/{t}").select(*columns) for t in ("turns", "ranges"))
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
    one, other = (sorted((r.target_date, r.inserted_rows, r.updated_rows, r.status) for r in runlog.read(spark, f"{root}/{t}_log").collect())
                  for t in ("turns", "ranges"))
    assert one == other and len(one) == len(days)


def test_trip_merge_logs_every_extract(spark, data_dir):
    from tallyline.plans import loads, source

    log = loads.trip_merge_runs(spark, data_dir).collect()
    trips = read_table(spark, data_dir, "trips")
    assert len(log) == trips.select("dt").distinct().count()
    assert sum(r.inserted for r in log) == source.trip_version_merge(spark, data_dir).count()


def test_nightly_merge_reads_only_partitions_with_its_keys(spark):
    """Trips of three months; the batch edits one of May, moves another from March to April and adds a new one."""
    schema = "trip_id long, trip_date date, updated_at timestamp_ntz, dt date"
    root, month = fresh_path(spark, "places"), ("trip_month", F.date_format("trip_date", "yyyy-MM"))
    columns = ["trip_id", "trip_date", "updated_at"]

    def merge(rows: list[tuple]) -> None:
        upsert_table(spark, spark.createDataFrame(rows, schema), f"{root}/t", f"{root}/log", "trip_id", columns, date(2026, 6, 1), "merge", month)

    merge([(i, date(2026, m, 2), datetime(2026, 5, 1), date(2026, 5, 1)) for i, m in enumerate([2, 3, 3, 5, 5])])
    edited = [(3, date(2026, 5, 9), datetime(2026, 5, 2), date(2026, 5, 2)), (1, date(2026, 4, 1), datetime(2026, 5, 2), date(2026, 5, 2)),
              (9, None, None, date(2026, 5, 2))]
    places = find_places(spark, f"{root}/t", spark.createDataFrame(edited, schema), "trip_id", "trip_month")
    assert sorted(map(tuple, places.collect())) == [(1, "2026-03"), (3, "2026-05")]
    some = spark.read.parquet(f"{root}/t").where(in_partitions("trip_month", ["2026-03", None]))
    assert re.search(r"PartitionFilters: \[[^\]]*trip_month", some._jdf.queryExecution().executedPlan().toString())
    files = {f for f in spark.read.parquet(f"{root}/t").inputFiles() if "2026-02" in f}
    merge(edited)
    assert files <= set(spark.read.parquet(f"{root}/t").inputFiles())
    stored = {r.trip_id: (r.trip_month, r.trip_date) for r in spark.read.parquet(f"{root}/t").collect()}
    assert stored == {0: ("2026-02", date(2026, 2, 2)), 1: ("2026-04", date(2026, 4, 1)), 2: ("2026-03", date(2026, 3, 2)),
                      3: ("2026-05", date(2026, 5, 9)), 4: ("2026-05", date(2026, 5, 2)), 9: (None, None)}
    merge(edited)
    assert spark.read.parquet(f"{root}/t").count() == 6


def test_reading_one_customer_of_a_sorted_table_skips_most_rows(spark):
    path = fresh_path(spark, "sorted")
    rows = spark.range(400_000).select((F.col("id") * 7919 % 1000).alias("company_seq"), F.lit("2026-05").alias("month"), "id")
    write_table(rows, path, ["month"], ["company_seq", "id"])
    one = spark.read.parquet(path).where("company_seq = 500")
    assert one.count() == 400
    plan = one.select("id")
    plan.collect()
    scan = plan._jdf.queryExecution().executedPlan()
    while scan.children().size():
        scan = scan.children().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000
