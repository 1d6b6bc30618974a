"""Merges of stored tables in the cases that once lost or doubled rows. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyline.operators import runlog
from tallyline.operators.table_merge import upsert_table
from tallyline.operators.version_merge import newest_versions
from tallyline.session import fresh_path
from tallyline.sources.extract import extract_changes
from tallyline.sources.tables import read_table
from tallyline.sources.writers import overwrite_partitions
from tallyline.streaming.ingest import upsert_trip_stream

SCHEMA = "trip_id long, trip_date date, note string, updated_at timestamp_ntz, dt date"
COLUMNS = ["trip_id", "trip_date", "note", "updated_at"]


def test_trip_that_gets_a_date_is_stored_once(spark):
    table = fresh_path(spark, "null_partition")
    month = ("trip_month", F.date_format("trip_date", "yyyy-MM"))
    for day, trip_date in ((1, None), (2, date(2026, 3, 4))):
        rows = spark.createDataFrame([(7, trip_date, "x", datetime(2026, 5, day), date(2026, 5, day))], SCHEMA)
        upsert_table(spark, rows, table, f"{table}_log", "trip_id", COLUMNS, date(2026, 5, day), "merge", month)
    assert [tuple(r) for r in spark.read.parquet(table).select("trip_id", "trip_date").collect()] == [(7, date(2026, 3, 4))]


def test_later_version_wins_where_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(1, None, note, at, date(2026, 3, 9)) for note, at in
                                      (("early", datetime(2026, 3, 8, 2, 30)), ("late", datetime(2026, 3, 8, 3, 15)))], SCHEMA)
        assert newest_versions(rows, "trip_id", COLUMNS).first().note == "late"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_extract_that_is_now_empty_replaces_the_old_one(spark):
    landing = fresh_path(spark, "landing")
    rows = spark.createDataFrame([(1, datetime(2026, 5, 1, 12))], "id long, at timestamp_ntz")
    assert extract_changes(rows, "at", None, None, landing, date(2026, 5, 2)) == 1
    assert extract_changes(rows.where("id > 1"), "at", None, None, landing, date(2026, 5, 2)) == 0
    assert spark.read.schema("id long, at timestamp_ntz, dt date").parquet(landing).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_trip_stream_ignores_how_files_fall_into_batches(spark, order):
    root = fresh_path(spark, "trip_batches")
    rows = [(1, None, "z", datetime(2026, 5, 1), date(2026, 5, 2)), (1, None, "a", datetime(2026, 5, 1), date(2026, 5, 2)),
            (1, None, "later file", datetime(2026, 5, 1), date(2026, 5, 3))]
    for i in order:
        spark.createDataFrame([rows[i]], SCHEMA).write.mode("append").partitionBy("dt").parquet(f"{root}/landing")
        upsert_trip_stream(spark, f"{root}/landing", f"{root}/trips", f"{root}/log", f"{root}/checkpoint", COLUMNS, 1).awaitTermination()
    want = newest_versions(spark.createDataFrame(rows, SCHEMA), "trip_id", COLUMNS).collect()
    assert spark.read.parquet(f"{root}/trips").select(*COLUMNS).collect() == want


def test_trip_stream_rewrites_only_what_a_batch_changes(spark):
    """A second batch moves a trip from March to April, repeats one, adds one to May and has a row without an id."""
    root = fresh_path(spark, "trip_changes")
    days = [[(1, date(2026, 3, 1)), (2, date(2026, 2, 1)), (3, date(2026, 2, 2))], [(1, date(2026, 4, 1)), (2, date(2026, 2, 1)), (4, date(2026, 5, 1)), (None, None)]]
    files = []
    for n, rows in enumerate(days, 1):
        at = datetime(2026, 6, 1)
        spark.createDataFrame([(i, d, "x", at.replace(day=n) if i == 1 else at, date(2026, 6, n)) for i, d in rows], SCHEMA) \
            .coalesce(1).write.mode("append").partitionBy("dt").parquet(f"{root}/landing")
        upsert_trip_stream(spark, f"{root}/landing", f"{root}/trips", f"{root}/log", f"{root}/checkpoint", COLUMNS).awaitTermination()
        files.append({f for f in spark.read.parquet(f"{root}/trips").inputFiles() if "2026-02" in f})
    assert files[0] == files[1]
    stored = spark.read.parquet(f"{root}/trips").select("trip_id", F.col("trip_month").cast("string"))
    assert sorted(map(tuple, stored.collect())) == [(1, "2026-04"), (2, "2026-02"), (3, "2026-02"), (4, "2026-05")]
    log = runlog.read(spark, f"{root}/log").orderBy("target_date").select("inserted_rows", "updated_rows", "rejected_rows")
    assert list(map(tuple, log.collect())) == [(3, 0, 0), (1, 1, 1)]


def test_stream_keeps_one_file_for_each_range_of_ids_that_lie_far_apart(spark):
    root = fresh_path(spark, "sparse_ids")
    rows = spark.range(40, numPartitions=4).select((F.col("id") % 5 * 1_000_000_000 + F.col("id")).alias("trip_id"), F.lit(date(2026, 3, 1)).alias("trip_date"),
                                                   F.lit("x").alias("note"), F.lit("2026-05-01").cast("timestamp_ntz").alias("updated_at"), F.lit(date(2026, 5, 2)).alias("dt"))
    rows.write.partitionBy("dt").parquet(f"{root}/landing")
    upsert_trip_stream(spark, f"{root}/landing", f"{root}/trips", f"{root}/log", f"{root}/checkpoint", COLUMNS).awaitTermination()
    received = spark.read.parquet(f"{root}/trips_extracts")
    assert len(received.inputFiles()) == 5 and received.count() == 40 and spark.read.parquet(f"{root}/trips").count() == 40


def test_large_partitions_are_written_by_several_tasks(spark):
    target = fresh_path(spark, "spread")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("2026-01").alias("month"))
        overwrite_partitions(spark, rows, target, ["month"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(spark.read.parquet(target).inputFiles()) > 1


@pytest.fixture
def broken_date(spark, data_dir, monkeypatch):
    """Three trips; two are deleted, one by an extract dated long before year 1, as a lost timestamp leaves it."""
    from tallyline.plans import loads

    types = dict(read_table(spark, data_dir, "trips").dtypes)
    trips = spark.createDataFrame([(i, date(2026, 4, 1), date(2026, 5, min(i, 2))) for i in (1, 2, 3)], "trip_id long, trip_date date, dt date")
    trips = trips.select(*[F.col(c) if c in trips.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])
    dead = spark.createDataFrame([(1, 106_751_989), (3, 0)], "trip_id long, before int").selectExpr(
        "trip_id", "1L as company_seq", "date'2026-04-01' as trip_date", "cast(null as timestamp_ntz) as updated_at", "date_sub(date'1970-01-01', before) as dt")
    made = {"trips": trips, "trip_tombstones": dead}
    monkeypatch.setattr(loads, "read_table", lambda spark, base, name: made[name] if name in made else read_table(spark, base, name).limit(0))
    return loads


def test_source_merge_takes_an_extract_with_a_broken_date(spark, data_dir, broken_date):
    log = broken_date.source_daily_merge(spark, data_dir)
    assert {r.job_name: r.inserted_rows for r in log.collect()}["merge_trips"] == 2
    stored = [f for f in log.inputFiles()][0].rpartition("/run_log")[0]
    assert spark.read.parquet(f"{stored}/trip_tombstones").count() == 2


def test_tombstone_with_a_broken_date_is_applied(spark, data_dir, broken_date):
    assert {r.trip_id: r.is_deleted for r in broken_date.tombstone_job(spark, data_dir).collect()} == {1: True, 2: None, 3: True}
