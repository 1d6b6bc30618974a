"""Merging a batch of change extracts into a stored Parquet table.

``merge_extracts`` handles a batch holding one or several extracts and gives the same rows as
applying them one at a time: a stored key takes the batch's greatest version (earliest extract
holding it) only when that version is strictly newer; a new key takes the batch result of
``newest_versions``. ``upsert_table`` writes the result, rewriting only the partitions that
hold batch keys or their previous rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import runlog
from tallyline.operators.key_places import add_places, find_places, in_partitions
from tallyline.operators.version_merge import insert_new, newest_versions
from tallyline.session import fresh_path
from tallyline.sources.tables import in_calendar
from tallyline.sources.writers import _delete_own, overwrite_partitions, partition_folder, path_exists


def _day_number(col: Column) -> Column:
    return F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date"))


def merge_extracts(stored: DataFrame | None, extracts: DataFrame, key: str, columns: list[str],
                   version: str = "updated_at", extract_col: str = "dt") -> DataFrame:
    """Rows of ``stored`` touched by ``extracts`` after merging them, with ``_action``
    (insert / update / keep) — only keys present in the batch are returned."""
    fresh = newest_versions(extracts, key, columns, version, extract_col)
    if stored is None:
        return fresh.withColumn("_action", F.lit("insert"))
    neg_day = -_day_number(F.col(extract_col))
    newest = extracts.where(F.col(key).isNotNull() & F.col(version).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(version).alias("__version"), neg_day.alias("__extract"), *[F.col(c) for c in columns])).alias("_n"))
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in columns]).withColumn("_stored", F.lit(True))
    batch_keys = fresh.select(F.col(key).alias("_k"))
    joined = batch_keys.join(s, F.col("_k") == F.col(f"s_{key}"), "left") \
        .join(fresh.select(*[F.col(c).alias(f"f_{c}") for c in columns]), F.col("_k") == F.col(f"f_{key}"), "left") \
        .join(newest.withColumnRenamed(key, "_nk"), F.col("_k") == F.col("_nk"), "left")
    action = (
        F.when(F.col("_stored").isNull(), "insert")
        .when(F.coalesce(F.col("_n.__version") > F.col(f"s_{version}"), F.lit(False)), "update")
        .otherwise("keep")
    )
    return joined.select(
        *[F.when(action == "insert", F.col(f"f_{c}")).when(action == "update", F.col(f"_n.{c}"))
          .otherwise(F.col(f"s_{c}")).alias(c) for c in columns],
        action.alias("_action"),
    )


def replace_rows(stored: DataFrame | None, rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows that are final as they are, with ``_action``: insert, update where they differ from the stored row, or keep."""
    new = rows.select(*columns)
    if stored is None:
        return new.withColumn("_action", F.lit("insert"))
    old = stored.select(key, F.struct(*columns).alias("_old"))
    same = F.col("_old").eqNullSafe(F.struct(*columns))
    return new.join(old, key, "left").select(*columns, F.when(F.col("_old").isNull(), "insert").when(same, "keep").otherwise("update").alias("_action"))


def extract_runs(extracts: DataFrame, key: str, version: str = "updated_at", extract_col: str = "dt",
                 stored: DataFrame | None = None) -> DataFrame:
    """What merging each extract in turn changes: (target_date, inserted_rows, updated_rows, rejected_rows).
    stored has the keys and versions that the table holds before.

    A stored version only grows, so a key is updated where an extract's greatest version is over
    all before it; a key that first came without a version never changes. One window over
    (key, extract) pairs tells it for every run at once.
    """
    rejected = extracts.groupBy(F.col(extract_col).alias("target_date")).agg(F.count_if(F.col(key).isNull()).alias("rejected_rows"))
    reduced = extracts.where(F.col(key).isNotNull()).groupBy(key, F.col(extract_col).alias("target_date")) \
        .agg(F.max(version).alias("_version")).withColumn("_run", F.lit(1))
    if stored is not None:
        reduced = reduced.unionByName(stored.select(key, F.lit(None).cast("date").alias("target_date"), F.col(version).alias("_version"), F.lit(0).alias("_run")))
    earlier = Window.partitionBy(key).orderBy("_run", "target_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = reduced.withColumn("_first", F.count("*").over(earlier) == 0) \
        .withColumn("_versioned", F.first("_version").over(earlier).isNotNull()).withColumn("_stored", F.max("_version").over(earlier))
    newer = ~F.col("_first") & F.col("_versioned") & (F.col("_version") > F.col("_stored"))
    counts = runs.where("_run = 1").groupBy("target_date").agg(F.count_if("_first").alias("inserted_rows"), F.count_if(newer).alias("updated_rows"))
    return rejected.join(counts, rejected["target_date"].eqNullSafe(counts["target_date"]), "left").select(
        rejected["target_date"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted_rows", "updated_rows", "rejected_rows")])


def upsert_table(spark: SparkSession, extracts: DataFrame, table_path: str, log_path: str, key: str,
                 columns: list[str], run_date: date, job: str, partition: tuple[str, Column] | None = None,
                 version: str = "updated_at", append_only: bool = False,
                 sort_by: list[str] | None = None, log_extracts: bool = False) -> dict:
    """Merge ``extracts`` into the table at ``table_path`` and log affected rows.

    ``partition`` is (column name, expression) for a derived partition column such as the month
    of ``trip_date``; only partitions that hold batch keys are then read and written, and their rows are arranged by
    ``sort_by``. Rows with a NULL key are rejected and counted. With ``append_only`` stored
    keys are never updated (first arrival wins). With ``log_extracts`` the log gets a row for each extract date, as if
    each had been merged in turn, instead of one for the batch. Returns the batch's counts.
    """
    try:
        rejected = extracts.where(F.col(key).isNull()).count()
        all_extracts, extracts = extracts, extracts.where(F.col(key).isNotNull())
        stored = spark.read.parquet(table_path) if path_exists(spark, table_path) else None
        places = None
        if partition is not None and stored is not None:
            places = find_places(spark, table_path, extracts, key, partition[0]).persist()
            stored = stored.where(in_partitions(partition[0], [r[0] for r in places.select(partition[0]).distinct().collect()]))
        stored_rows = stored.select(*columns) if stored is not None else None
        old = stored_rows.join(extracts.select(key).distinct(), key, "left_semi") if stored_rows is not None else None
        if append_only:
            merged = insert_new(old, extracts, key, columns).withColumn("_action", F.lit("insert"))
        else:
            merged = merge_extracts(old, extracts, key, columns, version)
        merged = merged.persist()
        counts = {r["_action"]: r["count"] for r in merged.groupBy("_action").count().collect()}
        inserted, updated = counts.get("insert", 0), counts.get("update", 0)
        status = "SUCCESS" if inserted + updated > 0 else "EMPTY"
        entries = [runlog.entry(run_date, job, table_path, status, inserted, updated, rejected)]
        if log_extracts:  # before the write, which changes what is stored
            runs = extract_runs(all_extracts, key, version, stored=old).withColumn("target_date", in_calendar(F.col("target_date"))).collect()
            entries = [runlog.entry(r[0], job, table_path, "SUCCESS" if r[1] + r[2] else "EMPTY", *r[1:]) for r in runs]
        changed = merged.where(F.col("_action") != "keep").drop("_action")
        if inserted + updated > 0:
            if partition is None:
                base = stored_rows.join(changed.select(key), key, "left_anti") if stored_rows is not None else None
                full = changed if base is None else base.unionByName(changed)
                _replace_unpartitioned(spark, full, table_path)
            else:
                _replace_in_partitions(spark, stored, changed.withColumn(*partition), places, table_path, key, partition[0], sort_by)
        merged.unpersist()
        if places is not None:
            places.unpersist()
        runlog.append(spark, log_path, entries)
        return {"table": table_path, "status": status, "inserted": inserted, "updated": updated, "rejected": rejected}
    except Exception as exc:
        runlog.append(spark, log_path, [runlog.entry(run_date, job, table_path, "FAIL", 0, 0, 0, str(exc))])
        raise


def merge_received(spark: SparkSession, received: DataFrame, batch: Column, table_path: str, key: str, columns: list[str],
                   partition: tuple[str, Column]) -> tuple[int, int]:
    """Bring the keys of a batch up to date in a partitioned table, from all extract rows received so far; batch selects the new
    ones. Returns how many rows were inserted and updated.

    Most keys of a batch are new. They need only the batch itself; rows received before are looked up for the others
    alone, so that the work follows the batch and not what is stored.
    """
    name, place = partition
    rows = received.where(batch)
    new_places = rows.select(key, place.alias(name)).distinct()
    if not path_exists(spark, table_path):
        add_places(new_places, table_path, key, name)
        overwrite_partitions(spark, newest_versions(rows, key, columns).withColumn(name, place), table_path, [name])
        return rows.select(key).distinct().count(), 0
    # Both are written out: what is cached from the places or the table would be derived anew once these change.
    work = fresh_path(spark, "merge_received")
    known = _stored(spark, find_places(spark, table_path, rows, key, name), f"{work}/known")
    blocks = [r[0] for r in rows.join(known, key, "left_semi").select("id_block").distinct().collect()]
    stored = spark.read.parquet(table_path)
    before = stored.where(in_partitions(name, [r[0] for r in known.select(name).distinct().collect()])).join(known, key, "left_semi")
    again = newest_versions(received.where(F.col("id_block").isin(blocks)).join(known, key, "left_semi"), key, columns)
    again = _stored(spark, replace_rows(before, again, key, columns).where("_action != 'keep'").withColumn(name, place), f"{work}/again")
    counts = {r["_action"]: r["count"] for r in again.groupBy("_action").count().collect()}
    first = rows.join(known, key, "left_anti")
    inserted, updated = first.select(key).distinct().count() + counts.get("insert", 0), counts.get("update", 0)
    if inserted + updated:
        noted = known.select(F.col(key).alias("_key"), F.col(name).alias("_place"))
        add_places(new_places.join(noted, (F.col(key) == F.col("_key")) & F.col(name).eqNullSafe(F.col("_place")), "left_anti"), table_path, key, name)
        old = {r[0] for r in known.join(again.select(key), key, "left_semi").select(name).distinct().collect()}
        moved = {r[0] for r in again.select(name).distinct().collect()}
        may_gain = {r[0] for r in first.select(place.alias(name)).distinct().collect()}
        stay = stored.where(in_partitions(name, [*{*old, *moved, *may_gain}])).join(again, key, "left_anti").select(*columns, name)
        fresh = newest_versions(first, key, columns).withColumn(name, place)
        emptied = _still_empty(fresh, name, _still_empty(stay, name, [partition_folder(name, t) for t in old - moved]))
        overwrite_partitions(spark, stay.unionByName(fresh).unionByName(again.drop("_action")), table_path, [name], emptied)
    _delete_own(spark, work)
    return inserted, updated


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _replace_in_partitions(spark: SparkSession, stored: DataFrame | None, changed: DataFrame, places: DataFrame | None,
                           table_path: str, key: str, name: str, sort_by: list[str] | None) -> None:
    """Write changed rows into their partitions and take their old versions out of others."""
    new = [r[0] for r in changed.select(name).distinct().collect()]
    moved = changed.select(key, name)
    if stored is None:
        add_places(moved, table_path, key, name)
        overwrite_partitions(spark, changed, table_path, [name], sort_by=sort_by)
        return
    old = [r[0] for r in places.join(changed.select(key), key, "left_semi").select(name).distinct().collect()]
    known = places.select(F.col(key).alias("_key"), F.col(name).alias("_place"))
    add_places(moved.join(known, (F.col(key) == F.col("_key")) & F.col(name).eqNullSafe(F.col("_place")), "left_anti"), table_path, key, name)
    # Partitions without any batch key are in new only; their rows stay, so they are read here too.
    touched = spark.read.parquet(table_path).where(in_partitions(name, [*{*old, *new}]))
    rewrite = touched.join(changed.select(key), key, "left_anti").select(*changed.columns).unionByName(changed)
    emptied = [partition_folder(name, t) for t in set(old) - set(new)]
    overwrite_partitions(spark, rewrite, table_path, [name], emptied=_still_empty(rewrite, name, emptied), sort_by=sort_by)


def _still_empty(rewrite: DataFrame, name: str, candidates: list[str]) -> list[str]:
    if not candidates:
        return []
    present = {partition_folder(name, r[0]) for r in rewrite.select(name).distinct().collect()}
    return [c for c in candidates if c not in present]


def _replace_unpartitioned(spark: SparkSession, df: DataFrame, table_path: str) -> None:
    """Replace a small current-state table: stage the new content, then overwrite."""
    import uuid

    staging = f"{table_path.rstrip('/')}_staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(table_path)
    _delete_own(spark, staging)


def mark_tombstones(spark: SparkSession, tombstones: DataFrame, trips_path: str, log_path: str,
                    run_date: date, month_col: str = "trip_month", sort_by: list[str] | None = None) -> int:
    """Set ``is_deleted`` on stored trips whose id appears in ``tombstones`` (all tombstones, so a
    later trip update cannot undo an earlier deletion). Only affected months are rewritten."""
    if not path_exists(spark, trips_path):
        runlog.append(spark, log_path, [runlog.entry(run_date, "tombstones", trips_path, "EMPTY")])
        return 0
    dead = tombstones.where(F.col("trip_id").isNotNull()).select("trip_id").distinct()
    places = find_places(spark, trips_path, dead, "trip_id", month_col)
    stored = spark.read.parquet(trips_path).where(in_partitions(month_col, [r[0] for r in places.select(month_col).distinct().collect()]))
    hit = stored.join(dead, "trip_id", "left_semi").where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    months = {r[month_col]: r["count"] for r in hit.groupBy(month_col).count().collect()}
    affected = sum(months.values())
    if months:
        updated = stored.where(in_partitions(month_col, [*months])).join(dead.withColumn("_dead", F.lit(True)), "trip_id", "left") \
            .withColumn("is_deleted", F.when(F.col("_dead"), F.lit(True)).otherwise(F.col("is_deleted"))).drop("_dead")
        overwrite_partitions(spark, updated.select(*stored.columns), trips_path, [month_col], sort_by=sort_by)
    runlog.append(spark, log_path, [runlog.entry(run_date, "tombstones", trips_path,
                                                 "SUCCESS" if affected else "EMPTY", 0, affected, 0)])
    return affected
