"""Loading the daily account feed into the typed snapshot table.

The feed lands one upload per ``dt``; a date can be re-uploaded later with revised counters,
so the row of the latest upload holding a ``(snapshot_date, company_code)`` key is the truth
and keys missing from a later upload are kept.

Two entry points share one rule:

* ``snapshot_table`` computes the table for a whole set of uploads at once: one aggregation per
  key, with partial aggregation before the shuffle. It equals applying the uploads one by one.
* ``load_snapshots`` is the incremental job. It merges a bounded range of uploads into a stored,
  ``snapshot_date``-partitioned Parquet table, rewrites only the partitions the batch touches
  and appends one run-log row per upload date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_datetime
from tallyline.operators import runlog
from tallyline.schemas import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_COUNTERS,
    SNAPSHOT_DATETIMES,
    SNAPSHOT_DISTANCES,
    SNAPSHOT_FLAGS,
)
from tallyline.sources.tables import read_landing
from tallyline.sources.writers import overwrite_partitions, path_exists

KEY = ("snapshot_date", "company_code")
_RENAMES = {"license_count": "license_type", "last_trip_distance": "last_trip_day_distance"}


def conform_snapshot(landing: DataFrame) -> DataFrame:
    """Cast a landing upload to the snapshot schema.

    Datetimes parse only in the exact ``yyyy-MM-dd HH:mm:ss`` form (else NULL, row kept);
    distances round half away from zero to bigint; 0/1 flags become booleans; strings are
    passed through untouched. ``upload_date`` records the upload (``dt``) a row came from.
    """
    cols = []
    for name in SNAPSHOT_COLUMNS:
        src = F.col(_RENAMES.get(name, name))
        if name == "snapshot_date":
            expr = src.cast("date")
        elif name == "upload_date":
            expr = F.col("dt").cast("date")
        elif name in SNAPSHOT_DATETIMES:
            expr = parse_datetime(src.cast("string"))
        elif name in SNAPSHOT_COUNTERS:
            expr = src.cast("bigint")
        elif name in SNAPSHOT_DISTANCES:
            expr = F.round(src.cast("double"), 0).cast("bigint")
        elif name in SNAPSHOT_FLAGS:
            expr = src.cast("boolean")
        else:
            expr = src.cast("string")
        cols.append(expr.alias(name))
    return landing.select(*cols)


def latest_upload_per_key(rows: DataFrame) -> DataFrame:
    """One row per key from the latest upload holding it; exact repeats collapse.

    A ``max`` over a struct led by ``upload_date`` is an ordinary aggregate, so repeated and
    re-uploaded rows are reduced map-side before the shuffle. Ties inside one upload fall to
    the greatest remaining values, which makes the choice deterministic.
    """
    value_cols = [c for c in SNAPSHOT_COLUMNS if c not in KEY and c != "upload_date"]
    packed = F.struct(F.col("upload_date"), *[F.col(c) for c in value_cols])
    return (
        rows.groupBy(*KEY)
        .agg(F.max(packed).alias("_r"))
        .select(*[F.col(k) for k in KEY], *[F.col(f"_r.{c}").alias(c) for c in value_cols], F.col("_r.upload_date").alias("upload_date"))
        .select(*SNAPSHOT_COLUMNS)
    )


def snapshot_table(landing: DataFrame) -> DataFrame:
    """The snapshot table after applying every upload of ``landing`` in ascending ``dt``.

    Rows are hash-partitioned by ``company_code`` before the per-key reduction: that one
    shuffle also satisfies every later per-account window (deltas, milestones, month ends), so
    account history is never shuffled twice.
    """
    rows = conform_snapshot(landing).where(F.col("company_code").isNotNull()).repartition("company_code")
    return latest_upload_per_key(rows)


def _upload_dates(start: date, end: date) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def snapshot_audit(batch_rows: DataFrame, existing_keys: DataFrame | None) -> DataFrame:
    """Row actions per upload date: a key's first upload in the range inserts it unless the
    table already held it; every other appearance updates it."""
    per_upload = batch_rows.select(*KEY, "upload_date").distinct()
    w_first = per_upload.groupBy(*KEY).agg(F.min("upload_date").alias("_first"))
    actions = per_upload.join(w_first, list(KEY))
    if existing_keys is not None:
        actions = actions.join(existing_keys.select(*KEY).withColumn("_existed", F.lit(True)), list(KEY), "left")
    else:
        actions = actions.withColumn("_existed", F.lit(None).cast("boolean"))
    inserted = (F.col("upload_date") == F.col("_first")) & F.col("_existed").isNull()
    return actions.groupBy("upload_date").agg(
        F.count_if(inserted).alias("inserted_rows"),
        F.count_if(~inserted).alias("updated_rows"),
    )


def load_snapshots(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    log_path: str,
    start: date,
    end: date,
    job_name: str = "snapshot_load",
) -> DataFrame:
    """Merge the uploads ``start..end`` into the table at ``table_path`` in one job.

    Rows with a NULL code are rejected and counted. Only ``snapshot_date`` partitions that the
    batch touches are rewritten. One run-log row per upload date in the range is appended:
    SUCCESS with inserted/updated counts, EMPTY when the date has no rows, FAIL on error.
    Running the same range again gives the same table, with every row counted as updated.
    """
    if start is None or end is None:
        raise ValueError("a snapshot load needs a bounded upload range")
    start, end = date.fromisoformat(str(start)), date.fromisoformat(str(end))
    try:
        conformed = conform_snapshot(read_landing(spark, landing_path, start, end))
        rejected = conformed.where(F.col("company_code").isNull()).groupBy("upload_date").count()
        rows = conformed.where(F.col("company_code").isNotNull())
        batch = latest_upload_per_key(rows).persist()
        touched = [r[0] for r in batch.select("snapshot_date").distinct().collect()]

        existing = None
        if touched and path_exists(spark, table_path):
            existing = (
                spark.read.parquet(table_path)
                .where(F.col("snapshot_date").isin(touched))
                .select(*SNAPSHOT_COLUMNS)
            )
        audit = {r["upload_date"]: r for r in snapshot_audit(rows, existing).collect()}
        rejects = {r["upload_date"]: r["count"] for r in rejected.collect()}

        if touched:
            merged = batch if existing is None else existing.join(batch.select(*KEY), list(KEY), "left_anti").unionByName(batch)
            overwrite_partitions(spark, merged, table_path, ["snapshot_date"])
        batch.unpersist()

        entries = []
        for d in _upload_dates(start, end):
            a = audit.get(d)
            status = "SUCCESS" if a is not None else "EMPTY"
            entries.append(runlog.entry(d, job_name, table_path, status,
                                        a["inserted_rows"] if a else 0, a["updated_rows"] if a else 0,
                                        rejects.get(d, 0)))
        runlog.append(spark, log_path, entries)
    except Exception as exc:
        runlog.append(spark, log_path, [runlog.entry(end, job_name, table_path, "FAIL", 0, 0, 0, str(exc))])
        raise
    if not path_exists(spark, table_path):
        return conformed.where(F.lit(False)).select(*SNAPSHOT_COLUMNS)
    return spark.read.parquet(table_path).select(*SNAPSHOT_COLUMNS)
