"""Streaming pick-up of newly arrived uploads and extracts.

A file-source stream over the landing folder (one ``dt=`` folder per upload) feeds
``foreachBatch``, which merges each micro-batch with the same rule as the batch jobs. The
checkpoint records which files were merged, so after a stop and restart each upload is merged
once; the merges are idempotent, so a replayed micro-batch changes nothing. There is no
watermark: late uploads and extracts weeks after the event still merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators import runlog
from tallyline.operators.snapshot_load import KEY, conform_snapshot, latest_upload_per_key
from tallyline.operators.table_merge import merge_received
from tallyline.schemas import SNAPSHOT_COLUMNS
from tallyline.sources.tables import in_calendar
from tallyline.sources.writers import overwrite_partitions, path_exists

ID_BLOCK = 1_000_000
SPARSE_BLOCK = 100_000


def merge_snapshot_batch(spark: SparkSession, batch: DataFrame, table_path: str, log_path: str) -> None:
    """Merge landing rows of one or more uploads: per key the latest upload wins, and a stored row
    is only replaced by a row from the same or a later upload, so replays are harmless."""
    conformed = conform_snapshot(batch)
    rows = conformed.where(F.col("company_code").isNotNull())
    incoming = latest_upload_per_key(rows).persist()
    rejected = {r["upload_date"]: r["count"] for r in conformed.where(F.col("company_code").isNull()).groupBy("upload_date").count().collect()}
    known = spark.read.parquet(table_path).select(*KEY).withColumn("_known", F.lit(True)) if path_exists(spark, table_path) else \
        incoming.select(*KEY).where(F.lit(False)).withColumn("_known", F.lit(True))
    # A key counts as inserted in the first upload that carries it, and as updated in later ones.
    firsts = rows.groupBy(*KEY).agg(F.min("upload_date").alias("_first")).join(known, list(KEY), "left")
    seen = rows.select(*KEY, "upload_date").distinct().join(firsts, list(KEY))
    new = F.col("_known").isNull() & (F.col("upload_date") == F.col("_first"))
    per_upload = {r["upload_date"]: (r["new"], r["old"]) for r in seen.groupBy("upload_date").agg(
        F.count_if(new).alias("new"), F.count_if(~new).alias("old")).collect()}
    if not per_upload:
        incoming.unpersist()
        return
    touched = [r[0] for r in incoming.select("snapshot_date").distinct().collect()]
    merged = incoming
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path).where(F.col("snapshot_date").isin(touched)).select(*SNAPSHOT_COLUMNS)
        s = stored.select(*[F.col(c).alias(f"s_{c}") for c in SNAPSHOT_COLUMNS])
        j = s.join(incoming, (F.col("s_snapshot_date") == F.col("snapshot_date")) & (F.col("s_company_code") == F.col("company_code")), "full")
        take_new = F.col("company_code").isNotNull() & (
            F.col("s_company_code").isNull() | (F.col("upload_date") >= F.col("s_upload_date")))
        merged = j.select(*[F.when(take_new, F.col(c)).otherwise(F.col(f"s_{c}")).alias(c) for c in SNAPSHOT_COLUMNS])
    overwrite_partitions(spark, merged, table_path, list(KEY[:1]))
    incoming.unpersist()
    entries = [runlog.entry(d, "snapshot_stream", table_path, "SUCCESS", *n, rejected.get(d, 0)) for d, n in sorted(per_upload.items())]
    runlog.append(spark, log_path, entries)


def ingest_snapshots(spark: SparkSession, landing_dir: str, table_path: str, log_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that merges every upload available now, then stops (``availableNow``)."""
    schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, _id: merge_snapshot_batch(spark, df, table_path, log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def upsert_trip_stream(spark: SparkSession, landing_dir: str, table_path: str, log_path: str, checkpoint: str,
                       columns: list[str], max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that version-merges trip extracts into a month-partitioned trip table."""
    return upsert_stream(spark, landing_dir, table_path, log_path, checkpoint, "trip_id", columns, ("trip_month", "trip_date"),
                         "trip_stream", max_files_per_trigger)


def upsert_stream(spark: SparkSession, landing_dir: str, table_path: str, log_path: str, checkpoint: str, key: str, columns: list[str],
                  month: tuple[str, str], job: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that version-merges extracts into a table partitioned by month, (its column, the date it comes from).

    Which version wins depends on all extracts of a key, and files of one extract may come in
    different micro-batches. So every batch is also appended to ``table_path``_extracts, and keys that came before
    are merged anew from all their rows there. Keys ascend, so ID_BLOCK keys to a folder keep that read short.
    Where keys lie far apart, a batch brings fewer than SPARSE_BLOCK rows to a folder. These are gathered first, since each
    task would otherwise write a small file of its own to every folder.
    """
    schema = spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    received_path = f"{table_path}_extracts"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(key).isNotNull()).withColumn("batch", F.lit(batch_id).cast("long")).withColumn("id_block", F.floor(F.col(key) / ID_BLOCK))
        last, rejected, received_rows, blocks = batch.agg(
            in_calendar(F.max("dt")), F.count_if(F.col(key).isNull()), F.count(key), F.count_distinct(F.floor(F.col(key) / ID_BLOCK))).first()
        if last is None:
            return
        if received_rows < SPARSE_BLOCK * blocks:
            rows = rows.hint("rebalance", "id_block")
        with runlog.failures_logged(spark, log_path, last, job, table_path):
            rows.write.mode("append").option("compression", "zstd").partitionBy("id_block").parquet(received_path)
            # Read back, a batch gives only the columns that a step needs.
            received = spark.read.schema(rows.schema).parquet(received_path)
            inserted, updated = merge_received(spark, received, F.col("batch") == batch_id, table_path, key, columns,
                                               (month[0], F.date_format(month[1], "yyyy-MM")))
            runlog.append(spark, log_path, [runlog.entry(last, job, table_path, "SUCCESS" if inserted + updated else "EMPTY", inserted, updated, rejected)])

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
