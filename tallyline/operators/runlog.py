"""Append-only run log: one row per load, date and table with SUCCESS, EMPTY or FAIL."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

RUN_LOG_SCHEMA = StructType([
    StructField("target_date", DateType()),
    StructField("job_name", StringType()),
    StructField("target_table", StringType()),
    StructField("status", StringType()),
    StructField("inserted_rows", LongType()),
    StructField("updated_rows", LongType()),
    StructField("rejected_rows", LongType()),
    StructField("error_message", StringType()),
    StructField("logged_at", TimestampNTZType()),
])


def entry(target_date: date, job: str, table: str, status: str, inserted: int = 0, updated: int = 0,
          rejected: int = 0, error: str | None = None) -> tuple:
    return (target_date, job, table, status, int(inserted), int(updated), int(rejected), error, datetime.now())


def append(spark: SparkSession, log_path: str, entries: list[tuple]) -> None:
    if not entries:
        return
    spark.createDataFrame(entries, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def append_runs(runs: DataFrame, log_path: str, job: str, table: str) -> None:
    """Log many runs at once from (target_date, inserted_rows, updated_rows, rejected_rows) rows."""
    changed = F.col("inserted_rows") + F.col("updated_rows") > 0
    logged = runs.withColumn("job_name", F.lit(job)).withColumn("target_table", F.lit(table)) \
        .withColumn("status", F.when(changed, "SUCCESS").otherwise("EMPTY")).withColumn("error_message", F.lit(None).cast("string")) \
        .withColumn("logged_at", F.localtimestamp())
    logged.select(*RUN_LOG_SCHEMA.names).write.mode("append").parquet(log_path)


@contextmanager
def failures_logged(spark: SparkSession, log_path: str, target_date: date, job: str, table: str) -> Iterator[None]:
    """Log an error of the enclosed run as FAIL with its message, and raise it again."""
    try:
        yield
    except Exception as error:
        append(spark, log_path, [entry(target_date, job, table, "FAIL", error=str(error))])
        raise


def read(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)
