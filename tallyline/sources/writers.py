"""Writing tables: partitioned Parquet, partition replacement and ordered CSV reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def partition_folder(name: str, value: object) -> str:
    """Folder of one partition; NULL has a folder of its own."""
    return f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def arranged(df: DataFrame, partition_by: list[str], sort_by: list[str] | None = None) -> DataFrame:
    """Rows ready to be written by partition.

    With sort_by each file holds one stretch of the order, so that a filter on these columns skips nearly all
    files, row groups and pages by their statistics. Otherwise rows are rebalanced: small partitions go to
    one task each. Either way a partition that is too large for a task is split over several.
    """
    if sort_by:
        order = [*partition_by, *sort_by]
        return df.repartitionByRange(*order).sortWithinPartitions(*order)
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a Parquet table by partition, its rows arranged by sort_by."""
    writer = arranged(df, partition_by or [], sort_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str],
                         emptied: list[str] | None = None, sort_by: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    ``df`` may read from ``path`` itself: a dynamic partition overwrite moves the new files in
    when all are written. ``emptied`` lists partition folders (``col=value``) that lose all rows
    and must be cleared explicitly, since a dynamic overwrite with no rows for a partition
    leaves it untouched.
    """
    arranged(df, partition_by, sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    for folder in emptied or []:
        empty = spark.createDataFrame([], df.drop(*partition_by).schema)
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def write_report_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """Ordered CSV with a header in a new folder; NULL cells are written blank. Part files follow the
    order; columns starting with _ only serve it and are left out."""
    df.orderBy(*order_by).select(*[c for c in df.columns if not c.startswith("_")]).write.option("header", True).csv(path)
