"""Where each key of a partitioned table is stored: a narrow table of (key, partition) beside it.

A nightly batch then finds the few partitions that may hold its keys without reading the table. Keys lie in folders
by range; product-database ids grow with time, so that a batch touches few of these folders as well.

Places are only added, before the rows themselves are written, and never taken away: after a failed or
repeated run there may be places too many, which cost a look at a partition, but none is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.writers import path_exists

KEYS_PER_FOLDER = 10_000_000


def places_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_places"


def _folder(key: str) -> Column:
    return F.floor(F.col(key) / KEYS_PER_FOLDER).cast("long")


def add_places(rows: DataFrame, table_path: str, key: str, partition: str) -> None:
    """Note the partition of each of rows."""
    rows.select(F.col(key).alias("key"), F.col(partition).cast("string").alias("place"), _folder(key).alias("key_folder")) \
        .hint("rebalance", "key_folder").write.mode("append").partitionBy("key_folder").parquet(places_path(table_path))


def find_places(spark: SparkSession, table_path: str, keys: DataFrame, key: str, partition: str) -> DataFrame:
    """(key, partition) of the stored ones among keys, from the folders that may hold them. A table that has
    no places yet gets them first."""
    if not path_exists(spark, places_path(table_path)):
        add_places(spark.read.parquet(table_path), table_path, key, partition)
    folders = [r[0] for r in keys.select(_folder(key)).distinct().collect()]
    places = spark.read.parquet(places_path(table_path)).where(F.col("key_folder").isin(folders))
    return places.select(F.col("key").alias(key), F.col("place").alias(partition)).distinct().join(keys.select(key).distinct(), key, "left_semi")


def in_partitions(partition: str, values: list) -> Column:
    """A filter on a partition column that Spark prunes folders by; values may include NULL."""
    known = [v for v in values if v is not None]
    among = F.col(partition).isin(known) if known else F.lit(False)
    return among | F.col(partition).isNull() if None in values else among
