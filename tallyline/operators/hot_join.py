"""Joins that list the pairs within groups, where some groups are far larger than others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parts(df: DataFrame, key: str, name: str, part_rows: int) -> DataFrame:
    """(key, number of parts) of the keys with more than part_rows rows."""
    return df.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count("*") / part_rows).cast("int").alias(name)).where(F.col(name) > 1)


def join_within_groups(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_id: str, right_id: str,
                       part_rows: int = 20_000) -> DataFrame:
    """Inner join on left_key = right_key that spreads the pairs of a hot key over many tasks.

    Each side of a key is cut into parts of about part_rows rows by a hash of its id, and every part of one side
    meets every part of the other in a join key of its own. So no task gets all rows of a hot key; keys
    below part_rows aren't copied. Column names of the sides must differ. NULL keys match nothing.
    """
    lefts, rights = _parts(left, left_key, "_rows", part_rows), _parts(right, right_key, "_columns", part_rows)
    hot = lefts.join(rights, "_key", "full").select("_key", F.coalesce("_rows", F.lit(1)).alias("_rows"), F.coalesce("_columns", F.lit(1)).alias("_columns"))

    def cells(df: DataFrame, key: str, row_id: str, is_left: bool, cell: str) -> DataFrame:
        own, others = ("_rows", "_columns") if is_left else ("_columns", "_rows")
        part = F.pmod(F.xxhash64(row_id), F.col(own)).cast("int")
        meets = F.transform(F.sequence(F.lit(0), F.col(others) - 1),
                            lambda other: part * F.col("_columns") + other if is_left else other * F.col("_columns") + part)
        return df.join(hot, F.col(key) == F.col("_key"), "left") \
            .select(*df.columns, F.explode(F.when(F.col("_key").isNull(), F.array(F.lit(0))).otherwise(meets)).alias(cell))

    return cells(left, left_key, left_id, True, "_left_cell").join(
        cells(right, right_key, right_id, False, "_right_cell"),
        (F.col(left_key) == F.col(right_key)) & (F.col("_left_cell") == F.col("_right_cell"))).drop("_left_cell", "_right_cell")
