"""Reconciling two versions of one report (two rule versions, or this week's rerun of last week)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_reports(left: DataFrame, right: DataFrame, keys: list[str], measures: list[str] | None = None) -> DataFrame:
    """Keys present on one side only, or whose measures differ (NULL equals NULL).

    Returns the keys, ``side`` (left_only, right_only, changed) and each measure as
    ``<measure>_left`` and ``<measure>_right``. A full outer join on the keys, so both reports
    are shuffled once by key.
    """
    measures = measures or [c for c in left.columns if c not in keys]
    lcols = [F.col(m).alias(f"{m}_left") for m in measures]
    rcols = [F.col(m).alias(f"{m}_right") for m in measures]
    lhs = left.select(*keys, *lcols, F.lit(True).alias("_l"))
    rhs = right.select(*keys, *rcols, F.lit(True).alias("_r"))
    j = lhs.join(rhs, keys, "full")
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"{m}_left").eqNullSafe(F.col(f"{m}_right"))
    side = F.when(F.col("_r").isNull(), "left_only").when(F.col("_l").isNull(), "right_only") \
        .when(~same, "changed")
    return j.withColumn("side", side).where(F.col("side").isNotNull()).select(
        *keys, "side", *[c for m in measures for c in (f"{m}_left", f"{m}_right")])


def differing_parts(left: DataFrame, right: DataFrame, part: str) -> DataFrame:
    """The parts (values of a column) in which two tables hold different rows.

    Each side is read once and summed up to a row count and a checksum for each part, in any row order; no
    row is shuffled. Two 64-bit sums over different hashes make an unseen difference practically impossible.
    """
    def sums(df: DataFrame) -> DataFrame:
        columns = sorted(df.columns)
        # A NULL leaves a hash as it is, so the places of NULLs are hashed too.
        places = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
        first = F.xxhash64(places, *columns)
        return df.groupBy(part).agg(F.count("*").alias("n"), F.sum(first.cast("decimal(38,0)")).alias("a"),
                                    F.sum(F.xxhash64(first, F.lit(1)).cast("decimal(38,0)")).alias("b"))

    one, other = sums(left).alias("l"), sums(right).alias("r")
    same = F.struct("l.n", "l.a", "l.b").eqNullSafe(F.struct("r.n", "r.a", "r.b"))
    return one.join(other, F.col(f"l.{part}").eqNullSafe(F.col(f"r.{part}")), "full").where(~same) \
        .select(F.coalesce(f"l.{part}", f"r.{part}").alias(part))


def changed_columns(left: DataFrame, right: DataFrame, keys: list[str], part: str) -> DataFrame:
    """(part, column_name, changed_rows, change_sum): where two states of a partitioned table differ.

    keys name a row within its part. Only parts that differ are read again and joined. NULL differs from a value,
    not from NULL; a row that one side lacks differs in each column that isn't NULL. change_sum is right minus left over rows that have
    both values, for bigint columns.
    """
    parts = [r[0] for r in differing_parts(left, right, part).collect()]
    values = [c for c in left.columns if c not in (*keys, part)]
    one, other = (df.where(F.col(part).isin(parts)).select(part, *keys, *[F.col(c).alias(f"{side}_{c}") for c in values])
                  for side, df in (("l", left), ("r", right)))
    sums = {c: F.col(f"r_{c}") - F.col(f"l_{c}") if left.schema[c].dataType.simpleString() == "bigint" else F.lit(None).cast("long") for c in values}
    changes = F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.struct(F.lit(c).alias("column_name"), sums[c].alias("change"))) for c in values])
    return one.join(other, [part, *keys], "full").select(part, F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c")) \
        .groupBy(part, "c.column_name").agg(F.count("*").alias("changed_rows"), F.sum("c.change").alias("change_sum"))
