"""Version-guarded merges of product-database change extracts.

Rule (per key, extracts applied in ascending ``dt``): each extract is first reduced to one row
per key (greatest ``updated_at``, NULL lowest; ties broken by the greatest values column by
column). A new key is inserted. A stored key is replaced only by a strictly later version; an
equal or NULL version on either side keeps the stored row.

``newest_versions`` computes the result of applying *all* extracts at once. Because a stored
version only ever grows, the final row is:

* the first extract's reduced row, when every row of the key in its first extract has a NULL
  version (nothing can ever replace it);
* otherwise the reduced row of the earliest extract holding the key's greatest version.

Both cases are resolved inside one sort per key, however many extracts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _day_number(col):
    return F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date"))


def newest_versions(extracts: DataFrame, key: str, columns: list[str], version: str = "updated_at",
                    extract_col: str = "dt") -> DataFrame:
    """The stored table after applying every extract in ascending ``extract_col`` order.

    One shuffle by key, then one sort inside each key: whole-key windows find the key's first
    extract and whether any of its rows there has a version; the per-key case then fixes the
    order in which the winning row comes first (first extract's greatest row, or the greatest
    version's earliest extract, then greatest values) and ``row_number`` keeps it.
    """
    rows = extracts.where(F.col(key).isNotNull())
    whole = Window.partitionBy(key)
    rows = rows.withColumn("__day", _day_number(F.col(extract_col))) \
        .withColumn("__first_day", F.min("__day").over(whole))
    in_first = F.col("__day") == F.col("__first_day")
    rows = rows.withColumn(
        "__first_only", ~F.max(F.when(in_first, F.col(version).isNotNull())).over(whole))
    first_only = F.col("__first_only")
    order = [
        F.when(first_only, F.col("__day")).otherwise(F.col(version).isNull().cast("int")).asc(),
        F.when(~first_only, F.col(version)).desc_nulls_last(),
        F.when(first_only, F.lit(0)).otherwise(F.col("__day")).asc(),
        *[F.col(c).desc_nulls_last() for c in columns],
    ]
    ranked = rows.withColumn("__rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("__rank") == 1).select(*columns)


def first_seen(extracts: DataFrame, key: str, columns: list[str], extract_col: str = "dt") -> DataFrame:
    """Append-only load: each key keeps the values of the earliest extract that carried it, the greatest
    (column by column, NULL lowest) if its rows there differ."""
    rows = extracts.where(F.col(key).isNotNull())
    agg = rows.groupBy(key).agg(F.max(F.struct((-_day_number(F.col(extract_col))).alias("__earliest"), *[F.col(c) for c in columns])).alias("_r"))
    return agg.select(*[F.col(f"_r.{c}").alias(c) for c in columns])


def insert_new(stored: DataFrame | None, batch: DataFrame, key: str, columns: list[str],
               extract_col: str = "dt") -> DataFrame:
    """Rows of a batch (one or more extracts) whose key is not stored yet, one per key from the
    earliest extract carrying it; stored rows are never touched."""
    fresh = first_seen(batch, key, columns, extract_col)
    return fresh if stored is None else fresh.join(stored.select(key), key, "left_anti")


def apply_tombstones(facts: DataFrame, tombstones: DataFrame, key: str = "trip_id",
                     flag: str = "is_deleted") -> DataFrame:
    """Sets ``flag`` true for every key present in ``tombstones``; no row is removed or added.

    Tombstones are reduced to distinct ids first; the join is a left join on the key, so a hot
    company or a repeated tombstone cannot multiply rows.
    """
    dead = tombstones.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_dead", F.lit(True))
    cols = facts.columns
    return facts.join(dead, key, "left").select(
        *[F.when(F.col("_dead"), F.lit(True)).otherwise(F.col(flag)).alias(flag) if c == flag else F.col(c) for c in cols]
    )
