"""Row numbers within groups that stay balanced when one group holds a large share of rows.

A plain ``row_number`` window sends every row of a group to one task. Here groups are first
counted (a partial aggregate that reads the group columns only). Groups at or under ``hot_rows`` use the ordinary window. Rows of
larger groups are range-partitioned on (group, order), which splits a hot group across many
tasks; each row's rank is then its position inside its task plus the number of rows of the same
group in earlier tasks. The per-(group, task) counts are tiny and joined back.

Group columns must not be NULL; callers map NULL to a sentinel first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import work_root


def rank_in_groups(df: DataFrame, group_cols: list[str], order: list[Column], out: str,
                   hot_rows: int = 1_000_000, aggregates: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``out`` (int): 1-based position of each row within its group under ``order``,
    plus one column per entry of ``aggregates`` (an aggregate expression over the group).

    ``order`` must end in a unique column so the rank is deterministic. For ordinary groups the
    rank and the aggregates share one window partitioning, hence one shuffle.
    """
    aggregates = aggregates or {}
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gsize"))
    is_hot = F.col("_gsize") > hot_rows
    whole = Window.partitionBy(*group_cols)
    w = whole.orderBy(*order)

    def windowed(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn(out, F.row_number().over(w))
        for name, expr in aggregates.items():
            frame = frame.withColumn(name, expr.over(whole))
        return frame

    if sizes.where(is_hot).limit(1).count() == 0:
        return windowed(df)

    # Both branches below read the input and must see the same rows, so it is worked out once.
    work_root(df.sparkSession)
    df = df.checkpoint()
    hot_keys = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gsize")).where(is_hot).select(*group_cols)
    normal = df.join(hot_keys, list(group_cols), "left_anti")
    hot = df.join(hot_keys, list(group_cols), "left_semi")

    group_order = [F.col(c).asc() for c in group_cols]
    spread = (
        hot.repartitionByRange(*group_order, *order)
        .sortWithinPartitions(*group_order, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    # Pin the partition layout and ids: the per-task counts and the rows must see the same
    # split, even after an executor loss.
    spread = spread.checkpoint(eager=True)
    stats = spread.groupBy(*group_cols, "_pid").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    hot_ranked = spread.join(stats, [*group_cols, "_pid"]).withColumn(
        out, (F.col("_rid") - F.col("_first_rid") + 1 + F.col("_before")).cast("int")
    ).drop("_pid", "_rid", "_first_rid", "_n", "_before")
    if aggregates:
        group_aggs = hot.groupBy(*group_cols).agg(*[expr.alias(name) for name, expr in aggregates.items()])
        hot_ranked = hot_ranked.join(group_aggs, list(group_cols))
    normal_ranked = windowed(normal)
    return normal_ranked.unionByName(hot_ranked.select(*normal_ranked.columns))
