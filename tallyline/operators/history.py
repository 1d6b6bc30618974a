"""Account history: latest rows, counter deltas, milestones and month-end state.

All windows here are partitioned by ``company_code``, a key with no hot value (NULL codes are
rejected at load), so each account's history is sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import days_between, year_month


def latest_per_account(df: DataFrame, key: str = "company_code") -> DataFrame:
    """Each account's newest row: greatest snapshot_date, then data_collection_time.

    A ``max`` over a struct led by the ordering columns is an aggregate, so rows are reduced
    map-side before the shuffle instead of sorting every account's whole history.
    """
    others = [c for c in df.columns if c not in (key, "snapshot_date", "data_collection_time")]
    packed = F.struct(F.col("snapshot_date"), F.col("data_collection_time"), *[F.col(c) for c in others])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_r"))
        .select(F.col(key), *[F.col(f"_r.{c}").alias(c) for c in ["snapshot_date", "data_collection_time", *others]])
        .select(*df.columns)
    )


def with_counter_delta(df: DataFrame, counter: str, out: str, key: str = "company_code") -> DataFrame:
    """Change since the previous observed row (not the previous day), floored at 0; NULL if
    either value is NULL or there is no previous row."""
    w = Window.partitionBy(key).orderBy("snapshot_date")
    prev = F.lag(F.col(counter)).over(w)
    return df.withColumn(out, F.when(prev.isNotNull() & F.col(counter).isNotNull(),
                                     F.greatest(F.col(counter) - prev, F.lit(0))))


def account_milestones(snapshots: DataFrame) -> DataFrame:
    """Per account: first paid and first churned snapshot and churn-before-activation.

    ``snapshots`` must carry ``plan_detail`` (plan rules). One aggregation per account.
    """
    paid = F.col("plan_detail").isin("plus", "premium")
    latest_first_trip = F.max_by(F.col("first_trip_date_start"),
                                 F.struct(F.col("snapshot_date"), F.col("data_collection_time")))
    agg = snapshots.groupBy("company_code").agg(
        F.min(F.to_date("signup_date")).alias("signup_date"),
        F.min(F.when(paid, F.col("snapshot_date"))).alias("paid_first_snapshot_date"),
        F.min(F.when(F.col("is_churned"), F.col("snapshot_date"))).alias("churned_date"),
        F.to_date(latest_first_trip).alias("first_trip_date"),
    )
    return agg.select(
        "company_code",
        "signup_date",
        "paid_first_snapshot_date",
        days_between(F.col("paid_first_snapshot_date"), F.col("signup_date")).alias("days_since_paid"),
        "churned_date",
        days_between(F.col("churned_date"), F.col("signup_date")).alias("days_to_churn"),
        "first_trip_date",
        F.when(F.col("churned_date").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("first_trip_date").isNull(), F.lit(True))
        .otherwise(F.col("churned_date") < F.col("first_trip_date"))
        .alias("churn_before_activation"),
    )


def month_end_state(snapshots: DataFrame) -> DataFrame:
    """Each account's state at every month end, with ``ref_month``, ``ref_date`` and ``state_date``.

    ``ref_date`` is the last snapshot date present in a month. An account's row there is its
    last row on or before ``ref_date``, carried forward indefinitely; an account with none uses
    its ``ref_date + 1`` row if it signed up in that month (late-evening signups).

    Plan: the months table is tiny (one row per month present) and is broadcast. One window
    pass per account (sharing the account partitioning of the snapshot table) marks each
    month's last row and the month of the account's next row; a broadcast range join expands
    each such row to the month ends it stays valid for. Work is linear in accounts x months.
    """
    months = (
        snapshots.groupBy(year_month(F.col("snapshot_date")).alias("ref_month"))
        .agg(F.max("snapshot_date").alias("ref_date"))
    )
    w = Window.partitionBy("company_code").orderBy("snapshot_date")
    marked = (
        snapshots.withColumn("_m", year_month(F.col("snapshot_date")))
        .withColumn("_next_m", F.lead(year_month(F.col("snapshot_date"))).over(w))
        .withColumn("_first", F.min("snapshot_date").over(Window.partitionBy("company_code")))
    )
    last_of_month = marked.where(F.col("_next_m").isNull() | (F.col("_next_m") != F.col("_m")))
    carried = last_of_month.join(
        F.broadcast(months),
        (F.col("ref_month") >= F.col("_m")) & (F.col("_next_m").isNull() | (F.col("ref_month") < F.col("_next_m"))),
    )
    grace = (
        marked.join(F.broadcast(months), F.col("snapshot_date") == F.date_add(F.col("ref_date"), 1))
        .where((year_month(F.col("signup_date")) == F.col("ref_month")) & (F.col("_first") > F.col("ref_date")))
    )
    return (
        carried.unionByName(grace)
        .drop("_m", "_next_m", "_first")
        .withColumn("state_date", F.col("snapshot_date"))
    )
