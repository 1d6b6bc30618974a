"""Unbroken series of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def failure_runs(logins: DataFrame) -> DataFrame:
    """One row for each series of failed logins of a company that no success interrupts, ordered by time and login id.

    A failure's series is numbered by the successes before it. These are counted by company and day first, so that no
    task holds all logins of a large company.
    """
    rows = logins.where("company_seq is not null and created_at is not null and is_success is not null") \
        .select("login_id", "company_seq", "user_uid", "created_at", "is_success", F.to_date("created_at").alias("day"))
    before = Window.partitionBy("company_seq").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("company_seq", "day").agg(F.count_if("is_success").alias("n")) \
        .select("company_seq", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_day = Window.partitionBy("company_seq", "day").orderBy("created_at", "login_id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("today", F.coalesce(F.count_if("is_success").over(in_day), F.lit(0))).join(days, ["company_seq", "day"]) \
        .withColumn("run", F.col("earlier") + F.col("today"))
    failed = F.when(~F.col("is_success"), F.struct("created_at", "login_id"))
    return numbered.groupBy("company_seq", "run").agg(
        F.min(failed).alias("first"), F.max(failed).alias("last"), F.count_if(~F.col("is_success")).alias("failures"),
        F.count_distinct(F.when(~F.col("is_success"), F.col("user_uid"))).alias("users"), F.max(F.when(F.col("is_success"), F.col("created_at"))).alias("ended_at")) \
        .where("failures > 0").select(
            F.col("first.login_id").alias("first_login_id"), "company_seq", F.col("first.created_at").alias("started_at"),
            F.col("last.created_at").alias("last_failed_at"), "failures", "users", "ended_at")
