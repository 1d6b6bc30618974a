"""Billing: payments and scheduled renewals in one ledger, and the monthly revenue that they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import company as co
from tallyline.plans import source as src
from tallyline.plans.health import month_ends


def billing_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment and every scheduled renewal, reserved and failed ones included."""
    return co.billing_ledger(src.payment_version_merge(spark, base_dir), src.current_rows(spark, base_dir, "pay_schedules", "schedule_id"))


def monthly_payments(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(company_seq, month_end, amount): what each company pays for each month end that its contracts cover, 0 left out;
    and (first, last), the month ends that payments span.

    A payment is spread evenly over its term. One row for each payment and month of its term is made, and summed
    by company before anything else.
    """
    kept = co.payment_ledger(payments, keep=["contract_begin_date", "contract_end_date", "term_month", "created_at"]).where(
        "result = 'success' and company_seq is not null and contract_begin_date is not null and contract_end_date is not null and term_month > 0")
    span = kept.agg(F.last_day(F.min("contract_begin_date")).alias("first"), F.last_day(F.max("created_at")).alias("last"))
    share = F.expr("cast(sign(net_amount) as bigint) * ((2 * abs(net_amount) + term_month) div (2 * term_month))")
    until = F.least(F.when(F.last_day("contract_end_date") == F.col("contract_end_date"), F.col("contract_end_date"))
                    .otherwise(F.last_day(F.add_months("contract_end_date", -1))), F.col("last"))
    spread = kept.crossJoin(F.broadcast(span)).where(F.last_day("contract_begin_date") <= until) \
        .select("company_seq", share.alias("amount"), month_ends(F.last_day("contract_begin_date"), until))
    return spread.groupBy("company_seq", "month_end").agg(F.sum("amount").alias("amount")).where("amount != 0"), span


def recurring_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month end: recurring revenue, and what moved it since the month before: new, returned, growing, shrinking and lost companies."""
    paid, span = monthly_payments(src.payment_version_merge(spark, base_dir))
    by_month = Window.partitionBy("company_seq").orderBy("month_end")
    following = F.last_day(F.add_months("month_end", 1))
    rows = paid.withColumn("before", F.lag("amount").over(by_month)).withColumn("earlier", F.lag("month_end").over(by_month)) \
        .withColumn("later", F.lead("month_end").over(by_month))
    steady = F.last_day(F.add_months("earlier", 1)) == F.col("month_end")
    change = F.when(steady, F.col("amount") - F.col("before"))
    moves = rows.select(
        "month_end", F.lit(1).alias("companies"), F.col("amount").alias("revenue"), F.when(F.col("earlier").isNull(), F.col("amount")).alias("new_revenue"),
        F.when(~steady, F.col("amount")).alias("returned_revenue"), F.when(change > 0, change).alias("expansion"),
        F.when(change < 0, -change).alias("contraction"), F.lit(None).cast("long").alias("lost_revenue"))
    lost = rows.where(F.col("later").isNull() | (F.col("later") != following)).select(following.alias("month_end"), F.col("amount").alias("lost_revenue"))
    sums = moves.unionByName(lost, allowMissingColumns=True).groupBy("month_end").agg(*[F.sum(c).alias(c) for c in moves.columns[1:]])
    calendar = span.where("first <= last").select(month_ends(F.col("first"), F.col("last")))
    return calendar.join(sums, "month_end", "left").select("month_end", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in moves.columns[1:]])
