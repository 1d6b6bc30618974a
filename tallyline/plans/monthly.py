"""Monthly KPI reports: month-end state, per-account judgement and the headline summary.

The headline question is "how many real companies signed up each month, and what share
pays?". Accounts are reconstructed at each month end, duplicates of one company are resolved
within (month, normalised name), tests and withdrawn accounts are excluded, and the month's
counted signups are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.operators import accounts as acc
from tallyline.operators.history import month_end_state as month_end_rows
from tallyline.operators.survivors import resolve_survivors
from tallyline.plans.accounts import overrides, snapshots

def plan_order():
    """Report order of plans: premium, plus, free, trial."""
    p = F.col("plan_detail")
    return F.when(p == "premium", 1).when(p == "plus", 2).when(p == "free", 3).when(p == "trial", 4).otherwise(5)


def month_end_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's state at every month end (last observation on or before the month's last date)."""
    return month_end_rows(snapshots(spark, base_dir)).select(
        "ref_month", "ref_date", "company_code", "state_date", "pricing_plan", "is_trial_active",
        "license_count", "vehicle_count", "user_count", "trip_count_total", "trip_count_recent_2w")


def judge_months(month_rows: DataFrame, ov: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counted or excluded (test, withdrawn, manual, duplicate) for each account at each month end."""
    df = acc.with_usage(acc.with_identity(acc.with_plan(month_rows), rules))
    df = acc.with_test_flag(df, ov, rules)
    df = resolve_survivors(df, ["ref_month", "company_name_norm"], rules)
    reason = (
        F.when(F.col("is_test_account"), "test")
        .when(F.col("is_withdrawn"), "withdrawn")
        .when(F.col("manual_override") == "exclude", "manual")
        .when(F.col("duplicate_exclude_flag"), "duplicate")
    )
    return df.withColumn("exclude_reason", reason).withColumn(
        "is_counted", ~(F.col("is_test_account") | F.col("is_withdrawn") | F.col("duplicate_exclude_flag")))


def judged_months(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Month-end rows judged as counted or excluded, with every intermediate column."""
    return judge_months(month_end_rows(snapshots(spark, base_dir)), overrides(spark, base_dir), rules)


def monthly_account_judgement(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account and month end: counted or excluded (test, withdrawn, manual, duplicate)."""
    return judged_months(spark, base_dir, rules).select(
        "ref_month", "company_code", "signup_year_month", "plan_detail", "license_count_adjusted",
        "vehicle_count", "user_count", "group_size", "paid_count", "keep_rank", "duplicate_exclude_flag",
        "exclude_reason", "is_counted")


def counted_signups(judged: DataFrame) -> DataFrame:
    """Counted accounts that signed up in the month being reported."""
    return judged.where(F.col("is_counted") & (F.col("signup_year_month") == F.col("ref_month")))


def monthly_summary(judged: DataFrame) -> DataFrame:
    """Signups, paid share, licences and vehicles of each month's counted new accounts."""
    paid = F.col("plan_detail").isin("plus", "premium")
    out = counted_signups(judged).groupBy("ref_month").agg(
        F.count(F.lit(1)).alias("signup_count"),
        F.count_if(paid).alias("paid_count"),
        F.sum(F.when(paid, F.col("license_count_adjusted"))).alias("_paid_licences"),
        F.sum("license_count_adjusted").alias("license_total"),
        F.sum("vehicle_count").alias("vehicle_count"),
    )
    return out.select(
        "ref_month",
        "signup_count",
        F.try_divide(F.col("paid_count").cast("double"), F.col("signup_count")).alias("paid_conversion_rate"),
        F.when(F.col("paid_count") > 0, F.try_divide(F.col("_paid_licences").cast("double"), F.col("paid_count"))).alias("avg_license_paid"),
        F.try_divide(F.col("license_total").cast("double"), F.col("signup_count")).alias("avg_license_all"),
        "paid_count",
        F.col("license_total").cast("long").alias("license_total"),
        F.col("vehicle_count").cast("long").alias("vehicle_count"),
    ).orderBy(F.col("ref_month").desc())


def monthly_by_plan(judged: DataFrame) -> DataFrame:
    """Counted signups per month and plan with company, licence, vehicle and user totals."""
    out = counted_signups(judged).groupBy("ref_month", "plan_detail").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum("license_count_adjusted").cast("long").alias("license_total"),
        F.sum("vehicle_count").cast("long").alias("vehicle_total"),
        F.sum("user_count").cast("long").alias("user_total"),
    )
    return out.select(
        "ref_month", "plan_detail", "company_count", "license_total",
        F.try_divide(F.col("license_total").cast("double"), F.col("company_count")).alias("avg_license"),
        "vehicle_total", "user_total",
    ).orderBy(F.col("ref_month").desc(), plan_order())


def exclusion_list(judged: DataFrame) -> DataFrame:
    """Excluded signups per month with reason and duplicate-group evidence."""
    return (
        judged.where((F.col("signup_year_month") == F.col("ref_month")) & F.col("exclude_reason").isNotNull())
        .select("ref_month", "company_code", "exclude_reason", "plan_detail", "group_size", "paid_count",
                "keep_rank", "manual_override_reason")
        .orderBy("ref_month", "exclude_reason", "company_code")
    )


def monthly_signup_summary(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Headline KPI: real companies signed up per month, paid share, licences and vehicles."""
    return monthly_summary(judged_months(spark, base_dir, rules))


def monthly_plan_breakdown(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each month's counted signups split by plan; totals add up to the monthly summary."""
    return monthly_by_plan(judged_months(spark, base_dir, rules))


def monthly_exclusion_list(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every excluded signup of each month with its reason."""
    return exclusion_list(judged_months(spark, base_dir, rules))
