"""Jobs over the account snapshot feed: per-row rules, per-account history and duplicates.

Every job takes ``(spark, base_dir)``, reads the raw inputs under ``base_dir`` and returns a
lazy DataFrame; the snapshot table itself is derived by the loader's latest-upload rule.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.functions.dates import week_start_thursday
from tallyline.operators import accounts as acc
from tallyline.operators.history import account_milestones as milestones_of
from tallyline.operators.history import latest_per_account, with_counter_delta
from tallyline.operators.snapshot_load import snapshot_table
from tallyline.operators.survivors import company_key, resolve_keyed, resolve_survivors
from tallyline.session import fresh_path
from tallyline.sources.tables import read_table, reusing, stored_table


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed snapshot table: every upload applied, latest upload per key wins.

    Read from the stored table when the session names one (``tallyline.table.snapshots``).
    """
    stored = stored_table(spark, "snapshots")
    if stored is not None:
        from tallyline.schemas import SNAPSHOT_COLUMNS

        return stored.select(*SNAPSHOT_COLUMNS)
    return snapshot_table(read_table(spark, base_dir, "account_snapshots"))


def one_snapshot_table(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For reports that read the snapshots several times: derive them from the raw feed once and store them for the report."""
    @wraps(report)
    def run(spark: SparkSession, base_dir: str, *args, **kwargs) -> DataFrame:
        if stored_table(spark, "snapshots") is not None:
            return report(spark, base_dir, *args, **kwargs)
        path = fresh_path(spark, "snapshots")
        snapshots(spark, base_dir).write.parquet(path)
        with reusing(snapshots=path):
            return report(spark, base_dir, *args, **kwargs)
    return run


def snapshot_date_range(spark: SparkSession, base_dir: str):
    """First and last snapshot date of the feed; reads only two columns of the landing data."""
    landing = read_table(spark, base_dir, "account_snapshots").where(F.col("company_code").isNotNull())
    row = landing.agg(F.min(F.col("snapshot_date").cast("date")), F.max(F.col("snapshot_date").cast("date"))).first()
    return row[0], row[1]


def overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The declared manual decisions per account (test, exclude, keep)."""
    return read_table(spark, base_dir, "account_overrides")


def plan_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot row: plan, paid status, subscription status, contract term and the licence count that may be summed."""
    return acc.with_plan(snapshots(spark, base_dir)).select(
        "snapshot_date", "company_code", "plan_detail", "plan_status", "is_paid",
        "license_count_adjusted", "subscribe_status", "contract_term",
    )


def latest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's newest snapshot row."""
    return latest_per_account(snapshots(spark, base_dir))


def company_identity(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account (latest row): normalised company name, digits-only registration number and the generic-name flag."""
    return acc.with_identity(latest_rows(spark, base_dir), rules).select(
        "company_code", "company_name", "company_name_norm", "corporate_number_norm", "is_generic_name")


def test_account_flags(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account (latest row): whether it is a test account (keywords, test override, fake number) and its override."""
    latest = latest_rows(spark, base_dir).select("company_code", "company_name", "corporate_number")
    return acc.with_test_flag(latest, overrides(spark, base_dir), rules).select(
        "company_code", "is_test_account", "manual_override", "manual_override_reason")


def signup_attribution(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Signup source, channel, keyword and device per account, from its latest row."""
    latest = latest_rows(spark, base_dir).select("company_code", "signup_device")
    return acc.with_attribution(latest, rules).select(
        "company_code", "signup_device", "signup_source", "signup_channel", "signup_keyword", "signup_device_type")


def account_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per snapshot row: usage ratios, distance added since the previous observation and tenure in days."""
    df = with_counter_delta(snapshots(spark, base_dir), "total_distance", "distance_delta")
    df = acc.with_usage(df).withColumn(
        "avg_distance_per_user", F.try_divide(F.col("distance_delta").cast("double"), F.col("user_count")))
    return df.select(
        "snapshot_date", "company_code", "avg_distance_first_5_trips", "avg_distance_per_trip",
        "distance_delta", "avg_distance_per_user", "days_since_signup", "days_to_first_trip",
        "is_withdrawn", "signup_year_month",
    )


def account_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: first paid and first churned snapshot, days from signup, and churn before first trip."""
    return milestones_of(acc.with_plan(snapshots(spark, base_dir)))


def account_first_app_login(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: first snapshot with an app login and days from signup to it, beside first paid and churned."""
    rows = acc.with_plan(snapshots(spark, base_dir))
    login = rows.groupBy("company_code").agg(F.min(F.when(F.col("has_app_login"), F.col("snapshot_date"))).alias("app_first_login_date"))
    return milestones_of(rows).join(login, "company_code").select(
        "company_code", "signup_date", "app_first_login_date",
        F.datediff("app_first_login_date", "signup_date").alias("days_to_first_app_login"), "paid_first_snapshot_date", "churned_date")


def account_activity_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account snapshot: days since the last trip and console login, and 0/1 usage flags."""
    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    return snapshots(spark, base_dir).select(
        "snapshot_date", "company_code",
        F.datediff("snapshot_date", F.to_date("last_trip_date_start")).alias("days_since_last_trip"),
        F.datediff("snapshot_date", F.to_date("pc_last_login_date")).alias("days_since_last_login"),
        flag(F.col("total_distance") > 0).alias("has_distance"), flag(F.col("first_trip_date_start").isNotNull()).alias("has_first_trip"),
        flag(F.col("trip_count_total") >= 2).alias("is_repeat_trip"), flag(F.col("is_trial_active")).alias("is_trial"),
        flag(F.col("has_app_login")).alias("has_app_login"),
        flag(F.col("is_booking_date").isNotNull() & F.col("is_trial_active")).alias("is_pre_paid"))


def account_overview(spark: SparkSession, base_dir: str, admin_page: str = "https://admin.example/company?seq=",
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account as last seen: plan, size, activity, milestones, exclusion flags and a link to its admin page, an
    address that ends in the account's sequence id."""
    rows = acc.with_plan(latest_rows(spark, base_dir))
    out = rows.select(
        "company_code", "snapshot_date", "company_name", "plan_detail", "is_paid", "license_count_adjusted", "vehicle_count", "user_count",
        "trip_count_total", F.datediff("snapshot_date", F.to_date("last_trip_date_start")).alias("days_since_last_trip"),
        F.datediff("snapshot_date", F.to_date("pc_last_login_date")).alias("days_since_last_login"),
        F.coalesce(F.col("user_count") == 0, F.lit(False)).alias("is_withdrawn"), F.concat(F.lit(admin_page), "sequence_id").alias("admin_url"))
    return out.join(account_milestones(spark, base_dir).select("company_code", "signup_date", "paid_first_snapshot_date", "churned_date"), "company_code") \
        .join(test_account_flags(spark, base_dir, rules).select("company_code", "is_test_account"), "company_code") \
        .join(latest_account_survivors(spark, base_dir, rules).select("company_code", "duplicate_exclude_flag"), "company_code") \
        .select("company_code", "snapshot_date", "company_name", "signup_date", "plan_detail", "is_paid", "license_count_adjusted", "vehicle_count",
                "user_count", "trip_count_total", "days_since_last_trip", "days_since_last_login", "paid_first_snapshot_date", "churned_date",
                "is_test_account", "is_withdrawn", "duplicate_exclude_flag", "admin_url")


def annual_contract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account snapshot: subscription status and contract term by the yearly load's rules."""
    return acc.with_annual_contract(snapshots(spark, base_dir)).select(
        "snapshot_date", "company_code", "subscribe_status", "contract_term",
        F.try_divide(F.col("total_distance").cast("double"), F.col("user_count")).alias("avg_distance_per_user"))


def size_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account (latest row): size codes 0 to 4 for vehicles, users, trips and distance."""
    return acc.with_size_segments(latest_rows(spark, base_dir)).select(
        "company_code", "vehicle_segment", "user_segment", "trip_segment", "distance_segment")


def _survivor_input(df: DataFrame, ov: DataFrame, rules: Rules) -> DataFrame:
    df = acc.with_identity(acc.with_plan(df), rules)
    return df.join(ov.select("company_code", F.col("override").alias("manual_override")), "company_code", "left")


def latest_account_survivors(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Duplicate survivor rule on each account's latest row, grouped by normalised name, with group evidence."""
    df = _survivor_input(latest_rows(spark, base_dir), overrides(spark, base_dir), rules)
    return resolve_survivors(df, ["company_name_norm"], rules).select(
        "company_code", "company_name_norm", "group_size", "paid_count", "keep_rank",
        "duplicate_keep_flag", "duplicate_exclude_flag", "manual_override")


def snapshot_survivors(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES,
                       snapshot_date=None) -> DataFrame:
    """Survivor rule within each (snapshot date, normalised name); optionally one date only."""
    snaps = snapshots(spark, base_dir)
    if snapshot_date is not None:
        snaps = snaps.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    df = _survivor_input(snaps, overrides(spark, base_dir), rules)
    return resolve_survivors(df, ["snapshot_date", "company_name_norm"], rules).select(
        "snapshot_date", "company_code", "company_name_norm", "group_size", "paid_count", "keep_rank",
        "duplicate_keep_flag", "duplicate_exclude_flag")


def weekly_first_signups(spark: SparkSession, base_dir: str, start=None, end=None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Companies counted by the Thursday week of their first ever signup (by normalised name).

    The first signup per company is taken over all accounts before the report range applies,
    so a company that signed up earlier under another account is not counted as new.
    """
    latest = latest_rows(spark, base_dir)
    df = acc.with_test_flag(acc.with_identity(latest, rules), overrides(spark, base_dir), rules)
    df = df.where(~F.col("is_test_account") & F.col("signup_date").isNotNull())
    key = F.when(F.col("company_name_norm").isNull() | (F.col("company_name_norm") == ""), F.col("company_code")) \
        .otherwise(F.col("company_name_norm"))
    first = df.groupBy(key.alias("company_key")).agg(F.min(F.to_date("signup_date")).alias("first_signup"))
    if start is not None:
        first = first.where(F.col("first_signup") >= F.lit(start).cast("date"))
    if end is not None:
        first = first.where(F.col("first_signup") <= F.lit(end).cast("date"))
    return (
        first.withColumn("week_start", week_start_thursday(F.col("first_signup")))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("new_companies"))
        .select("week_start", F.date_add("week_start", 6).alias("week_end"), "new_companies")
    )


def company_key_rows(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-test snapshot rows with plan, identity and company key (registration number or name)."""
    df = acc.with_identity(acc.with_plan(snapshots(spark, base_dir)), rules)
    df = acc.with_test_flag(df, overrides(spark, base_dir), rules).where(~F.col("is_test_account"))
    return company_key(df)


def company_key_dedup(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per snapshot date: duplicate exclusion within groups keyed by registration number, else normalised name."""
    return resolve_keyed(company_key_rows(spark, base_dir, rules), rules).select(
        "snapshot_date", "company_code", "company_key", "key_source", "account_count", "paid_count",
        "keep_rank", "duplicate_exclude_flag")


def counter_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: counter decreases and summed daily increases against the daily trip counter."""
    df = snapshots(spark, base_dir).select(
        "company_code", "snapshot_date", "trip_count_total", "total_distance", "trip_count_today")
    w = Window.partitionBy("company_code").orderBy("snapshot_date")
    prev_trips = F.lag("trip_count_total").over(w)
    prev_dist = F.lag("total_distance").over(w)
    rn = F.row_number().over(w)
    df = df.select(
        "company_code",
        rn.alias("_rn"),
        F.coalesce(F.col("trip_count_total") < prev_trips, F.lit(False)).alias("_trip_down"),
        F.coalesce(F.col("total_distance") < prev_dist, F.lit(False)).alias("_dist_down"),
        F.greatest(F.col("trip_count_total") - prev_trips, F.lit(0)).alias("_delta"),
        F.when(rn > 1, F.col("trip_count_today")).alias("_today"),
    )
    out = df.groupBy("company_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if("_trip_down").alias("trip_decreases"),
        F.count_if("_dist_down").alias("distance_decreases"),
        F.coalesce(F.sum("_delta"), F.lit(0)).cast("long").alias("delta_sum"),
        F.coalesce(F.sum("_today"), F.lit(0)).cast("long").alias("today_sum"),
    ).where(F.col("observations") >= 2)
    return out.withColumn("gap", F.col("delta_sum") - F.col("today_sum"))


def snapshot_completeness(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per calendar day: missing or not, accounts, and accounts appeared/vanished since the day before."""
    snaps = snapshots(spark, base_dir).select("snapshot_date", "company_code")
    bounds = snaps.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    if start is not None:
        bounds = bounds.withColumn("lo", F.lit(start).cast("date"))
    if end is not None:
        bounds = bounds.withColumn("hi", F.lit(end).cast("date"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    present = snaps.select(F.col("snapshot_date").alias("day"), "company_code").distinct()
    shifted = present.select(F.date_add("day", 1).alias("day"), "company_code")
    moves = present.withColumn("_now", F.lit(1)).join(
        shifted.withColumn("_before", F.lit(1)), ["day", "company_code"], "full")
    per_day = moves.groupBy("day").agg(
        F.count_if(F.col("_now").isNotNull()).alias("accounts"),
        F.count_if(F.col("_now").isNotNull() & F.col("_before").isNull()).alias("appeared"),
        F.count_if(F.col("_now").isNull() & F.col("_before").isNotNull()).alias("vanished"),
    )
    first_day = bounds.select(F.col("lo").alias("_first"))
    out = days.join(per_day, "day", "left").crossJoin(F.broadcast(first_day))
    return out.select(
        "day",
        (F.coalesce(F.col("accounts"), F.lit(0)) == 0).alias("is_missing"),
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.when(F.col("day") == F.col("_first"), F.lit(0)).otherwise(F.coalesce(F.col("appeared"), F.lit(0))).cast("long").alias("appeared"),
        F.when(F.col("day") == F.col("_first"), F.lit(0)).otherwise(F.coalesce(F.col("vanished"), F.lit(0))).cast("long").alias("vanished"),
    )
