"""Customer health: how each company uses the app, where its onboarding is stuck, and its contract."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.operators import company as co
from tallyline.plans import source as src
from tallyline.sources.tables import read_table


def _counts(df: DataFrame, columns: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in columns else F.col(c) for c in df.columns]


def month_ends(first: Column, last: Column) -> Column:
    """One row for each month end between two month ends, both included."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.explode(F.transform(months, F.last_day)).alias("month_end")


def company_app_adoption(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per company: app logins in all and in the last 30 days, the app version used last, the split by
    operating system, and whether only the console is used. ``as_of`` defaults to the last app login."""
    logins = src.app_login_append(spark, base_dir)
    as_of = as_of or logins.agg(F.max("created_at")).first()[0]
    system = F.coalesce(F.lower("os_type"), F.lit(""))
    since = F.lit(as_of).cast("timestamp_ntz") - F.expr("INTERVAL 30 DAYS")
    order = F.when(F.col("app_version").isNotNull(), F.struct("created_at", "login_id"))
    app = co.app_logins_by_company(logins, src.user_version_merge(spark, base_dir)).groupBy("company_seq").agg(
        F.count("*").alias("app_login_count"), F.count_if(F.col("created_at") >= since).alias("app_login_30d"),
        F.max_by("app_version", order).alias("app_latest_version"),
        F.count_if(system == "ios").alias("app_login_ios"), F.count_if(system == "android").alias("app_login_android"),
        F.count_if(~system.isin("ios", "android")).alias("app_login_other"))
    console = src.admin_login_version_merge(spark, base_dir).where("is_success").select("company_seq").distinct() \
        .withColumn("_console", F.lit(True))
    out = src.company_version_merge(spark, base_dir).select("company_seq").join(app, "company_seq", "left")
    out = out.select(_counts(out, ["app_login_count", "app_login_30d", "app_login_ios", "app_login_android", "app_login_other"]))
    only_console = (F.col("app_login_count") == 0) & F.col("_console").isNotNull()
    return out.join(console, "company_seq", "left").select(*out.columns, only_console.alias("is_admin_only"))


def company_onboarding_health(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per company: invited users still pending, portal mail only, departments, and any active member."""
    portal = F.coalesce(F.col("email_domain").isin(*rules.personal_mail_domains), F.lit(False))
    member = ~co.is_admin_role(F.col("role_seq")) & (F.col("enabled_state") == "Y")
    users = src.user_version_merge(spark, base_dir).groupBy("company_seq").agg(
        F.count("*").alias("user_count_total"), F.count_if(F.col("enabled_state") == "N").alias("pending_count"),
        F.count_distinct("email_domain").alias("email_domain_count"), F.every(portal).alias("_portal"),
        F.count_if(member).alias("_members"))
    departments = src.current_rows(spark, base_dir, "departments", "department_seq").groupBy("company_seq").agg(
        F.count("*").alias("department_count"), F.max("depth").alias("department_max_depth"))
    joined = src.company_version_merge(spark, base_dir).select("company_seq") \
        .join(users, "company_seq", "left").join(departments, "company_seq", "left")
    out = joined.select(_counts(joined, ["user_count_total", "pending_count", "email_domain_count", "department_count", "department_max_depth"]))
    return out.select(
        "company_seq", "user_count_total", "pending_count",
        F.try_divide(F.col("pending_count").cast("double"), "user_count_total").alias("pending_rate"), "email_domain_count",
        F.coalesce("_portal", F.lit(False)).alias("is_portal_email_only"), F.coalesce(F.col("_members") > 0, F.lit(False)).alias("has_member_user"),
        "department_count", "department_max_depth", (F.col("department_count") > 0).alias("has_department"))


def company_contract_state(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Per company: its current contract and trial, and the days until the contract ends. ``as_of``
    defaults to the date of the last contract change."""
    states = src.current_rows(spark, base_dir, "pay_states", "pay_state_id")
    as_of = as_of or states.agg(F.to_date(F.max("updated_at"))).first()[0]
    kept = ["is_auto_pay", "pay_method", "pay_cycle", "license_count", "contract_begin_date", "contract_end_date", "is_trial_active",
            "trial_end_date", "trial_cancel_date"]
    latest = states.groupBy("company_seq").agg(F.max_by(F.struct(*kept), F.struct("updated_at", "pay_state_id")).alias("s")) \
        .select("company_seq", "s.*")
    return src.company_version_merge(spark, base_dir).select("company_seq").join(latest, "company_seq", "left").select(
        "company_seq", *kept[:6], F.datediff("contract_end_date", F.lit(as_of).cast("date")).alias("days_to_contract_end"),
        "is_trial_active", "trial_end_date", F.col("trial_cancel_date").isNotNull().alias("has_cancelled_trial"))


def contracts_by_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month end: companies with a running contract, auto-pay, a lapsed contract or a trial, from the
    contract changes known by then.

    Each contract keeps its last change of a month, which holds until its next one; so the rows
    spread over the calendar number contracts times months, not changes times months.
    """
    changes = read_table(spark, base_dir, "pay_states").where("updated_at is not null and pay_state_id is not null") \
        .withColumn("_from", F.last_day("updated_at"))
    values = [F.col(c).desc_nulls_last() for c in changes.columns if c not in ("dt", "_from")]
    in_month = Window.partitionBy("pay_state_id", "_from").orderBy(F.col("updated_at").desc(), F.col("dt").asc(), *values)
    monthly = changes.withColumn("_place", F.row_number().over(in_month)).where("_place = 1")
    span = changes.agg(F.min("_from").alias("_first"), F.max("_from").alias("_last"))
    following = F.lead("_from").over(Window.partitionBy("pay_state_id").orderBy("_from"))
    until = F.coalesce(F.last_day(F.add_months("_next", -1)), F.col("_last"))
    known = monthly.withColumn("_next", following).crossJoin(F.broadcast(span)) \
        .select("*", month_ends(F.col("_from"), until)).where("company_seq is not null")
    state = known.groupBy("month_end", "company_seq").agg(
        F.max_by(F.struct("contract_begin_date", "contract_end_date", "is_auto_pay", "is_trial_active", "trial_end_date", "license_count"),
                 F.struct("updated_at", "pay_state_id")).alias("s")).select("month_end", "s.*")
    day = F.col("month_end")
    paying = (F.col("contract_begin_date") <= day) & (day <= F.col("contract_end_date"))
    counts = state.groupBy("month_end").agg(
        F.count("*").alias("companies"), F.count_if(paying).alias("paying"), F.count_if(paying & F.col("is_auto_pay")).alias("auto_pay"),
        F.count_if(F.col("contract_end_date") < day).alias("lapsed"),
        F.count_if(F.col("is_trial_active") & (F.col("trial_end_date") >= day)).alias("on_trial"),
        F.sum(F.when(paying, F.col("license_count"))).alias("paying_licenses"))
    calendar = span.where("_first is not null").select(month_ends(F.col("_first"), F.col("_last")))
    out = calendar.join(counts, "month_end", "left")
    return out.select(_counts(out, out.columns[1:]))


def contracts_by_enabled_state(spark: SparkSession, base_dir: str, as_of: date | None = None) -> DataFrame:
    """Per enabled state: companies, and how many still have a running or a lapsed contract or automatic payment.
    Tells whether the state is a sound sign of withdrawal."""
    states = company_contract_state(spark, base_dir, as_of)
    left = F.col("days_to_contract_end")
    return src.company_version_merge(spark, base_dir).select("company_seq", "enabled_state").join(states, "company_seq").groupBy("enabled_state").agg(
        F.count("*").alias("companies"), F.count_if(left < 0).alias("contract_expired"), F.count_if(left >= 0).alias("contract_running"),
        F.count_if("is_auto_pay").alias("auto_pay_on"))


def company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which each company kept its plan and state, rebuilt from all versions that the extracts brought."""
    changes = read_table(spark, base_dir, "companies").where("updated_at is not null and company_seq is not null")
    values = [F.col(c).desc_nulls_last() for c in changes.columns if c != "dt"]
    kept = ["plan_level", "enabled_state", "is_withdrawn"]
    version = F.row_number().over(Window.partitionBy("company_seq", "updated_at").orderBy("dt", *values))
    in_time = Window.partitionBy("company_seq").orderBy("updated_at")
    versions = changes.withColumn("_place", version).where("_place = 1").withColumn("_before", F.lag(F.struct(*kept)).over(in_time))
    starts = versions.where(F.col("_before").isNull() | ~F.struct(*kept).eqNullSafe(F.col("_before")))
    return starts.select("company_seq", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(in_time).alias("valid_to"), *kept)


def company_retention(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per signup month: the share of companies that record trips in each later calendar month.

    Trips shrink to one row for each company and month before they meet the companies.
    """
    trips = src.trip_facts(spark, base_dir).where("is_countable and trip_date is not null") \
        .groupBy("company_seq", F.trunc("trip_date", "month").alias("month")).agg(F.max("trip_date").alias("last_trip"))
    companies = src.company_master(spark, base_dir, rules).where("signup_date is not null and not coalesce(is_test_account, false)") \
        .select("company_seq", F.trunc("signup_date", "month").alias("cohort_month"))
    span = trips.agg(F.min("month").alias("first"), F.max("month").alias("last"), F.max("last_trip").alias("last_trip"))
    cohorts = companies.groupBy("cohort_month").agg(F.count("*").alias("cohort_size")).crossJoin(F.broadcast(span)).where("cohort_month <= last")
    months = F.explode(F.sequence(F.greatest("cohort_month", "first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    active = companies.join(trips, "company_seq").groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    month_no = F.months_between("month", "cohort_month").cast("int")
    return cohorts.select("cohort_month", "cohort_size", "last_trip", months).join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", month_no.alias("month_no"), "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active_companies"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention_rate"),
        ((F.last_day("month") == F.last_day("last_trip")) & (F.col("last_trip") < F.last_day("last_trip"))).alias("is_partial"))


def trip_purpose_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with the purpose that its own company defined for the code, deleted purposes included."""
    purposes = src.current_rows(spark, base_dir, "trip_purposes", "purpose_seq").where("company_seq is not null and purpose_code is not null") \
        .groupBy("company_seq", "purpose_code") \
        .agg(F.max_by(F.struct("purpose_name", "purpose_type", "is_general_business"), "purpose_seq").alias("_p"))
    trips = src.tombstone_apply(spark, base_dir)
    facts = trips.select("trip_id", "company_seq", "trip_date", "distance", co.countable(trips).alias("is_countable"), "purpose_code")
    return facts.join(purposes, ["company_seq", "purpose_code"], "left").select(*facts.columns, "_p.purpose_name", "_p.purpose_type", "_p.is_general_business")
