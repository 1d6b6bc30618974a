"""Jobs over the product database's change extracts: merged tables and company roll-ups.

Each job takes ``(spark, base_dir)``, merges the extracts it needs with the version rule and
returns a lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.operators import company as co
from tallyline.operators.version_merge import apply_tombstones, first_seen, newest_versions
from tallyline.schemas import (
    ADMIN_LOGIN_COLUMNS,
    APP_LOGIN_COLUMNS,
    COMPANY_COLUMNS,
    PAYMENT_COLUMNS,
    TRIP_COLUMNS,
    USER_COLUMNS,
)
from tallyline.session import fresh_path
from tallyline.sources.tables import read_table, stored_table


def _merged(spark: SparkSession, base_dir: str, name: str, key: str, columns, append_only: bool = False) -> DataFrame:
    """A merged product-database table: the stored table when the session names one
    (``tallyline.table.<name>``, written by the nightly merge), else merged from all extracts."""
    stored = stored_table(spark, name)
    if stored is not None:
        return stored.select(*columns)
    extracts = read_table(spark, base_dir, name)
    if append_only:
        return first_seen(extracts, key, list(columns))
    return newest_versions(extracts, key, list(columns))


def current_rows(spark: SparkSession, base_dir: str, name: str, key: str) -> DataFrame:
    """Current rows of a change extract with all its own columns."""
    return _merged(spark, base_dir, name, key, [c for c in read_table(spark, base_dir, name).columns if c != "dt"])


def trip_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips after every extract, newest version per trip (strictly newer versions win)."""
    return _merged(spark, base_dir, "trips", "trip_id", TRIP_COLUMNS)


def tombstone_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged trips with every tombstoned id flagged deleted; no row removed."""
    return apply_tombstones(trip_version_merge(spark, base_dir), read_table(spark, base_dir, "trip_tombstones"))


def company_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current company rows after every extract."""
    return _merged(spark, base_dir, "companies", "company_seq", COMPANY_COLUMNS)


def user_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current user rows after every extract."""
    return _merged(spark, base_dir, "company_users", "user_id", USER_COLUMNS)


def payment_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current payment rows after every extract."""
    return _merged(spark, base_dir, "payments", "payment_id", PAYMENT_COLUMNS)


def admin_login_version_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console login rows after every extract."""
    return _merged(spark, base_dir, "admin_logins", "login_id", ADMIN_LOGIN_COLUMNS)


def app_login_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """App login rows, each from the earliest extract that carried it."""
    return _merged(spark, base_dir, "app_logins", "login_id", APP_LOGIN_COLUMNS, append_only=True)


def trip_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trip: countability, actor and feature-use flags."""
    return co.trip_facts(tombstone_apply(spark, base_dir))


def payment_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment: result, attempt type, net amount, plan and event date."""
    return co.payment_ledger(payment_version_merge(spark, base_dir))


def company_master(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One current row per company: plan, normalised identity, test and restricted-logging flags."""
    return co.company_master(company_version_merge(spark, base_dir), rules).select(
        "company_seq", "company_code", "plan_name", "company_name_norm", "company_number_norm",
        "is_generic_name", "is_test_account", "has_restricted_logging", "is_withdrawn", "signup_date")


def nth_trip_dates(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per company: dates of its 1st, 3rd, 5th and 10th countable trip."""
    return co.nth_trip_dates(trip_facts(spark, base_dir), scan_start=rules.scan_start)


def trailing_activity(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """Per company and day: countable trips to date and over the trailing 28 days."""
    return co.trailing_activity(trip_facts(spark, base_dir), days)


def _latest_created(*frames: DataFrame) -> datetime:
    """Default ``as_of``: the latest ``created_at`` in the given tables (a scalar aggregate)."""
    values = [f.agg(F.max("created_at")).first()[0] for f in frames]
    return max(v for v in values if v is not None)


def company_login_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per company: console and app login activity, last result and blocked flag."""
    admin = admin_login_version_merge(spark, base_dir)
    app = app_login_append(spark, base_dir)
    as_of = as_of or _latest_created(admin, app)
    return co.login_summary(company_version_merge(spark, base_dir), admin, app,
                            user_version_merge(spark, base_dir), F.lit(as_of).cast("timestamp_ntz"))


def company_user_summary(spark: SparkSession, base_dir: str, as_of=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per company: users by state and role, recent additions, portal mail and seat ratios."""
    users = user_version_merge(spark, base_dir)
    as_of = as_of or _latest_created(users)
    return co.user_summary(company_version_merge(spark, base_dir), users, payment_version_merge(spark, base_dir),
                           F.lit(as_of).cast("timestamp_ntz"), rules)


def _milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.adoption_milestones(
        company_version_merge(spark, base_dir), trip_facts(spark, base_dir), user_version_merge(spark, base_dir),
        admin_login_version_merge(spark, base_dir), app_login_append(spark, base_dir), payment_ledger(spark, base_dir))


def adoption_stage_rows(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per company: furthest adoption milestone, days to each and expansion and stall flags."""
    licence = co.latest_complete_payment(payment_version_merge(spark, base_dir))
    return co.adoption_stage(_milestones(spark, base_dir), nth_trip_dates(spark, base_dir, rules), licence)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back, so several reports
    reuse it without recomputing (and its lineage is cut)."""
    path = fresh_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def company_adoption_stage(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The adoption stages, written once under the work folder for the checks that read them."""
    return materialize(spark, adoption_stage_rows(spark, base_dir, rules), "company_adoption_stage")


ADOPTION_INPUTS = "adoption_inputs"


def store_adoption_inputs(spark: SparkSession, base_dir: str, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Write the shared input of the adoption checks. They read it where the session names the path in
    ``tallyline.table.adoption_inputs``, or within ``reusing(adoption_inputs=path)``."""
    stage_inputs(spark, base_dir, rules).write.parquet(path)


def stage_inputs(spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adoption stage per non-test company with withdrawal, licences, trips by actor and
    member activation, the shared input of the adoption checks.

    Read from the stored table when there is one (see ``store_adoption_inputs``). Otherwise each merged
    table is built once and passed down, so every sub-plan shares the same scans and exchanges.
    """
    stored = stored_table(spark, ADOPTION_INPUTS)
    if stored is not None:
        return stored
    companies = company_version_merge(spark, base_dir)
    users = user_version_merge(spark, base_dir)
    payments = payment_version_merge(spark, base_dir)
    facts = trip_facts(spark, base_dir)
    milestones = co.adoption_milestones(companies, facts, users, admin_login_version_merge(spark, base_dir),
                                        app_login_append(spark, base_dir), co.payment_ledger(payments))
    licence = co.latest_complete_payment(payments)
    stage = co.adoption_stage(milestones, co.nth_trip_dates(facts, scan_start=rules.scan_start), licence)
    master = co.company_master(companies, rules)
    # Only counts that do not depend on a cut-off date are read here, so none is needed.
    summary = co.user_summary(companies, users, payments, F.lit(None).cast("timestamp_ntz"), rules)
    members = users.where(~co.is_admin_role(F.col("role_seq")) & F.col("user_uid").isNotNull()) \
        .select("company_seq", "user_uid").distinct()
    trip_uids = facts.where(F.col("is_countable") & (F.col("actor") == "member")) \
        .select("company_seq", "user_uid").distinct()
    active_members = members.join(trip_uids, ["company_seq", "user_uid"]).groupBy("company_seq") \
        .agg(F.count(F.lit(1)).alias("_members_with_trip"))
    s = (
        stage.join(master.select("company_seq", "is_withdrawn", "is_test_account"), "company_seq", "left")
        .join(summary.select("company_seq", "license_count", "license_fill_rate", "user_count_total", "member_active_count"),
              "company_seq", "left")
        .join(milestones.select("company_seq", "admin_trip_count", "member_trip_count", "first_payment",
                                "admin_trip", "member_trip", "admin_login", "member_invite", "member_login", "signup_day"),
              "company_seq", "left")
        .join(active_members, "company_seq", "left")
    )
    return (
        s.where(~F.coalesce(F.col("is_test_account"), F.lit(False)))
        .withColumn("is_withdrawn", F.coalesce(F.col("is_withdrawn"), F.lit(False)))
        .withColumn("admin_trip_count", F.coalesce(F.col("admin_trip_count"), F.lit(0)).cast("long"))
        .withColumn("member_trip_count", F.coalesce(F.col("member_trip_count"), F.lit(0)).cast("long"))
        .withColumn("user_count_total", F.coalesce(F.col("user_count_total"), F.lit(0)).cast("long"))
        .withColumnRenamed("first_payment", "first_payment_date")
        .withColumn("has_expanded", F.col("member_trip_count") > 0)
        .withColumn("member_activation_rate",
                    F.when(F.col("member_active_count") > 0,
                           F.try_divide(F.coalesce(F.col("_members_with_trip"), F.lit(0)).cast("double"),
                                        F.col("member_active_count"))))
    )
