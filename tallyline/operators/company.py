"""Company roll-ups over the product database: trips, payments, logins, users and adoption.

Every roll-up aggregates per company first and joins afterwards, so a customer holding a large
share of trips is reduced map-side and never multiplies rows in a join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, PLAN_NAMES, Rules
from tallyline.functions.dates import days_between
from tallyline.functions.text import digits_only, is_generic_name, nfkc, normalize_name, test_probe
from tallyline.operators.accounts import test_flag

RENEWAL = ("SCHEDULE", "RENEW", "RETRY", "AGAIN")
EXPANSION = ("UPGRADE", "CHANGE", "addCar", "add")


def plan_name(level: Column) -> Column:
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for code, name in PLAN_NAMES.items():
        expr = expr.when(level == code, name)
    return expr


def is_admin_role(role_seq: Column) -> Column:
    """``role_seq = 0`` is an admin; NULL or any other value is a member."""
    return role_seq.eqNullSafe(F.lit(0))


def countable(df: DataFrame) -> Column:
    """Not deleted, not a merged child, and not rejected as an overlap (NULL counts as NONE)."""
    return (
        ~F.coalesce(F.col("is_deleted"), F.lit(False))
        & (F.col("merge_parent_seq").isNull() | (F.col("merge_parent_seq") == 0))
        & (F.coalesce(F.col("overlap_state"), F.lit("NONE")) != "REJECT")
    )


def trip_facts(trips: DataFrame) -> DataFrame:
    """Countability, actor and feature-use flags for every trip."""
    cost = F.coalesce(F.col("oil_amount"), F.lit(0)) + F.coalesce(F.col("toll_amount"), F.lit(0)) \
        + F.coalesce(F.col("etc_amount"), F.lit(0))
    return trips.select(
        "trip_id", "company_seq", "user_uid", "trip_date", "start_time", "distance",
        countable(trips).alias("is_countable"),
        F.when(F.col("is_admin_created"), "admin").otherwise("member").alias("actor"),
        (F.coalesce(F.col("gps_distance"), F.lit(0)) > 0).alias("is_gps_trip"),
        F.coalesce(F.col("driving_type") != "수동", F.lit(False)).alias("has_auto_trigger"),
        (cost > 0).alias("has_cost_entry"),
        F.coalesce(F.col("approval_status").isin("N", "X"), F.lit(False)).alias("is_in_approval_flow"),
        (F.coalesce(F.col("connected_car_save"), F.lit("N")) != "N").alias("is_connected_car"),
    )


def payment_ledger(payments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Result, attempt type, net amount, plan and event date of each payment, and the columns in keep."""
    result = (
        F.when(F.col("state") == "Cancel", "cancel")
        .when(F.coalesce(F.col("refund_amount"), F.lit(0)) > 0, "refund")
        .when(F.col("state") == "Complete", "success")
        .otherwise("pending")
    )
    attempt = (
        F.when(F.col("contract_type").isin(*RENEWAL), "renewal")
        .when(F.col("contract_type").isin(*EXPANSION), "expansion")
        .when(F.col("contract_type") == "OFFICIAL", "conversion")
        .otherwise("other")
    )
    return payments.select(
        "payment_id", "company_seq",
        result.alias("result"),
        attempt.alias("attempt_type"),
        (F.coalesce(F.col("amount"), F.lit(0)) - F.coalesce(F.col("refund_amount"), F.lit(0))).alias("net_amount"),
        plan_name(F.col("plan_level")).alias("plan_name"),
        "license_count",
        F.to_date("created_at").alias("event_date"),
        *(keep or []),
    )


def company_master(companies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current company rows with plan name, normalised identity, test and restricted-logging flags."""
    df = companies.withColumn("_name_nfkc", nfkc(F.col("company_name")))
    n = F.col("_name_nfkc")
    digits = digits_only(F.col("company_number"))
    probe = test_probe(F.col("company_name"), F.col("company_code"), normalized=n)
    restricted = (F.coalesce(F.col("setting_save_map_point") == "X", F.lit(False))) | (
        F.col("setting_privacy_mode").isNotNull() & (F.col("setting_privacy_mode") != "none"))
    return df.select(
        "company_seq", "company_code",
        plan_name(F.col("plan_level")).alias("plan_name"),
        normalize_name(F.col("company_name"), rules, normalized=n).alias("company_name_norm"),
        digits.alias("company_number_norm"),
        is_generic_name(F.col("company_name"), rules, normalized=n).alias("is_generic_name"),
        test_flag(probe, digits, None, rules.with_(manual_test_codes=())).alias("is_test_account"),
        restricted.alias("has_restricted_logging"),
        "is_withdrawn", "signup_date",
        "plan_level", "enabled_state",
    )


def with_pay_state(master: DataFrame, pay_state: DataFrame, as_of: Column) -> DataFrame:
    """Adds the current contract from a pay-state extract: contract dates, days to contract end
    at ``as_of``, auto-pay, and whether a trial was cancelled. One pay-state row per company."""
    ps = pay_state.select(
        "company_seq", "contract_begin_date", "contract_end_date", "is_auto_pay", "pay_method",
        F.col("trial_cancel_date").isNotNull().alias("is_trial_cancelled"))
    return master.join(ps, "company_seq", "left").withColumn(
        "days_to_contract_end", F.datediff(F.col("contract_end_date"), F.to_date(as_of)))


def nth_trip_dates(facts: DataFrame, ns=(1, 3, 5, 10), scan_start: date = DEFAULT_RULES.scan_start) -> DataFrame:
    """Date of each company's n-th countable trip.

    Only the date is returned, so trips are first counted per (company, day) — an aggregate
    that shrinks even the largest customer to one row per day — and the n-th trip's date is the
    first day whose running count reaches n.
    """
    daily = (
        facts.where(F.col("is_countable") & F.col("company_seq").isNotNull()
                    & (F.col("trip_date") >= F.lit(scan_start)))
        .groupBy("company_seq", "trip_date").agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("company_seq").orderBy("trip_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("_cum", F.sum("_n").over(w))
    return running.groupBy("company_seq").agg(
        *[F.min(F.when(F.col("_cum") >= n, F.col("trip_date"))).alias(f"trip_{n}_date") for n in ns]
    )


def trailing_activity(facts: DataFrame, days: int = 28) -> DataFrame:
    """Per company and day: countable trips to date and over the trailing ``days`` days.

    Daily counts come from an aggregate; a per-company day spine runs from the first countable
    trip to the last trip date in the data, and running sums over a day-number range frame give
    both measures. Rows grow with companies x days, never with trips.
    """
    last_day = facts.agg(F.max("trip_date").alias("_last"))
    daily = (
        facts.where(F.col("is_countable") & F.col("company_seq").isNotNull())
        .groupBy("company_seq", "trip_date").agg(F.count(F.lit(1)).alias("_n"))
    )
    spans = daily.groupBy("company_seq").agg(F.min("trip_date").alias("_first")).crossJoin(F.broadcast(last_day))
    spine = spans.select("company_seq", F.explode(F.sequence("_first", "_last")).alias("day"))
    joined = spine.join(daily.withColumnRenamed("trip_date", "day"), ["company_seq", "day"], "left") \
        .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0))) \
        .withColumn("_dn", F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    upto = Window.partitionBy("company_seq").orderBy("_dn").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.partitionBy("company_seq").orderBy("_dn").rangeBetween(-(days - 1), 0)
    return joined.select(
        "company_seq", "day",
        F.sum("_n").over(upto).cast("long").alias("trips_cum"),
        F.sum("_n").over(trailing).cast("long").alias("trips_trailing"),
    )


def app_logins_by_company(app_logins: DataFrame, users: DataFrame) -> DataFrame:
    """App logins with the company of their user, through ``user_uid``."""
    owners = users.where(F.col("user_uid").isNotNull() & F.col("company_seq").isNotNull()) \
        .select("user_uid", "company_seq").distinct()
    return app_logins.join(owners, "user_uid")


def login_summary(companies: DataFrame, admin: DataFrame, app: DataFrame, users: DataFrame,
                  as_of: Column) -> DataFrame:
    """Console and app login activity per company (``as_of`` is a one-row column expression)."""
    order = F.struct(F.col("created_at"), F.col("login_id"))
    recent = (F.col("created_at") >= as_of - F.expr("INTERVAL 30 DAYS")) & (F.col("created_at") <= as_of)
    admin_agg = admin.where(F.col("company_seq").isNotNull()).groupBy("company_seq").agg(
        F.min(F.when(F.col("is_success"), F.col("created_at"))).alias("admin_first_login_at"),
        F.max(F.when(F.col("is_success"), F.col("created_at"))).alias("admin_last_login_at"),
        F.count_if(F.col("is_success")).alias("admin_success_count"),
        F.count_if(~F.col("is_success")).alias("admin_fail_count"),
        F.count_distinct("user_uid").alias("admin_user_count"),
        F.count_if(F.col("is_success") & recent).alias("admin_login_30d"),
        F.max_by(F.col("is_success"), order).alias("last_attempt_success"),
        F.max_by(F.col("error_message"), F.when(F.col("error_message").isNotNull(), order)).alias("last_error_message"),
    )
    app_agg = app_logins_by_company(app, users).groupBy("company_seq").agg(
        F.min("created_at").alias("app_first_login_at"),
        F.max("created_at").alias("app_last_login_at"),
        F.count(F.lit(1)).alias("app_login_count"),
        F.count_distinct("user_uid").alias("app_user_count"),
        F.count_distinct("device_id").alias("app_device_count"),
    )
    base = companies.select("company_seq").distinct()
    out = base.join(admin_agg, "company_seq", "left").join(app_agg, "company_seq", "left")
    zero = F.lit(0).cast("long")
    last_any = F.greatest(F.col("admin_last_login_at"), F.col("app_last_login_at"))
    return out.select(
        "company_seq", "admin_first_login_at", "admin_last_login_at",
        F.coalesce("admin_success_count", zero).alias("admin_success_count"),
        F.coalesce("admin_fail_count", zero).alias("admin_fail_count"),
        F.coalesce("admin_user_count", zero).alias("admin_user_count"),
        F.coalesce("admin_login_30d", zero).alias("admin_login_30d"),
        "last_attempt_success", "last_error_message",
        "app_first_login_at", "app_last_login_at",
        F.coalesce("app_login_count", zero).alias("app_login_count"),
        F.coalesce("app_user_count", zero).alias("app_user_count"),
        F.coalesce("app_device_count", zero).alias("app_device_count"),
        (F.coalesce("app_login_count", zero) > 0).alias("has_app_login"),
        (F.coalesce(~F.col("last_attempt_success"), F.lit(False)) & (F.coalesce("admin_success_count", zero) > 0)).alias("is_blocked"),
        days_between(as_of, last_any).alias("days_since_last_login"),
    )


def latest_complete_payment(payments: DataFrame) -> DataFrame:
    """Each company's latest Complete payment (greatest created_at, ties by payment_id)."""
    done = payments.where((F.col("state") == "Complete") & F.col("company_seq").isNotNull())
    return done.groupBy("company_seq").agg(
        F.max_by(F.struct("license_count", "product_code", "payment_id", "created_at"),
                 F.struct("created_at", "payment_id")).alias("_p")
    ).select("company_seq", F.col("_p.license_count").alias("license_count"),
             F.col("_p.product_code").alias("product_code"), F.lit(True).alias("has_payment"))


def user_summary(companies: DataFrame, users: DataFrame, payments: DataFrame, as_of: Column,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Users by state and role, recent additions, portal mail use and seat ratios per company."""
    admin = is_admin_role(F.col("role_seq"))
    state = F.col("enabled_state")
    agg = users.where(F.col("company_seq").isNotNull()).groupBy("company_seq").agg(
        F.count(F.lit(1)).alias("user_count_total"),
        F.count_if(state == "Y").alias("active_count"),
        F.count_if(state == "N").alias("pending_count"),
        F.count_if(state == "C").alias("cancelled_count"),
        F.count_if(state == "X").alias("withdrawn_count"),
        F.count_if(state == "B").alias("blocked_count"),
        F.count_if(admin).alias("admin_count"),
        F.count_if(~admin & (state == "Y")).alias("member_active_count"),
        F.count_if((F.col("created_at") >= as_of - F.expr("INTERVAL 90 DAYS")) & (F.col("created_at") <= as_of)).alias("added_90d"),
        F.count_if(F.col("email_domain").isin(*rules.portal_mail_domains)).alias("portal_mail_users"),
    )
    licence = latest_complete_payment(payments).select("company_seq", "license_count")
    base = companies.select("company_seq").distinct()
    out = base.join(agg, "company_seq", "left").join(licence, "company_seq", "left")
    counts = ["user_count_total", "active_count", "pending_count", "cancelled_count", "withdrawn_count",
              "blocked_count", "admin_count", "member_active_count", "added_90d", "portal_mail_users"]
    out = out.select("company_seq", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts], "license_count")
    members = F.col("user_count_total") - F.col("admin_count")
    return out.withColumn(
        "license_fill_rate", F.when(F.col("license_count") != 0, F.try_divide(F.col("active_count").cast("double"), F.col("license_count")))
    ).withColumn(
        "members_per_admin", F.when(F.col("admin_count") != 0, F.try_divide(members.cast("double"), F.col("admin_count")))
    )


def adoption_milestones(companies: DataFrame, facts: DataFrame, users: DataFrame, admin: DataFrame,
                        app: DataFrame, ledger: DataFrame) -> DataFrame:
    """First date of each adoption milestone per company (each an aggregate, then left joins)."""
    trips = facts.where(F.col("is_countable") & F.col("company_seq").isNotNull())
    trip_ms = trips.groupBy("company_seq").agg(
        F.min(F.when(F.col("actor") == "admin", F.col("trip_date"))).alias("admin_trip"),
        F.min(F.when(F.col("actor") == "member", F.col("trip_date"))).alias("member_trip"),
        F.count_if(F.col("actor") == "admin").alias("admin_trip_count"),
        F.count_if(F.col("actor") == "member").alias("member_trip_count"),
    )
    admin_ms = admin.where(F.col("is_success") & F.col("company_seq").isNotNull()).groupBy("company_seq").agg(
        F.to_date(F.min("created_at")).alias("admin_login"))
    members = users.where(~is_admin_role(F.col("role_seq")) & F.col("company_seq").isNotNull())
    invite_ms = members.groupBy("company_seq").agg(F.to_date(F.min("created_at")).alias("member_invite"))
    member_uids = members.where(F.col("user_uid").isNotNull()).select("user_uid", "company_seq").distinct()
    login_ms = app.join(member_uids, "user_uid").groupBy("company_seq").agg(
        F.to_date(F.min("created_at")).alias("member_login"))
    pay_ms = ledger.where((F.col("result") == "success") & F.col("company_seq").isNotNull()).groupBy("company_seq").agg(
        F.min("event_date").alias("first_payment"))
    base = companies.select("company_seq", F.to_date("signup_date").alias("signup_day"))
    out = base
    for part in (admin_ms, trip_ms, invite_ms, login_ms, pay_ms):
        out = out.join(part, "company_seq", "left")
    return out


def adoption_stage(milestones: DataFrame, nth: DataFrame, licence: DataFrame) -> DataFrame:
    """Furthest milestone reached, days to each, and expansion and stall flags per company."""
    m = milestones.join(nth.select("company_seq", "trip_5_date"), "company_seq", "left") \
        .join(licence.select("company_seq", "license_count"), "company_seq", "left")
    stage = (
        F.when(F.col("member_trip").isNotNull(), 5)
        .when(F.col("member_login").isNotNull(), 4)
        .when(F.col("member_invite").isNotNull(), 3)
        .when(F.col("admin_trip").isNotNull(), 2)
        .when(F.col("admin_login").isNotNull(), 1)
        .otherwise(0)
    )
    single = F.coalesce(F.col("license_count") <= 1, F.lit(False))
    return m.select(
        "company_seq",
        stage.alias("stage"),
        F.when(F.col("member_invite").isNotNull(), "expansion").otherwise("admin").alias("stage_group"),
        *[F.datediff(F.col(c), F.col("signup_day")).alias(f"days_to_{c}")
          for c in ("admin_login", "admin_trip", "member_invite", "member_login", "member_trip", "first_payment")],
        F.col("trip_5_date").isNotNull().alias("reached_aha"),
        single.alias("is_single_seat"),
        (F.col("admin_trip").isNotNull() & F.col("member_invite").isNull() & ~single).alias("expansion_stalled"),
        F.when(F.col("first_payment").isNull(), F.lit(None).cast("boolean"))
        .when(F.col("member_trip").isNull(), F.lit(False))
        .otherwise(F.col("member_trip") < F.col("first_payment")).alias("expanded_before_payment"),
    )


SCHEDULE_STATUS = {"R": "reserved", "Y": "success", "C": "cancel", "E": "fail"}


def billing_ledger(payments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Payments and scheduled renewals in one ledger, each row with its source.

    A failed renewal leaves no payment, so it only shows as a schedule. A renewal that was paid may stand in both.
    """
    paid = payment_ledger(payments, keep=["amount"]).select(
        F.lit("payment").alias("source"), F.col("payment_id").cast("string").alias("event_id"), "company_seq", "event_date", "attempt_type",
        "result", "plan_name", "license_count", "amount", "net_amount", *[F.lit(None).cast("string").alias(c) for c in ("pay_cycle", "product_type", "error_message")])
    result = F.lit(None).cast("string")
    for code, name in SCHEDULE_STATUS.items():
        result = F.when(F.col("status") == code, name).otherwise(result)
    scheduled = schedules.select(
        F.lit("schedule").alias("source"), F.col("schedule_id").cast("string").alias("event_id"), "company_seq", F.to_date("pay_date").alias("event_date"),
        F.lit("renewal").alias("attempt_type"), result.alias("result"), plan_name(F.col("plan_level")).alias("plan_name"), "license_count", "amount",
        F.when(F.col("status") == "Y", F.col("amount")).otherwise(F.lit(0)).cast("long").alias("net_amount"), "pay_cycle", "product_type", "error_message")
    return paid.unionByName(scheduled)


def payment_failures(schedules: DataFrame, top: int = 50) -> DataFrame:
    """Most frequent error messages of scheduled payments that failed; messages compare as they are."""
    return schedules.where((F.col("status") == "E") & F.col("error_message").isNotNull()) \
        .groupBy("error_message").agg(F.count(F.lit(1)).alias("row_cnt")) \
        .orderBy(F.col("row_cnt").desc(), "error_message").limit(top)


def department_shape(departments: DataFrame) -> DataFrame:
    """One row: departments, companies that have any, roots, and the spread of depths."""
    depth = F.col("depth").cast("long")
    quartile = F.percentile_approx(depth, [0.25, 0.5, 0.75], 10000)
    return departments.agg(
        F.count(F.lit(1)).alias("departments"), F.count_distinct("company_seq").alias("companies_with_department"),
        F.count_if(depth == 0).alias("root_departments"), F.max(depth).alias("max_depth"), F.min(depth).alias("depth_q0"), quartile.alias("_q"),
    ).select("departments", "companies_with_department", "root_departments", "max_depth", "depth_q0",
             *[F.get("_q", F.lit(k)).alias(f"depth_q{k + 1}") for k in range(3)], F.col("max_depth").alias("depth_q4"))


def join_key_match(trips: DataFrame, purposes: DataFrame) -> DataFrame:
    """One row: how many trips with a purpose code find it among their own company's purpose codes,
    types and names, and among the codes of any company.

    Trips are first counted per (company, code), so the joins see one row per pair.
    """
    out = trips.where(F.col("purpose_code").isNotNull()).groupBy("company_seq", "purpose_code").agg(F.count(F.lit(1)).alias("_n"))
    own = {"match_by_code": "purpose_code", "match_by_type": "purpose_type", "match_by_name": "purpose_name"}
    for name, column in own.items():
        side = purposes.select("company_seq", F.col(column).alias("purpose_code")).distinct().withColumn(name, F.lit(True))
        out = out.join(side, ["company_seq", "purpose_code"], "left")
    out = out.join(purposes.select("purpose_code").distinct().withColumn("match_by_code_only", F.lit(True)), "purpose_code", "left")
    return out.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
                   *[F.coalesce(F.sum(F.when(F.col(c), F.col("_n"))), F.lit(0)).alias(c) for c in (*own, "match_by_code_only")])


def ambiguous_codes(purposes: DataFrame, top: int = 30, samples: int = 8) -> DataFrame:
    """Purpose codes that go by several names, with how many companies use them and a few of the names."""
    place = F.row_number().over(Window.partitionBy("purpose_code").orderBy("purpose_name"))
    names = purposes.where(F.col("purpose_name").isNotNull()).select("purpose_code", "purpose_name").distinct().withColumn("_place", place) \
        .groupBy("purpose_code").agg(F.count(F.lit(1)).alias("distinct_names"),
                                     F.collect_list(F.when(F.col("_place") <= samples, F.col("purpose_name"))).alias("sample_names")) \
        .where(F.col("distinct_names") > 1).alias("n")
    companies = purposes.groupBy("purpose_code").agg(F.count_distinct("company_seq").alias("companies")).alias("c")
    return names.join(companies, F.col("n.purpose_code").eqNullSafe(F.col("c.purpose_code"))) \
        .select("n.purpose_code", "distinct_names", "companies", "sample_names") \
        .orderBy(F.col("distinct_names").desc(), F.col("purpose_code").asc_nulls_last()).limit(top)
