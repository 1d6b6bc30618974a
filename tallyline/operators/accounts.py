"""Row rules on account snapshots: plan, identity, test flags, attribution, usage and size.

Each function adds columns to a snapshot DataFrame and needs no other row, so Catalyst keeps
them inside one projection; they never force a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.functions.dates import days_between, year_month
from tallyline.functions.text import (
    contains_any,
    digits_only,
    is_generic_name,
    nfkc,
    normalize_name,
    regex_trim,
    test_probe,
)

PAID_PLANS = ("plus", "premium")


def plan_detail(pricing_plan: Column, is_trial_active: Column) -> Column:
    """free (NULL or FREE, even on trial), then trial, then plus; any other value is premium."""
    plan = F.upper(F.trim(pricing_plan))
    return (
        F.when(pricing_plan.isNull() | (plan == "FREE"), "free")
        .when(is_trial_active, "trial")
        .when(plan == "PLUS", "plus")
        .otherwise("premium")
    )


def with_annual_contract(df: DataFrame) -> DataFrame:
    """Subscription status and contract term by the yearly load's rules: bank transfer is a status
    of its own and doesn't make the term a year."""
    ctype, period = F.col("contract_type"), F.col("contract_period")
    return df.withColumn(
        "subscribe_status",
        F.when(ctype.isNull() | ctype.rlike(r"^\s*$"), F.lit(None))
        .when(ctype.contains("O"), "subscribe")
        .when(ctype.contains("X"), "unsubscribe")
        .when(ctype.contains("계좌"), "transfer"),
    ).withColumn(
        "contract_term",
        F.when(period.contains("무료"), "trial").when(period.contains("12"), "year").when(period.contains("1"), "month").otherwise("free"),
    )


def with_plan(df: DataFrame) -> DataFrame:
    """Plan, paid status, subscription status, contract term and the summable licence count."""
    detail = plan_detail(F.col("pricing_plan"), F.col("is_trial_active"))
    ctype, period = F.col("contract_type"), F.col("contract_period")
    return (
        df.withColumn("plan_detail", detail)
        .withColumn("plan_status", F.when(F.col("plan_detail").isin(*PAID_PLANS), "paid").otherwise(F.col("plan_detail")))
        .withColumn("is_paid", F.col("plan_status") == "paid")
        .withColumn(
            "license_count_adjusted",
            F.when(F.col("is_paid"), F.col("license_count")).otherwise(F.col("vehicle_count")),
        )
        .withColumn(
            "subscribe_status",
            F.when(ctype.isNull() | (F.trim(ctype) == ""), F.lit(None))
            .when(ctype.contains("O"), "subscribe")
            .when(ctype.contains("X"), "unsubscribe")
            .when(ctype.contains("계좌"), "unsubscribe"),
        )
        .withColumn(
            "contract_term",
            F.when(period.contains("무료"), "trial")
            .when(period.contains("12"), "year")
            .when(period.contains("1"), "month")
            .when(ctype.contains("계좌"), "year")
            .otherwise("free"),
        )
    )


def with_identity(df: DataFrame, rules: Rules = DEFAULT_RULES, name_col: str = "company_name",
                  number_col: str = "corporate_number", number_out: str = "corporate_number_norm") -> DataFrame:
    """Normalised name, digits-only registration number and the generic-name flag.

    NFKC (the only Python step) is computed once per row into ``_name_nfkc``.
    """
    out = df.withColumn("_name_nfkc", nfkc(F.col(name_col)))
    n = F.col("_name_nfkc")
    out = (
        out.withColumn("company_name_norm", normalize_name(F.col(name_col), rules, normalized=n))
        .withColumn("is_generic_name", is_generic_name(F.col(name_col), rules, normalized=n))
    )
    if number_col in df.columns:
        out = out.withColumn(number_out, digits_only(F.col(number_col)))
    return out


def test_flag(probe: Column, digits: Column | None, override: Column | None, rules: Rules = DEFAULT_RULES) -> Column:
    """Keyword in name or code, a ``test`` override, or a fake registration number; never NULL."""
    flag = contains_any(probe, [k.replace(" ", "") for k in rules.test_keywords])
    if override is not None:
        flag = flag | F.coalesce(override == "test", F.lit(False))
    if digits is not None and rules.fake_registration_numbers:
        flag = flag | F.coalesce(digits.isin(*rules.fake_registration_numbers), F.lit(False))
    if rules.manual_test_codes:
        flag = flag | F.coalesce(F.col("company_code").isin(*rules.manual_test_codes), F.lit(False))
    return flag


def with_test_flag(df: DataFrame, overrides: DataFrame | None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``is_test_account``, ``manual_override`` and ``manual_override_reason``.

    Overrides are a declared list with one row per code.
    """
    out = df
    if "_name_nfkc" not in out.columns:
        out = out.withColumn("_name_nfkc", nfkc(F.col("company_name")))
    if overrides is not None:
        ov = overrides.select(
            F.col("company_code"),
            F.col("override").alias("manual_override"),
            F.col("reason").alias("manual_override_reason"),
        )
        out = out.join(ov, "company_code", "left")
    else:
        out = out.withColumn("manual_override", F.lit(None).cast("string")).withColumn(
            "manual_override_reason", F.lit(None).cast("string"))
    digits = digits_only(F.col("corporate_number")) if "corporate_number" in out.columns else None
    probe = test_probe(F.col("company_name"), F.col("company_code"), normalized=F.col("_name_nfkc"))
    return out.withColumn("is_test_account", test_flag(probe, digits, F.col("manual_override"), rules))


def with_attribution(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Signup source, channel, keyword and device from the free-text signup path."""
    raw = F.col("signup_device")
    blank = raw.isNull() | (regex_trim(raw) == "")
    low = F.lower(raw)
    direct = F.lower(regex_trim(raw)) == "direct"

    source = F.when(blank, F.lit(None))
    for pattern, name in rules.signup_sources:
        source = source.when(low.contains(pattern), name)
    source = source.when(direct, "direct").otherwise("not_set")

    channel = F.when(blank, F.lit(None))
    for pattern, name in rules.signup_channels:
        channel = channel.when(low.rlike(pattern), name)
    channel = channel.when(direct, "direct").otherwise("not_set")

    keyword = F.when(~blank, F.nullif(F.regexp_extract(raw, r"^[^_]+_[^_]+_[(]?([^)_]+)[)]?$", 1), F.lit("")))
    device = F.when(blank, "unknown").when(raw.contains("앱"), "app").otherwise("pc")
    return (
        df.withColumn("signup_source", source)
        .withColumn("signup_channel", channel)
        .withColumn("signup_keyword", keyword)
        .withColumn("signup_device_type", device)
    )


def with_usage(df: DataFrame) -> DataFrame:
    """Per-snapshot ratios and tenure (``distance_delta`` comes from the history operators)."""
    trips = F.col("trip_count_total")
    first5_div = F.when(trips.isNotNull(), F.least(trips, F.lit(5)))
    return (
        df.withColumn("avg_distance_first_5_trips", F.try_divide(F.col("first_5_trips_distance").cast("double"), first5_div))
        .withColumn("avg_distance_per_trip", F.try_divide(F.col("total_distance").cast("double"), trips))
        .withColumn("days_since_signup", days_between(F.col("snapshot_date"), F.col("signup_date")))
        .withColumn("days_to_first_trip", days_between(F.col("first_trip_date_start"), F.col("signup_date")))
        .withColumn("is_withdrawn", F.coalesce(F.col("user_count") == 0, F.lit(False)))
        .withColumn("signup_year_month", year_month(F.col("signup_date")))
    )


SIZE_BOUNDS = {
    "vehicle_segment": ("vehicle_count", (0, 1, 3, 9)),
    "user_segment": ("user_count", (0, 1, 5, 20)),
    "trip_segment": ("trip_count_total", (0, 1, 5, 20)),
    "distance_segment": ("total_distance", (0, 30, 200, 1000)),
}


def bucket(value: Column, bounds) -> Column:
    """Index of the first inclusive upper bound holding the value, else len(bounds); NULL stays NULL."""
    expr = F.when(value.isNull(), F.lit(None).cast("int"))
    for i, b in enumerate(bounds):
        expr = expr.when(value <= b, F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))


def with_size_segments(df: DataFrame, bounds=None) -> DataFrame:
    out = df
    for name, (col, default) in SIZE_BOUNDS.items():
        out = out.withColumn(name, bucket(F.col(col), (bounds or {}).get(name, default)))
    return out
