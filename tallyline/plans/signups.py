"""Signup classification jobs: account linking, review pairs, the two policies and weekly reports.

Policy v4 (current) links accounts into companies (shared registration number, shared name and
console login id, human decisions) and judges each signup by its earlier sibling accounts as
they stood the day before. Policy v3 groups by a company key (registration number, else
name) and asks whether an earlier account had already driven.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT_RULES, Rules
from tallyline.functions.dates import week_start_thursday
from tallyline.operators import accounts as acc
from tallyline.operators import identity as ident
from tallyline.session import work_root
from tallyline.plans.accounts import company_key_rows, overrides, snapshot_date_range, snapshot_survivors, snapshots
from tallyline.sources.tables import read_table
from tallyline.sources.writers import write_report_csv

POLICY_VERSION = "v4"


def admin_export_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per account from the console export, with login id and device type."""
    return ident.clean_admin_export(read_table(spark, base_dir, "admin_export"))


def population(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Non-test accounts on snapshot date ``snap`` (default the latest) with a signup date,
    carrying plan and identity columns."""
    snaps = snapshots(spark, base_dir)
    snap = snap or snapshot_date_range(spark, base_dir)[1]
    rows = snaps.where(F.col("snapshot_date") == F.lit(snap).cast("date")).where(F.col("signup_date").isNotNull())
    rows = acc.with_test_flag(acc.with_identity(acc.with_plan(rows), rules), overrides(spark, base_dir), rules)
    # One row per account, read by the linking rounds, the sibling lookup and the classifier:
    # materialised once in the shared checkpoint folder instead of recomputed by each.
    work_root(spark)
    return rows.where(~F.col("is_test_account")).drop("_name_nfkc").checkpoint(eager=True)


def _components(spark: SparkSession, base_dir: str, pop: DataFrame) -> DataFrame:
    return ident.link_accounts(pop, admin_export_clean(spark, base_dir), read_table(spark, base_dir, "match_decisions"))


def account_components(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per account: the company it is linked into (smallest code) and that company's size."""
    return _components(spark, base_dir, population(spark, base_dir, snap, rules))


def review_candidates(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES,
                      new_since=None, new_until=None) -> DataFrame:
    """Pairs for a person to judge; ``new_since`` and ``new_until`` bound the newer side's signup."""
    pop = population(spark, base_dir, snap, rules)
    return ident.review_candidates(pop, _components(spark, base_dir, pop), admin_export_clean(spark, base_dir),
                                   read_table(spark, base_dir, "match_decisions"), new_since, new_until)


def _prior(spark: SparkSession, base_dir: str, pop: DataFrame, floor_date=None,
           targets: DataFrame | None = None) -> DataFrame:
    history = acc.with_plan(snapshots(spark, base_dir))
    return ident.prior_account_state(pop, _components(spark, base_dir, pop), history, floor_date, targets)


def prior_account_state(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each signup's earlier same-company accounts as they stood the day before it."""
    return _prior(spark, base_dir, population(spark, base_dir, snap, rules)).drop("_t_signup")


def classified_v4(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES, floor_date=None,
                  pop: DataFrame | None = None, signed_from=None, signed_to=None):
    """(population, prior state, v4 classification) for one snapshot date.

    With ``signed_from``/``signed_to`` only signups dated in that range are classified (their
    earlier siblings still come from the whole population).
    """
    pop = pop if pop is not None else population(spark, base_dir, snap, rules)
    targets = pop
    if signed_from is not None:
        targets = targets.where(F.to_date("signup_date") >= F.lit(signed_from))
    if signed_to is not None:
        targets = targets.where(F.to_date("signup_date") <= F.lit(signed_to))
    restricted = signed_from is not None or signed_to is not None
    prior = _prior(spark, base_dir, pop, floor_date, targets if restricted else None)
    return pop, prior, ident.classify_v4(targets, prior, rules.returning_gap_days)


def signup_classify_v4(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current policy: each signup as new, duplicate or returning from its earlier siblings."""
    return classified_v4(spark, base_dir, snap, rules)[2]


def report_week(snap: date, week=None) -> date:
    """The report's Thursday: ``week`` if given (it must be a Thursday), else the latest Thursday
    on or before ``snap``."""
    if week is None:
        return snap - timedelta(days=(snap.weekday() - 3) % 7)
    week = date.fromisoformat(str(week))
    if week.weekday() != 3:
        raise ValueError(f"report week must start on a Thursday, got {week}")
    return week


def weekly_signup_report(spark: SparkSession, base_dir: str, week=None, snap=None,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """This week against last week: new signups by device, returning and duplicate signups."""
    snap = snap or snapshot_date_range(spark, base_dir)[1]
    start = report_week(snap, week)
    _, _, kinds = classified_v4(spark, base_dir, snap, rules, signed_from=start - timedelta(days=7),
                                signed_to=start + timedelta(days=6))
    device = admin_export_clean(spark, base_dir).select("company_code", "device_type")
    df = kinds.join(device, "company_code", "left").withColumn(
        "device_type", F.coalesce(F.col("device_type"), F.lit("unknown")))
    this = F.col("signup_date").between(F.lit(start), F.lit(start + timedelta(days=6)))
    last = F.col("signup_date").between(F.lit(start - timedelta(days=7)), F.lit(start - timedelta(days=1)))
    new = F.col("kind") == "new"
    dev = F.col("device_type")
    metrics = [
        ("new", new), ("new_pc", new & (dev == "PC")), ("new_mobile", new & (dev == "mobile")),
        ("new_aos", new & (dev == "AOS")), ("new_ios", new & (dev == "iOS")),
        ("new_web", new & dev.isin("PC", "mobile")), ("new_app", new & dev.isin("AOS", "iOS")),
        ("new_unknown", new & (dev == "unknown")),
        ("returning", F.col("kind") == "returning"), ("duplicate", F.col("kind") == "duplicate"),
    ]
    counts = df.agg(*[F.count_if(cond & this).alias(f"{name}__this") for name, cond in metrics],
                    *[F.count_if(cond & last).alias(f"{name}__last") for name, cond in metrics])
    rows = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(name).alias("metric"), F.col(f"{name}__this").alias("this_week"),
                              F.col(f"{name}__last").alias("last_week")) for i, (name, _) in enumerate(metrics)])
    out = counts.select(F.inline(rows))
    return out.select("metric", "this_week", "last_week", (F.col("this_week") - F.col("last_week")).alias("change"))


def review_candidates_window(spark: SparkSession, base_dir: str, week=None, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The reviewer's weekly list: pairs whose newer account signed up in the report week or the one before."""
    snap = snap or snapshot_date_range(spark, base_dir)[1]
    start = report_week(snap, week)
    return review_candidates(spark, base_dir, snap, rules, start - timedelta(days=7), start + timedelta(days=6))


def publish_weekly_report(report: DataFrame, path: str, snap: date, week: date) -> None:
    """Write the report as ordered CSV, stamped with the snapshot date, week and policy version."""
    order = F.array_position(F.array(*[F.lit(m) for m in (
        "new", "new_pc", "new_mobile", "new_aos", "new_ios", "new_web", "new_app", "new_unknown",
        "returning", "duplicate")]), F.col("metric"))
    stamped = report.withColumn("_order", order).withColumn("snapshot_date", F.lit(snap)) \
        .withColumn("week_start", F.lit(week)).withColumn("policy_version", F.lit(POLICY_VERSION))
    write_report_csv(stamped, path, ["_order"])


def weekly_signup_list(spark: SparkSession, base_dir: str, week=None, snap=None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each signup of the report week with its kind, earlier siblings, vehicles, plan and origin."""
    snap = snap or snapshot_date_range(spark, base_dir)[1]
    start = report_week(snap, week)
    pop, prior, kinds = classified_v4(spark, base_dir, snap, rules, signed_from=start,
                                      signed_to=start + timedelta(days=6))
    siblings = prior.groupBy("company_code").agg(
        F.collect_list(F.struct(F.col("prior_signup_at"), F.col("prior_code"))).alias("_s"))
    # Newest sibling first; among equal signup times, codes ascend.
    siblings = siblings.select(
        "company_code",
        F.array_join(F.transform(
            F.array_sort(F.col("_s"), lambda a, b: F.when(a["prior_signup_at"] > b["prior_signup_at"], -1)
                         .when(a["prior_signup_at"] < b["prior_signup_at"], 1)
                         .when(a["prior_code"] < b["prior_code"], -1)
                         .when(a["prior_code"] > b["prior_code"], 1).otherwise(0)),
            lambda x: x["prior_code"]), " ").alias("sibling_codes"))
    device = admin_export_clean(spark, base_dir).select("company_code", "device_type")
    origin = F.when(F.col("device_type").isin("AOS", "iOS"), "app") \
        .when(F.col("device_type").isin("PC", "mobile"), "web").otherwise("unknown")
    df = kinds.where(F.col("signup_date").between(F.lit(start), F.lit(start + timedelta(days=6)))) \
        .join(pop.select("company_code", "company_name", "vehicle_count", "plan_detail"), "company_code") \
        .join(siblings, "company_code", "left").join(device, "company_code", "left")
    return df.select("company_code", "company_name", "signup_date", "kind",
                     F.coalesce(F.col("sibling_codes"), F.lit("")).alias("sibling_codes"),
                     "vehicle_count", "plan_detail", origin.alias("origin"))


def prior_account_detail(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Earlier accounts of each non-new signup: paid, trips, signup date and idle days."""
    _, prior, kinds = classified_v4(spark, base_dir, snap, rules)
    gaps = ident.sibling_gaps(prior)
    return gaps.join(kinds.where(F.col("kind") != "new").select("company_code", "kind"), "company_code").select(
        "company_code", "prior_code", "kind",
        F.col("sibling_paid").alias("is_paid"),
        F.col("prior_trip_count").alias("trip_count"),
        F.to_date("prior_signup_at").alias("prior_signup_date"),
        F.col("gap").cast("int").alias("idle_days"),
    )


def signup_classify_v3(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each signup as new, returning or duplicate by earlier accounts sharing its company key."""
    keyed = company_key_rows(spark, base_dir, rules)
    snap = snap or snapshot_date_range(spark, base_dir)[1]
    keyed = keyed.where((F.col("snapshot_date") == F.lit(snap).cast("date")) & F.col("signup_date").isNotNull())
    if rules.manual_test_codes:
        keyed = keyed.where(~F.col("company_code").isin(*rules.manual_test_codes))
    return ident.classify_v3(keyed)


def signup_trend(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly and weekly signups, new companies, returning and duplicate signups (policy v3)."""
    v3 = signup_classify_v3(spark, base_dir, snap, rules)
    month = v3.withColumn("grain", F.lit("month")).withColumn("period_start", F.trunc("signup_date", "month"))
    week = v3.withColumn("grain", F.lit("week")).withColumn("period_start", week_start_thursday(F.col("signup_date")))
    return month.unionByName(week).groupBy("grain", "period_start").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("kind") == "new").alias("new_companies"),
        F.count_if(F.col("kind") == "returning").alias("returning"),
        F.count_if(F.col("kind") == "duplicate").alias("duplicates"),
    )


def company_key_comparison(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How the registration-number key differs from name-only duplicate grouping."""
    from tallyline.operators.survivors import resolve_keyed

    snap = snap or snapshot_date_range(spark, base_dir)[1]
    day = F.lit(snap).cast("date")
    keyed = resolve_keyed(company_key_rows(spark, base_dir, rules).where(F.col("snapshot_date") == day), rules)
    by_name = snapshot_survivors(spark, base_dir, rules, snapshot_date=snap).select(
        "company_code", (~F.col("duplicate_keep_flag")).alias("_by_name"))
    df = keyed.select("company_code", "company_name_norm", "corporate_number_norm",
                      F.col("duplicate_exclude_flag").alias("_by_key")).join(by_name, "company_code", "left") \
        .withColumn("_by_name", F.coalesce(F.col("_by_name"), F.lit(False)))
    named = df.where(F.col("company_name_norm").isNotNull() & F.col("corporate_number_norm").isNotNull())
    name_conflicts = named.groupBy("company_name_norm").agg(F.count_distinct("corporate_number_norm").alias("_n")) \
        .agg(F.count_if(F.col("_n") >= 2).alias("same_name_diff_number"))
    number_conflicts = named.groupBy("corporate_number_norm").agg(F.count_distinct("company_name_norm").alias("_n")) \
        .agg(F.count_if(F.col("_n") >= 2).alias("same_number_diff_name"))
    outcome = df.agg(
        F.count_if(F.col("_by_name")).alias("excluded_by_name"),
        F.count_if(F.col("_by_key")).alias("excluded_by_key"),
        F.count_if(F.col("_by_name") & ~F.col("_by_key")).alias("revived"),
        F.count_if(~F.col("_by_name") & F.col("_by_key")).alias("newly_excluded"),
    )
    return name_conflicts.crossJoin(number_conflicts).crossJoin(outcome).select(
        day.alias("snapshot_date"), "same_name_diff_number", "same_number_diff_name", "excluded_by_name",
        "excluded_by_key", "revived", "newly_excluded")


def policy_reconcile(spark: SparkSession, base_dir: str, snap=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Accounts whose signup kind differs between policies v3 and v4, or that only one classifies."""
    v3 = signup_classify_v3(spark, base_dir, snap, rules).select("company_code", F.col("kind").alias("kind_v3"))
    v4 = signup_classify_v4(spark, base_dir, snap, rules).select("company_code", F.col("kind").alias("kind_v4"))
    return v3.join(v4, "company_code", "full").where(~F.col("kind_v3").eqNullSafe(F.col("kind_v4")))
