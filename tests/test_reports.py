"""Report and policy rules on small hand-built rows (all names and codes are made up)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyline.functions.dates import week_start_thursday
from tallyline.operators import company as co
from tallyline.operators import identity as ident
from tallyline.plans.monthly import judge_months

SNAP_SCHEMA = ("company_code string, snapshot_date date, signup_date timestamp_ntz, pricing_plan string, "
               "is_trial_active boolean, vehicle_count long, license_count long, contract_type string, contract_period string")


def test_linking_follows_number_then_name_and_login(spark):
    pop = spark.createDataFrame(
        [("A", "가나", "111"), ("B", "다라", "111"), ("C", "다라", None), ("D", "다라", None)],
        "company_code string, company_name_norm string, corporate_number_norm string")
    export = spark.createDataFrame([("B", "boss@x.test"), ("C", "boss@x.test"), ("D", "other@x.test")],
                                   "company_code string, login_id string")
    decisions = spark.createDataFrame([], "new_code string, prior_code string, answer string")
    out = {r.company_code: (r.component_id, r.component_size) for r in ident.link_accounts(pop, export, decisions).collect()}
    assert out == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_review_pairs_skip_two_numbers_and_decided_pairs(spark):
    pop = spark.createDataFrame(
        [("N1", "가나", "가나", "1", datetime(2026, 2, 1)), ("P1", "가나", "가나", "2", datetime(2026, 1, 1)),
         ("N2", "마바", "마바", None, datetime(2026, 2, 1)), ("P2", "마바", "마바", "3", datetime(2026, 1, 1)),
         ("N3", "사아", "사아", None, datetime(2026, 2, 1)), ("P3", "사아", "사아", None, datetime(2026, 1, 1))],
        "company_code string, company_name string, company_name_norm string, corporate_number_norm string, "
        "signup_date timestamp_ntz")
    comps = pop.select("company_code", F.col("company_code").alias("component_id"))
    export = spark.createDataFrame([], "company_code string, login_id string")
    decided = spark.createDataFrame([("P3", "N3", "different")], "new_code string, prior_code string, answer string")
    pairs = [(r.new_code, r.prior_code) for r in ident.review_candidates(pop, comps, export, decided).collect()]
    assert pairs == [("N2", "P2")]


def test_v3_identical_signup_times_are_both_new(spark):
    t = datetime(2026, 3, 1, 9)
    df = spark.createDataFrame(
        [("A", "C:1", t, None), ("B", "C:1", t, None), ("C", "C:1", datetime(2026, 3, 2), None),
         ("D", None, datetime(2026, 3, 3), None)],
        "company_code string, company_key string, signup_date timestamp_ntz, first_trip_date_start timestamp_ntz")
    out = {r.company_code: (r.kind, r.prior_count) for r in ident.classify_v3(df).collect()}
    assert out == {"A": ("new", 0), "B": ("new", 0), "C": ("duplicate", 2), "D": ("new", 0)}


def test_report_weeks_run_thursday_to_wednesday(spark):
    df = spark.createDataFrame([(date(2026, 10, 14),), (date(2026, 10, 15),)], "d date")
    assert [str(r.w) for r in df.select(week_start_thursday(F.col("d")).alias("w")).collect()] == ["2026-10-08", "2026-10-15"]


def test_partial_refund_is_a_refund(spark):
    rows = [(1, 10, "Complete", 100, 30, "OFFICIAL", 3, 1, datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "payment_id long, company_seq long, state string, amount long, refund_amount long, "
                                     "contract_type string, plan_level long, license_count long, created_at timestamp_ntz")
    r = co.payment_ledger(df).first()
    assert (r.result, r.net_amount, r.attempt_type, r.plan_name) == ("refund", 70, "conversion", "premium")


def test_keep_override_never_clears_test(spark):
    rows = [("T1", "테스트 회사", None, "2026-01", "FREE", False, 1, 100, 1, 1, 1, 0)]
    df = spark.createDataFrame(rows, "company_code string, company_name string, corporate_number string, ref_month string, "
                                     "pricing_plan string, is_trial_active boolean, vehicle_count long, license_count long, "
                                     "user_count long, trip_count_total long, total_distance long, trip_count_recent_2w long") \
        .withColumn("snapshot_date", F.lit(date(2026, 1, 31))).withColumn("signup_date", F.lit(datetime(2026, 1, 5))) \
        .withColumn("first_trip_date_start", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("first_5_trips_distance", F.lit(None).cast("long")) \
        .withColumn("contract_type", F.lit(None).cast("string")).withColumn("contract_period", F.lit(None).cast("string"))
    ov = spark.createDataFrame([("T1", "keep", "made up")], "company_code string, override string, reason string")
    r = judge_months(df, ov).first()
    assert (r.exclude_reason, r.is_counted) == ("test", False)


def test_weekly_report_is_published_in_order_with_stamp(spark):
    import csv
    import glob

    from tallyline.plans.signups import publish_weekly_report
    from tallyline.session import fresh_path

    report = spark.createDataFrame([("duplicate", 1, 0, 1), ("new", 3, 2, 1), ("returning", 0, 1, -1)],
                                   "metric string, this_week long, last_week long, change long")
    path = fresh_path(spark, "test_publish")
    publish_weekly_report(report, path, date(2026, 10, 28), date(2026, 10, 22))
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            rows += list(csv.DictReader(fh))
    assert [r["metric"] for r in rows] == ["new", "returning", "duplicate"]
    assert {r["policy_version"] for r in rows} == {"v4"} and {r["snapshot_date"] for r in rows} == {"2026-10-28"}


def test_review_pairs_window_keeps_recent_targets(spark):
    pop = spark.createDataFrame(
        [("N1", "가나", "가나", None, datetime(2026, 2, 1)), ("P1", "가나", "가나", None, datetime(2026, 1, 1)),
         ("N2", "가나", "가나", None, datetime(2026, 1, 15))],
        "company_code string, company_name string, company_name_norm string, corporate_number_norm string, "
        "signup_date timestamp_ntz")
    comps = pop.select("company_code", F.col("company_code").alias("component_id"))
    export = spark.createDataFrame([], "company_code string, login_id string")
    decided = spark.createDataFrame([], "new_code string, prior_code string, answer string")
    every = {(r.new_code, r.prior_code) for r in ident.review_candidates(pop, comps, export, decided).collect()}
    recent = {(r.new_code, r.prior_code) for r in ident.review_candidates(pop, comps, export, decided,
                                                                           date(2026, 1, 20)).collect()}
    assert every == {("N1", "P1"), ("N1", "N2"), ("N2", "P1")} and recent == {("N1", "P1"), ("N1", "N2")}
