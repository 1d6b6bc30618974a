"""Extraction, side inputs, schedules, purposes and report reconciliation on small rows
(all rows, names and addresses are made up for the tests)."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyline.operators import company as co
from tallyline.operators.login_runs import failure_runs
from tallyline.operators.reconcile import changed_columns, differing_parts, reconcile_reports
from tallyline.session import fresh_path
from tallyline.sources.exports import read_payment_exports
from tallyline.sources.extract import (
    SourceSpec,
    even_ranges,
    extract_changes,
    range_condition,
    read_side_input_csv,
    standardize_source,
)


def test_extract_changes_window_and_rerun(spark):
    src = spark.createDataFrame([(1, datetime(2026, 1, 1, 23)), (2, datetime(2026, 1, 2, 0)), (3, datetime(2026, 1, 2, 5))],
                                "id long, updateTime timestamp_ntz")
    path = fresh_path(spark, "test_extract")
    n = extract_changes(src, "updateTime", datetime(2026, 1, 2), datetime(2026, 1, 3), path, date(2026, 1, 3))
    extract_changes(src, "updateTime", datetime(2026, 1, 2), datetime(2026, 1, 3), path, date(2026, 1, 3))
    rows = spark.read.parquet(path).collect()
    assert n == 2 and sorted(r.id for r in rows) == [2, 3] and {str(r.dt) for r in rows} == {"2026-01-03"}


def test_standardize_source_rules(spark):
    df = spark.createDataFrame(
        [("Y", 1, "N", "a.person@corp.test", "서울시 강남구 어딘가 1번지", "secret"),
         ("N", 0, None, "no-at-sign", None, "x"), (None, None, "Y", None, "부산", "y")],
        "useYn string, isTrial int, trialEndYn string, userEmail string, companyAddress string, personalPhone string")
    spec = SourceSpec(keep=("useYn", "isTrial", "trialEndYn", "userEmail", "companyAddress"), yes_no=("useYn", "trialEndYn"),
                      zero_one=("isTrial",), inverted=("trialEndYn",), email_domain=("userEmail",),
                      two_words=("companyAddress",))
    out = standardize_source(df, spec)
    assert out.columns == ["use_yn", "is_trial", "trial_end_yn", "user_email", "company_address"]
    rows = [tuple(r) for r in out.collect()]
    assert rows[0] == (True, True, True, "corp.test", "서울시 강남구")
    assert rows[1] == (False, False, None, None, None)
    assert rows[2] == (None, None, False, None, "부산")


def test_side_input_csv_with_byte_order_mark(spark):
    folder = fresh_path(spark, "test_csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "decisions.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write('new_code,prior_code,answer,note\nA1,B1,same,"branch, separate billing"\nC1,D1,different,\n')
    schema = StructType([StructField(c, StringType()) for c in ("new_code", "prior_code", "answer", "note")])
    rows = read_side_input_csv(spark, folder, schema).orderBy("new_code").collect()
    assert [tuple(r) for r in rows] == [("A1", "B1", "same", "branch, separate billing"), ("C1", "D1", "different", None)]
    bad = StructType(schema.fields + [StructField("decided_on", StringType())])
    try:
        read_side_input_csv(spark, folder, bad)
    except ValueError:
        return
    raise AssertionError("a missing column must fail the read")


def test_billing_ledger_has_failed_renewals_and_payments(spark):
    pays = spark.createDataFrame([(1, 10, "Complete", 100, 30, "UPGRADE", 3, 1, datetime(2026, 1, 1))],
                                 "payment_id long, company_seq long, state string, amount long, refund_amount long, "
                                 "contract_type string, plan_level long, license_count long, created_at timestamp_ntz")
    rows = [(1, 10, 5000, "Y", None), (2, 10, 5000, "E", "card declined"), (3, 11, 7000, "E", "card declined"), (4, 11, 7000, "R", None),
            (5, 11, None, "Y", None), (6, 11, 1, "?", None)]
    sched = spark.createDataFrame([(*r, 3, 2, datetime(2026, 1, 5), "M", "pricePlan") for r in rows],
                                  "schedule_id long, company_seq long, amount long, status string, error_message string, "
                                  "plan_level long, license_count long, pay_date timestamp_ntz, pay_cycle string, product_type string")
    led = {(r.source, r.event_id): (r.result, r.net_amount, r.attempt_type) for r in co.billing_ledger(pays, sched).collect()}
    assert led == {("payment", "1"): ("refund", 70, "expansion"), ("schedule", "1"): ("success", 5000, "renewal"), ("schedule", "2"): ("fail", 0, "renewal"),
                   ("schedule", "3"): ("fail", 0, "renewal"), ("schedule", "4"): ("reserved", 0, "renewal"), ("schedule", "5"): ("success", None, "renewal"),
                   ("schedule", "6"): (None, 0, "renewal")}
    assert [tuple(r) for r in co.payment_failures(sched).collect()] == [("card declined", 2)]


def test_purpose_and_department_checks(spark):
    trips = spark.createDataFrame([(1, "P1")] * 3 + [(2, "P1"), (2, "P9"), (3, None)], "company_seq long, purpose_code string")
    purposes = spark.createDataFrame(
        [(1, "P1", "업무", "A"), (3, "P1", "출장", "P9"), (2, "P2", "출퇴근", "P9")],
        "company_seq long, purpose_code string, purpose_name string, purpose_type string")
    m = co.join_key_match(trips, purposes).first()
    assert m.asDict() == {"total_rows": 5, "match_by_code": 3, "match_by_type": 1, "match_by_name": 0, "match_by_code_only": 4}
    amb = co.ambiguous_codes(purposes).first()
    assert (amb.purpose_code, amb.distinct_names, amb.companies, amb.sample_names) == ("P1", 2, 2, ["업무", "출장"])
    deps = spark.createDataFrame([(1, 1, None, 0), (2, 1, 1, 1), (3, 2, 0, 0)],
                                 "department_seq long, company_seq long, parent_department_seq long, depth long")
    d = co.department_shape(deps).first()
    assert tuple(d) == (3, 2, 2, 1, 0, 0, 0, 1, 1)


def test_reconcile_reports_sides(spark):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], schema)
    right = spark.createDataFrame([("a", 1), ("b", 3), ("c", None), ("d", 4)], schema)
    out = {r.k: (r.side, r.n_left, r.n_right) for r in reconcile_reports(left, right, ["k"]).collect()}
    assert out == {"b": ("changed", 2, 3), "d": ("right_only", None, 4)}
    assert reconcile_reports(left, left, ["k"]).where(F.col("side").isNotNull()).count() == 0


def test_pay_state_branch(spark):
    master = spark.createDataFrame([(1,), (2,)], "company_seq long")
    ps = spark.createDataFrame([(1, date(2026, 1, 1), date(2026, 12, 31), True, "card", None),
                                (2, date(2026, 1, 1), date(2026, 2, 1), False, "bank", date(2026, 1, 10))],
                               "company_seq long, contract_begin_date date, contract_end_date date, is_auto_pay boolean, "
                               "pay_method string, trial_cancel_date date")
    out = {r.company_seq: (r.days_to_contract_end, r.is_trial_cancelled)
           for r in co.with_pay_state(master, ps, F.lit(date(2026, 1, 31))).collect()}
    assert out == {1: (334, False), 2: (1, True)}


def test_payment_exports_saved_by_hand(spark):
    """Made-up files: columns in another order, one too many, a name with everything in it, a short line and spoilt values."""
    root = fresh_path(spark, "exports")
    os.makedirs(f"{root}/files")
    first = 'payment_id,company_name,state,paid_at,amount\n1,"A, ""B""\n C ",Complete,2026-07-02 10:00:00,500\n2,,Cancel,soon,5.5\n3,short\n'
    second = "amount,Note,payment_id,state,company_name,paid_at\n7,x,4,, D ,\n"
    for name, text in (("2026-07-02", first), ("export 2026-07-09", second)):
        with open(f"{root}/files/{name}.csv", "w", encoding="utf-8-sig", newline="") as file:
            file.write(text)
    got = {r.payment_id: tuple(r)[2:] for r in read_payment_exports(spark, f"{root}/files", f"{root}/rejected").collect()}
    assert got == {1: ('A, "B"\n C ', "Complete", datetime(2026, 7, 2, 10), 500, None), 2: (None, "Cancel", None, None, "paid_at,amount"),
                   3: ("short", None, None, None, "payment_id,company_name,state,paid_at,amount"), 4: (" D ", None, None, 7, None)}
    assert {(r.payment_id, r.paid_at, r.amount, str(r.week_start)) for r in spark.read.parquet(f"{root}/rejected").collect()} == {
        ("2", "soon", "5.5", "2026-07-02"), ("3", None, None, "2026-07-02")}
    with open(f"{root}/files/2026-07-16.csv", "w", encoding="utf-8") as file:
        file.write("payment_id,state\n")
    with pytest.raises(ValueError, match="company_name, paid_at, amount"):
        read_payment_exports(spark, f"{root}/files", f"{root}/rejected")


def test_key_ranges_hold_equally_many_rows(spark):
    """Half of the keys lie in one stretch of a hundredth of their range."""
    keys = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, F.floor(F.col("id") / 10)).otherwise(F.col("id") * 10).alias("k")).unionByName(
        spark.createDataFrame([(None,)], "k long"))
    counts = keys.where("k is not null").groupBy((F.floor(F.col("k") / 100) * 100).alias("low")).count().collect()
    ranges = even_ranges([(r["low"], r["count"]) for r in counts], 8)
    found = [keys.where(range_condition("k", *r)).count() for r in ranges]
    assert len(found) == 8 and sum(found) == 10_001 and max(found) < 1.3 * 1250
    assert even_ranges([], 4) == [(None, None)] and range_condition("k", None, None) == "1 = 1"


def test_sliced_extract_replaces_its_date_only(spark):
    path = fresh_path(spark, "sliced")
    rows = spark.createDataFrame([(1, date(2024, 5, 1)), (2, date(2025, 5, 1)), (3, None)], "id long, trip_date date")
    extract_changes(rows, "trip_date", None, None, path, date(2026, 1, 1), "trip_date")
    extract_changes(rows, "trip_date", None, None, path, date(2026, 1, 2), "trip_date")
    assert extract_changes(rows.where("id > 1"), "trip_date", None, None, path, date(2026, 1, 2), "trip_date") == 2
    assert sorted((str(r.dt), r.trip_date_year or 0, r.id) for r in spark.read.parquet(path).collect()) == [
        ("2026-01-01", 0, 3), ("2026-01-01", 2024, 1), ("2026-01-01", 2025, 2), ("2026-01-02", 0, 3), ("2026-01-02", 2025, 2)]


def test_only_days_that_differ_are_compared(spark):
    schema = "day date, k string, n long, s string"
    one = [(date(2026, 1, d), k, n, s) for d in (1, 2, 3) for k, n, s in (("a", 1, "x"), ("b", None, "y"))]
    other = [r if r[0].day != 2 else (r[0], r[1], 5, None) for r in reversed(one)]
    left, right = spark.createDataFrame(one, schema), spark.createDataFrame(other, schema)
    assert [r.day for r in differing_parts(left, right, "day").collect()] == [date(2026, 1, 2)]
    assert {tuple(r)[1:] for r in changed_columns(left, right, ["k"], "day").collect()} == {("n", 2, 4), ("s", 2, None)}
    swapped = spark.createDataFrame([(date(2026, 1, 1), None, 1, "a"), (date(2026, 1, 1), "a", 1, None)], schema)
    assert differing_parts(swapped, swapped.select("day", F.col("s").alias("k"), "n", F.col("k").alias("s")), "day").count() == 0
    assert differing_parts(swapped.limit(1), swapped, "day").count() == 1


def test_failure_runs_end_with_any_success(spark):
    """(login, hour, success, user) of company 1 over two days, and one failure of company 2."""
    rows = [(1, 1, 0, False, "u"), (2, 1, 1, False, "v"), (3, 1, 30, False, "u"), (4, 1, 31, True, "w"), (5, 1, 31, False, None), (6, 2, 3, False, "u"), (7, 1, 40, None, "u")]
    logins = spark.createDataFrame([(i, c, datetime(2026, 1, 1) + timedelta(hours=h), ok, u) for i, c, h, ok, u in rows],
                                   "login_id long, company_seq long, created_at timestamp_ntz, is_success boolean, user_uid string")
    got = {r.first_login_id: (r.failures, r.users, r.ended_at and r.ended_at.day) for r in failure_runs(logins).collect()}
    assert got == {1: (3, 2, 2), 5: (1, 0, None), 6: (1, 1, None)}
