"""Rule boundaries on small hand-built rows (all names and codes are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyline.operators import accounts as acc
from tallyline.operators import company as co
from tallyline.operators import identity as ident
from tallyline.operators.history import month_end_state, with_counter_delta
from tallyline.operators.survivors import resolve_survivors
from tallyline.plans import search


def test_plan_detail_rules(spark):
    rows = [("FREE", True, 100, 2), ("PLUS", True, 100, 2), ("PLUS", False, 3, 2), ("GOLD", False, 4, 2),
            (None, True, 100, 2), (" premium ", False, 5, 1)]
    df = spark.createDataFrame(rows, "pricing_plan string, is_trial_active boolean, license_count long, vehicle_count long") \
        .withColumn("contract_type", F.lit(None).cast("string")).withColumn("contract_period", F.lit(None).cast("string"))
    out = [(r.plan_detail, r.license_count_adjusted) for r in acc.with_plan(df).collect()]
    assert out == [("free", 2), ("trial", 2), ("plus", 3), ("premium", 4), ("free", 2), ("premium", 5)]


def test_contract_classification(spark):
    rows = [("카드\n구독:O", "1개월"), ("카드\n구독:X", "12개월"), ("계좌", None), ("", "무료체험"), (None, "")]
    df = spark.createDataFrame(rows, "contract_type string, contract_period string") \
        .withColumn("pricing_plan", F.lit("FREE")).withColumn("is_trial_active", F.lit(False)) \
        .withColumn("license_count", F.lit(1)).withColumn("vehicle_count", F.lit(1))
    out = [(r.subscribe_status, r.contract_term) for r in acc.with_plan(df).collect()]
    assert out == [("subscribe", "month"), ("unsubscribe", "year"), ("unsubscribe", "year"), (None, "trial"), (None, "free")]


def test_name_normalisation_spellings(spark):
    names = ["（주）가나 상사", "㈜가나상사", "가나상사 (부산)", "주식회사　가나상사", None, " 개인택시 ", "(주)none"]
    df = spark.createDataFrame([(n,) for n in names], "company_name string").withColumn(
        "corporate_number", F.lit("12-34 5"))
    out = acc.with_identity(df).collect()
    assert [r.company_name_norm for r in out] == ["가나상사", "가나상사", "가나상사(부산)", "가나상사", None, "개인택시", "none"]
    assert [r.is_generic_name for r in out] == [False, False, False, False, False, True, True]
    assert out[0].corporate_number_norm == "12345"


def test_test_flag_never_null(spark):
    rows = [("테 스트 회사", "A1", None), ("정상회사", "B1", None), (None, "C1", "000-000-0000"), ("정상", "D1", "1")]
    df = spark.createDataFrame(rows, "company_name string, company_code string, corporate_number string")
    ov = spark.createDataFrame([("D1", "test", "made up")], "company_code string, override string, reason string")
    out = {r.company_code: r.is_test_account for r in acc.with_test_flag(df, ov).collect()}
    assert out == {"A1": True, "B1": False, "C1": True, "D1": True}


def test_first_five_average_and_counter_delta(spark):
    rows = [("A", date(2026, 1, d), t, dist) for d, t, dist in [(1, 2, 10), (2, 0, 25), (3, None, 20), (5, 4, None), (6, 5, 30)]]
    df = spark.createDataFrame(rows, "company_code string, snapshot_date date, trip_count_total long, total_distance long") \
        .withColumn("first_5_trips_distance", F.lit(50).cast("long"))
    out = with_counter_delta(acc.with_usage(df.withColumn("signup_date", F.lit(None).cast("timestamp_ntz"))
                                            .withColumn("first_trip_date_start", F.lit(None).cast("timestamp_ntz"))
                                            .withColumn("user_count", F.lit(1).cast("long"))),
                             "total_distance", "delta").orderBy("snapshot_date").collect()
    assert [r.avg_distance_first_5_trips for r in out] == [25.0, None, None, 12.5, 10.0]
    assert [r.delta for r in out] == [None, 15, 0, None, None]


def _survivor_rows(spark, rows):
    schema = ("company_code string, company_name_norm string, is_paid boolean, vehicle_count long, "
              "trip_count_total long, total_distance long, user_count long, trip_count_recent_2w long, manual_override string")
    return {r.company_code: r for r in resolve_survivors(spark.createDataFrame(rows, schema), ["company_name_norm"]).collect()}


def test_survivor_rule_cases(spark):
    two_paid = _survivor_rows(spark, [("A", "x", True, 1, 1, 1, 1, 0, None), ("B", "x", True, 1, 1, 1, 1, 0, None),
                                      ("C", "x", False, 0, 0, 0, 0, 0, None)])
    assert all(r.duplicate_keep_flag for r in two_paid.values())
    one_paid = _survivor_rows(spark, [("A", "y", True, 1, 1, 1, 1, 0, None), ("B", "y", False, 1, 1, 1, 1, 13, None),
                                      ("C", "y", False, 1, 1, 1, 1, 14, None), ("D", "y", False, 1, 1, 1, 1, None, None)])
    assert {k: v.duplicate_keep_flag for k, v in one_paid.items()} == {"A": True, "B": False, "C": True, "D": False}
    ties = _survivor_rows(spark, [("Q2", "z", False, 2, 3, 4, 5, 0, None), ("Q1", "z", False, 2, 3, 4, 5, 0, "keep"),
                                  ("Q3", None, False, 1, 1, 1, 1, 0, "exclude"), ("Q4", None, False, 9, 1, 1, 1, 0, None)])
    assert ties["Q1"].keep_rank == 1 and ties["Q2"].keep_rank == 2
    assert ties["Q2"].duplicate_exclude_flag and not ties["Q1"].duplicate_exclude_flag
    assert ties["Q3"].group_size == 2 and ties["Q4"].keep_rank == 1 and ties["Q3"].duplicate_exclude_flag


def test_pairs_of_a_hot_key_are_spread(spark):
    """Split or not, the join gives the same pairs; split, no join key holds more than a few rows of the hot one."""
    from tallyline.operators.hot_join import join_within_groups

    rows = [(i, "hot" if i < 90 else None if i < 95 else f"n{i % 4}") for i in range(110)]
    old = spark.createDataFrame(rows, "old_id int, old_name string")
    for new_rows in (rows, rows[:3], rows[100:], []):
        new = spark.createDataFrame(new_rows, "new_id int, new_name string")
        pairs = join_within_groups(new, old, "new_name", "old_name", "new_id", "old_id", part_rows=10)
        assert pairs.columns == ["new_id", "new_name", "old_id", "old_name"]
        got = sorted((r.new_id, r.old_id) for r in pairs.collect())
        assert got == sorted((a, b) for a, x in new_rows for b, y in rows if x is not None and x == y)


def test_month_end_grace_row(spark):
    """A signup at 23:00 on 31 Jan first seen on 1 Feb counts in January with the 1 Feb row."""
    rows = [("A", date(2026, 1, 30), datetime(2025, 5, 1)), ("A", date(2026, 1, 31), datetime(2025, 5, 1)),
            ("A", date(2026, 2, 1), datetime(2025, 5, 1)), ("B", date(2026, 2, 1), datetime(2026, 1, 31, 23)),
            ("C", date(2026, 2, 1), datetime(2026, 2, 1, 9))]
    df = spark.createDataFrame(rows, "company_code string, snapshot_date date, signup_date timestamp_ntz")
    out = sorted((r.ref_month, r.company_code, str(r.state_date)) for r in month_end_state(df).collect())
    assert out == [("2026-01", "A", "2026-01-31"), ("2026-01", "B", "2026-02-01"),
                   ("2026-02", "A", "2026-02-01"), ("2026-02", "B", "2026-02-01"), ("2026-02", "C", "2026-02-01")]


def test_v4_gap_boundaries(spark):
    """Sibling idle 29 days: duplicate; 30 days: returning; 400 days but paid: duplicate."""
    def classify(gap_days, plan):
        signup = datetime(2026, 3, 1, 10)
        pop = spark.createDataFrame([("NEW", signup)], "company_code string, signup_date timestamp_ntz")
        last = datetime.fromordinal(signup.toordinal() - gap_days)
        prior = spark.createDataFrame(
            [("NEW", "OLD", datetime(2020, 1, 1), plan, last, None, signup)],
            "company_code string, prior_code string, prior_signup_at timestamp_ntz, prior_plan_detail string, "
            "prior_last_trip_at timestamp_ntz, prior_last_login_at timestamp_ntz, _t_signup timestamp_ntz")
        return ident.classify_v4(pop, prior).first().kind

    assert classify(29, None) == "duplicate"
    assert classify(30, None) == "returning"
    assert classify(400, "premium") == "duplicate"


def test_click_rate_is_ratio_of_sums(spark):
    rows = [(date(2026, 1, 1), "q1", "u", "kor", "MOBILE", 1, 10, 20.0), (date(2026, 1, 1), None, "u", "kor", "MOBILE", 0, 90, 90.0),
            (date(2026, 1, 2), None, "u", "kor", "MOBILE", 0, 0, 0.0)]
    df = spark.createDataFrame(rows, "data_date date, query string, url string, country string, device string, "
                                     "clicks long, impressions long, sum_position double")
    out = {r.data_date: r for r in search.page_daily(df).collect()}
    assert out[date(2026, 1, 1)].ctr == 0.01 and out[date(2026, 1, 1)].avg_position == 1.1
    assert out[date(2026, 1, 2)].ctr is None


def test_stage_is_furthest_milestone_and_stall(spark):
    ms = spark.createDataFrame(
        [(1, date(2026, 1, 1), None, None, None, None, date(2026, 1, 5), None),
         (2, date(2026, 1, 1), None, date(2026, 1, 2), None, None, None, None),
         (3, date(2026, 1, 1), None, date(2026, 1, 2), None, None, None, None),
         (4, date(2026, 1, 1), None, date(2026, 1, 2), None, None, None, None)],
        "company_seq long, signup_day date, admin_login date, admin_trip date, member_invite date, member_login date, "
        "member_trip date, first_payment date")
    nth = spark.createDataFrame([], "company_seq long, trip_5_date date")
    lic = spark.createDataFrame([(2, 1), (3, 5)], "company_seq long, license_count long")
    out = {r.company_seq: r for r in co.adoption_stage(ms, nth, lic).collect()}
    assert out[1].stage == 5 and out[1].expanded_before_payment is None
    assert [out[i].expansion_stalled for i in (2, 3, 4)] == [False, True, True]
