"""Jobs without a fixed output: checked against the set-wise results, a brute-force
computation, or hand-made rows (paths and names here are made up for the tests)."""

from __future__ import annotations

import math
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from tallyline.operators import accounts as acc
from tallyline.plans import loads, source
from tallyline.session import fresh_path
from tallyline.sources.tables import read_table


import os

import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nightly_merge_equals_set_wise_merge(spark, folder):
    """Initial load of all but the last extract date, then the nightly run: the stored trips
    equal the set-wise merge with every tombstone applied (also with NULL trip dates)."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    loads.source_daily_merge(spark, data_dir)
    lo, hi = loads._extract_range(spark, data_dir, [*loads.SOURCE_TABLES, "trip_tombstones"])
    warehouse = fresh_path(spark, "test_source")
    loads.merge_source_day(spark, data_dir, warehouse, hi - timedelta(days=1), start=lo)
    log = loads.merge_source_day(spark, data_dir, warehouse, hi).collect()
    assert {r.job_name for r in log} >= {"merge_trips", "merge_companies", "merge_app_logins", "tombstones"}
    for name, expected in {
        "trips": source.tombstone_apply, "companies": source.company_version_merge, "company_users": source.user_version_merge,
        "payments": source.payment_version_merge, "admin_logins": source.admin_login_version_merge, "app_logins": source.app_login_append,
    }.items():
        want = expected(spark, data_dir)
        stored = spark.read.parquet(f"{warehouse}/{name}").select(*want.columns)
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0, name


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    """``got`` is an observed value whose rank is within 1% of the row count of the exact rank."""
    s = sorted(values)
    n = len(s)
    exact = max(1, math.ceil(q * n))
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= tol


def test_signup_attribution_patterns(spark):
    paths = ["네이버_cpc_(법인차량관리)", "google_organic", "iOS : 앱스토어", "AOS : 플레이스토어", " direct ",
             "네이버블로그_(절세)", "tistory_blog_(후기)", None, "  ", "etc_unknown_source"]
    df = spark.createDataFrame([(p,) for p in paths], "signup_device string")
    out = [(r.signup_source, r.signup_channel, r.signup_keyword, r.signup_device_type)
           for r in acc.with_attribution(df).collect()]
    assert out[0] == ("naver", "cpc", "법인차량관리", "pc")
    assert out[2] == ("ios", "referral", None, "app")
    assert out[3] == ("android", "referral", None, "pc")  # the device rule looks for the word for app
    assert out[4][:2] == ("direct", "direct")
    assert out[5][0] == "naver" and out[5][1] == "referral"
    assert out[7] == (None, None, None, "unknown") and out[8] == (None, None, None, "unknown")
    assert out[9][:2] == ("not_set", "not_set")


def test_annual_load_writes_one_row_per_signup(spark, data_dir):
    yearly = loads.annual_signup_load(spark, data_dir, 2026)
    counts = yearly.groupBy("company_code").count().where(F.col("count") > 1).count()
    assert counts == 0 and yearly.where(F.year("signup_date") != 2026).count() == 0
    assert {"signup_source", "subscribe_status", "vehicle_segment", "avg_distance_per_user"} <= set(yearly.columns)
    pdf: pd.DataFrame = yearly.select("is_test_account").toPandas()
    assert pdf.is_test_account.notna().all()


def test_load_audit_replay_counts(spark, data_dir):
    rows = loads.snapshot_load_audit(spark, data_dir).collect()
    replay = [r for r in rows if r.job_name == "snapshot_replay"]
    backfill = [r for r in rows if r.job_name == "snapshot_backfill"]
    assert len(replay) == 1 and replay[0].inserted_rows == 0 and replay[0].updated_rows > 0
    assert any(r.status == "EMPTY" for r in backfill) or all(r.status == "SUCCESS" for r in backfill)
    total = sum(r.inserted_rows for r in backfill)
    assert total == source_rows(spark, data_dir)


def source_rows(spark, data_dir) -> int:
    from tallyline.plans.accounts import snapshots

    return snapshots(spark, data_dir).count()
