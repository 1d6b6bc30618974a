"""Physical-plan properties that matter at scale: no Cartesian products, no window without a
partition key over a fact table, date bounds pushed into landing scans, and per-key reductions
planned as aggregates rather than global sorts."""

from __future__ import annotations

import os
import re

import pytest

from tallyline.plans import accounts, monthly, search, source
from tallyline.sources.tables import read_landing

QUERIES = {
    "monthly_signup_summary": monthly.monthly_signup_summary,
    "snapshot_survivors": accounts.snapshot_survivors,
    "account_daily_metrics": accounts.account_daily_metrics,
    "counter_consistency": accounts.counter_consistency,
    "tombstone_apply": source.tombstone_apply,
    "nth_trip_dates": source.nth_trip_dates,
    "trailing_activity": source.trailing_activity,
    "company_login_summary": source.company_login_summary,
    "search_dashboard": search.search_dashboard,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cartesian_or_global_window(spark, data_dir, name):
    plan = _plan(QUERIES[name](spark, data_dir))
    assert "CartesianProduct" not in plan
    # A window operator prints its partition keys as the second list: "Window [...], [keys], [order]".
    for line in plan.splitlines():
        if "Window [" in line and "WindowGroupLimit" not in line:
            assert not re.search(r"\], \[\], \[", line), f"window without partition key: {line.strip()[:200]}"


def test_landing_read_pushes_date_bounds(spark, data_dir):
    df = read_landing(spark, os.path.join(data_dir, "account_snapshots.parquet"), "2026-07-01", "2026-07-03")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-07-01), LessThanOrEqual(dt,2026-07-03)]" in plan


def test_trip_rollups_reduce_before_windows(spark, data_dir):
    """nth trip dates aggregate per (company, day) before the running count, so the largest
    customer is reduced map-side instead of being sorted whole in one task."""
    plan = _plan(source.nth_trip_dates(spark, data_dir))
    window_at = plan.index("Window [")
    assert "HashAggregate(keys=[company_seq" in plan[window_at:]
    assert "partial_count" in plan[window_at:]
