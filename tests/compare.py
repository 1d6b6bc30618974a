"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "account_snapshots", "companies", "company_users", "trips", "trip_tombstones", "payments",
    "admin_logins", "app_logins", "account_overrides", "match_decisions", "admin_export", "search_stats",
    "pay_states", "departments", "trip_purposes", "pay_schedules",
)


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _typed(v, kind: str):
    v = _norm(v)
    if v is None:
        return None
    if kind == "date":
        return str(v)[:10]
    if kind == "boolean":
        return bool(v)
    if kind.startswith("array") and isinstance(v, tuple):
        return tuple(None if x is None else float(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str], kinds: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_typed(v, k) for v, k in zip(rec, kinds)))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[str], list[tuple]]:
    cols = sdf.columns
    kinds = [f.dataType.simpleString() for f in sdf.schema.fields]
    data = [tuple(_typed(v, k) for v, k in zip(r, kinds)) for r in sdf.collect()]
    return cols, kinds, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, base_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the reference SQL (empty when they agree)."""
    cols, kinds, got = spark_rows(spark_df)
    ref = duckdb_result(base_dir, sql)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    want = rows(ref, cols, kinds)
    if got == want:
        return []
    got_set, want_set = pd.Series(got).value_counts(), pd.Series(want).value_counts()
    extra = [r for r in got_set.index if got_set[r] != want_set.get(r, 0)][:limit]
    lack = [r for r in want_set.index if want_set[r] != got_set.get(r, 0)][:limit]
    return [f"rows: spark {len(got)} reference {len(want)}"] + \
        [f"spark only: {dict(zip(cols, r))}" for r in extra] + [f"reference only: {dict(zip(cols, r))}" for r in lack]
