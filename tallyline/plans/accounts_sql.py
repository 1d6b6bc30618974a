"""Reference SQL (DuckDB) for the account-feed queries, over the raw tables as views.

Written independently of the DataFrame code (windows and QUALIFY instead of aggregates) and
used by the tests to check the Spark results.
"""

from __future__ import annotations

import re

from tallyline.config import GENERIC_NAMES, GENERIC_STRIP_FORMS, LEGAL_FORMS
from tallyline.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_COUNTERS, SNAPSHOT_DATETIMES, SNAPSHOT_DISTANCES, SNAPSHOT_FLAGS


def _alt(tokens) -> str:
    return "|".join(re.escape(t) for t in sorted(tokens, key=len, reverse=True))


def nfkc(x: str) -> str:
    """NFKC for the compatibility characters that occur in the feed (full-width brackets,
    the circled 주 sign and the ideographic space); DuckDB has no NFKC."""
    return f"replace(replace(replace(replace({x}, '（', '('), '）', ')'), '㈜', '(주)'), chr(12288), ' ')"


def name_norm(x: str) -> str:
    return (f"regexp_replace(regexp_replace(lower(trim({nfkc(x)})), '{_alt(LEGAL_FORMS)}', '', 'g'), "
            f"'\\s', '', 'g')")


def generic_name(x: str) -> str:
    probe = f"regexp_replace(regexp_replace(lower(trim({nfkc(f'coalesce({x}, chr(0))')}))," \
            f" '{_alt(GENERIC_STRIP_FORMS)}', '', 'g'), '\\s', '', 'g')"
    names = ", ".join("'" + n + "'" for n in GENERIC_NAMES)
    return f"({x} IS NOT NULL AND {probe} IN ({names}))"


def digits(x: str) -> str:
    return f"nullif(regexp_replace({x}, '[^0-9]', '', 'g'), '')"


def _conform_cols() -> str:
    out = []
    renames = {"license_count": "license_type", "last_trip_distance": "last_trip_day_distance"}
    for c in SNAPSHOT_COLUMNS:
        s = renames.get(c, c)
        if c == "snapshot_date":
            out.append("CAST(snapshot_date AS DATE) AS snapshot_date")
        elif c == "upload_date":
            out.append("CAST(dt AS DATE) AS upload_date")
        elif c in SNAPSHOT_DATETIMES:
            out.append(f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                       f"THEN TRY_CAST({s} AS TIMESTAMP) END AS {c}")
        elif c in SNAPSHOT_COUNTERS:
            out.append(f"CAST({s} AS BIGINT) AS {c}")
        elif c in SNAPSHOT_DISTANCES:
            out.append(f"CAST(round({s}) AS BIGINT) AS {c}")
        elif c in SNAPSHOT_FLAGS:
            out.append(f"CAST({s} AS BOOLEAN) AS {c}")
        else:
            out.append(f"{s} AS {c}")
    return ",\n    ".join(out)


SNAPSHOT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in SNAPSHOT_COLUMNS if c not in ("snapshot_date", "company_code"))

# The snapshot table: latest upload per (snapshot_date, company_code).
SNAP_CTE = f"""snap AS (
  SELECT * FROM (
    SELECT {_conform_cols()}
    FROM account_snapshots WHERE company_code IS NOT NULL
  ) QUALIFY row_number() OVER (PARTITION BY snapshot_date, company_code ORDER BY upload_date DESC, {SNAPSHOT_ORDER}) = 1
)"""

PLAN_DETAIL = """CASE WHEN pricing_plan IS NULL OR upper(trim(pricing_plan)) = 'FREE' THEN 'free'
       WHEN is_trial_active THEN 'trial' WHEN upper(trim(pricing_plan)) = 'PLUS' THEN 'plus' ELSE 'premium' END"""

# Snapshot rows with plan columns.
PLAN_CTE = f"""planned AS (
  SELECT *, {PLAN_DETAIL} AS plan_detail,
         ({PLAN_DETAIL}) IN ('plus', 'premium') AS is_paid,
         CASE WHEN ({PLAN_DETAIL}) IN ('plus', 'premium') THEN license_count ELSE vehicle_count END AS license_count_adjusted
  FROM snap
)"""

LATEST_CTE = """latest AS (
  SELECT * FROM snap QUALIFY row_number() OVER (PARTITION BY company_code
      ORDER BY snapshot_date DESC, data_collection_time DESC NULLS LAST) = 1
)"""


def test_flag(name: str, code: str, number: str, override: str) -> str:
    probe = f"regexp_replace(lower(coalesce({nfkc(name)}, '')), '\\s', '', 'g') || ' ' || lower(coalesce({code}, ''))"
    return (f"(coalesce(contains({probe}, '테스트'), false) OR coalesce({override} = 'test', false) "
            f"OR coalesce({digits(number)} = '0000000000', false))")


PLAN_CLASSIFICATION_SQL = f"""WITH {SNAP_CTE}
SELECT snapshot_date, company_code,
  {PLAN_DETAIL} AS plan_detail,
  CASE WHEN ({PLAN_DETAIL}) IN ('plus', 'premium') THEN 'paid' ELSE {PLAN_DETAIL} END AS plan_status,
  ({PLAN_DETAIL}) IN ('plus', 'premium') AS is_paid,
  CASE WHEN ({PLAN_DETAIL}) IN ('plus', 'premium') THEN license_count ELSE vehicle_count END AS license_count_adjusted,
  CASE WHEN contract_type IS NULL OR trim(contract_type) = '' THEN NULL
       WHEN contains(contract_type, 'O') THEN 'subscribe' WHEN contains(contract_type, 'X') THEN 'unsubscribe'
       WHEN contains(contract_type, '계좌') THEN 'unsubscribe' END AS subscribe_status,
  CASE WHEN contains(contract_period, '무료') THEN 'trial' WHEN contains(contract_period, '12') THEN 'year'
       WHEN contains(contract_period, '1') THEN 'month' WHEN contains(contract_type, '계좌') THEN 'year'
       ELSE 'free' END AS contract_term
FROM snap"""

COMPANY_IDENTITY_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}
SELECT company_code, company_name, {name_norm('company_name')} AS company_name_norm,
       {digits('corporate_number')} AS corporate_number_norm, {generic_name('company_name')} AS is_generic_name
FROM latest"""

TEST_ACCOUNT_FLAGS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}
SELECT l.company_code, {test_flag('l.company_name', 'l.company_code', 'l.corporate_number', 'o.override')} AS is_test_account,
       o.override AS manual_override, o.reason AS manual_override_reason
FROM latest l LEFT JOIN account_overrides o USING (company_code)"""

ACCOUNT_DAILY_METRICS_SQL = f"""WITH {SNAP_CTE}
SELECT snapshot_date, company_code,
  CASE WHEN trip_count_total IS NOT NULL AND least(trip_count_total, 5) <> 0 THEN first_5_trips_distance / least(trip_count_total, 5) END AS avg_distance_first_5_trips,
  CASE WHEN trip_count_total <> 0 THEN total_distance / trip_count_total END AS avg_distance_per_trip,
  d AS distance_delta,
  CASE WHEN user_count <> 0 THEN d / user_count END AS avg_distance_per_user,
  CAST(snapshot_date - CAST(signup_date AS DATE) AS INTEGER) AS days_since_signup,
  CAST(CAST(first_trip_date_start AS DATE) - CAST(signup_date AS DATE) AS INTEGER) AS days_to_first_trip,
  coalesce(user_count = 0, false) AS is_withdrawn,
  strftime(signup_date, '%Y-%m') AS signup_year_month
FROM (SELECT *, CASE WHEN total_distance - lag(total_distance) OVER (PARTITION BY company_code ORDER BY snapshot_date) IS NOT NULL
      THEN greatest(total_distance - lag(total_distance) OVER (PARTITION BY company_code ORDER BY snapshot_date), 0) END AS d
      FROM snap)"""

ACCOUNT_MILESTONES_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {LATEST_CTE},
agg AS (
  SELECT company_code, min(CAST(signup_date AS DATE)) AS signup_date,
         min(CASE WHEN is_paid THEN snapshot_date END) AS paid_first_snapshot_date,
         min(CASE WHEN is_churned THEN snapshot_date END) AS churned_date
  FROM planned GROUP BY company_code
)
SELECT a.company_code, a.signup_date, a.paid_first_snapshot_date,
  CAST(a.paid_first_snapshot_date - a.signup_date AS INTEGER) AS days_since_paid,
  a.churned_date, CAST(a.churned_date - a.signup_date AS INTEGER) AS days_to_churn,
  CAST(l.first_trip_date_start AS DATE) AS first_trip_date,
  CASE WHEN a.churned_date IS NULL THEN NULL WHEN l.first_trip_date_start IS NULL THEN true
       ELSE a.churned_date < CAST(l.first_trip_date_start AS DATE) END AS churn_before_activation
FROM agg a JOIN latest l USING (company_code)"""


def _bucket(col: str, bounds) -> str:
    parts = " ".join(f"WHEN {col} <= {b} THEN {i}" for i, b in enumerate(bounds))
    return f"CAST(CASE WHEN {col} IS NULL THEN NULL {parts} ELSE {len(bounds)} END AS INTEGER)"


SIZE_SEGMENTS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}
SELECT company_code, {_bucket('vehicle_count', (0, 1, 3, 9))} AS vehicle_segment,
  {_bucket('user_count', (0, 1, 5, 20))} AS user_segment, {_bucket('trip_count_total', (0, 1, 5, 20))} AS trip_segment,
  {_bucket('total_distance', (0, 30, 200, 1000))} AS distance_segment
FROM latest"""


def survivors(source: str, group: str) -> str:
    """Survivor rule columns over ``source`` (needs is_paid, counters, override) grouped by ``group``."""
    rank = ("row_number() OVER (PARTITION BY {g} ORDER BY vehicle_count DESC NULLS LAST, trip_count_total DESC NULLS LAST, "
            "total_distance DESC NULLS LAST, user_count DESC NULLS LAST, company_code)").format(g=group)
    return f"""SELECT *, CASE WHEN paid_count >= 2 THEN true
         WHEN paid_count = 1 THEN is_paid OR coalesce(trip_count_recent_2w >= 14, false)
         ELSE keep_rank = 1 END AS duplicate_keep_flag
  FROM (SELECT *, count(*) OVER (PARTITION BY {group}) AS group_size,
               sum(CAST(is_paid AS BIGINT)) OVER (PARTITION BY {group}) AS paid_count,
               CAST({rank} AS INTEGER) AS keep_rank
        FROM {source})"""


LATEST_ACCOUNT_SURVIVORS_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE},
latest AS (SELECT * FROM planned QUALIFY row_number() OVER (PARTITION BY company_code
      ORDER BY snapshot_date DESC, data_collection_time DESC NULLS LAST) = 1),
src AS (SELECT l.*, {name_norm('l.company_name')} AS company_name_norm, o.override AS manual_override
        FROM latest l LEFT JOIN account_overrides o USING (company_code)),
judged AS ({survivors('src', 'company_name_norm')})
SELECT company_code, company_name_norm, group_size, paid_count, keep_rank, duplicate_keep_flag,
  CASE WHEN manual_override = 'exclude' THEN true WHEN manual_override = 'keep' THEN false ELSE NOT duplicate_keep_flag END
    AS duplicate_exclude_flag, manual_override
FROM judged"""

SNAPSHOT_SURVIVORS_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE},
src AS (SELECT p.*, {name_norm('p.company_name')} AS company_name_norm, o.override AS manual_override
        FROM planned p LEFT JOIN account_overrides o USING (company_code)),
judged AS ({survivors('src', 'snapshot_date, company_name_norm')})
SELECT snapshot_date, company_code, company_name_norm, group_size, paid_count, keep_rank, duplicate_keep_flag,
  CASE WHEN manual_override = 'exclude' THEN true WHEN manual_override = 'keep' THEN false ELSE NOT duplicate_keep_flag END
    AS duplicate_exclude_flag
FROM judged"""

WEEKLY_FIRST_SIGNUPS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE},
acc AS (
  SELECT l.*, {name_norm('l.company_name')} AS nm,
         {test_flag('l.company_name', 'l.company_code', 'l.corporate_number', 'o.override')} AS is_test
  FROM latest l LEFT JOIN account_overrides o USING (company_code)
),
firsts AS (
  SELECT CASE WHEN nm IS NULL OR nm = '' THEN company_code ELSE nm END AS k, min(CAST(signup_date AS DATE)) AS f
  FROM acc WHERE NOT is_test AND signup_date IS NOT NULL GROUP BY 1
)
SELECT CAST(f - CAST((dayofweek(f) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
       CAST(f - CAST((dayofweek(f) + 3) % 7 AS INTEGER) + 6 AS DATE) AS week_end, count(*) AS new_companies
FROM firsts GROUP BY 1, 2"""

COUNTER_CONSISTENCY_SQL = f"""WITH {SNAP_CTE},
d AS (
  SELECT company_code,
    row_number() OVER w AS rn,
    coalesce(trip_count_total < lag(trip_count_total) OVER w, false) AS td,
    coalesce(total_distance < lag(total_distance) OVER w, false) AS dd,
    greatest(trip_count_total - lag(trip_count_total) OVER w, 0) AS delta,
    trip_count_today
  FROM snap WINDOW w AS (PARTITION BY company_code ORDER BY snapshot_date)
)
SELECT company_code, count(*) AS observations, count(*) FILTER (WHERE td) AS trip_decreases,
  count(*) FILTER (WHERE dd) AS distance_decreases, CAST(coalesce(sum(delta), 0) AS BIGINT) AS delta_sum,
  CAST(coalesce(sum(trip_count_today) FILTER (WHERE rn > 1), 0) AS BIGINT) AS today_sum,
  CAST(coalesce(sum(delta), 0) - coalesce(sum(trip_count_today) FILTER (WHERE rn > 1), 0) AS BIGINT) AS gap
FROM d GROUP BY company_code HAVING count(*) >= 2"""

SNAPSHOT_COMPLETENESS_SQL = f"""WITH {SNAP_CTE},
days AS (SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS day FROM snap),
first AS (SELECT min(snapshot_date) AS f FROM snap),
p AS (SELECT DISTINCT snapshot_date AS day, company_code FROM snap)
SELECT days.day,
  (SELECT count(*) FROM p WHERE p.day = days.day) = 0 AS is_missing,
  (SELECT count(*) FROM p WHERE p.day = days.day) AS accounts,
  CASE WHEN days.day = (SELECT f FROM first) THEN 0 ELSE
    (SELECT count(*) FROM p a WHERE a.day = days.day AND NOT EXISTS (
        SELECT 1 FROM p b WHERE b.day = days.day - 1 AND b.company_code = a.company_code)) END AS appeared,
  CASE WHEN days.day = (SELECT f FROM first) THEN 0 ELSE
    (SELECT count(*) FROM p b WHERE b.day = days.day - 1 AND NOT EXISTS (
        SELECT 1 FROM p a WHERE a.day = days.day AND a.company_code = b.company_code)) END AS vanished
FROM days"""

SNAPSHOT_TABLE_SQL = f"""WITH {SNAP_CTE}
SELECT * FROM snap"""


def company_key_rows_cte() -> str:
    return f"""keyed AS (
  SELECT *, CASE WHEN num IS NOT NULL THEN 'C:' || num WHEN gen OR nm IS NULL OR nm = '' THEN NULL ELSE 'N:' || nm END AS company_key,
         CASE WHEN num IS NOT NULL THEN 'corp_no' WHEN gen OR nm IS NULL OR nm = '' THEN 'none' ELSE 'name' END AS key_source
  FROM (
    SELECT p.*, {name_norm('p.company_name')} AS nm, {digits('p.corporate_number')} AS num,
           {generic_name('p.company_name')} AS gen,
           {test_flag('p.company_name', 'p.company_code', 'p.corporate_number', 'o.override')} AS is_test
    FROM planned p LEFT JOIN account_overrides o USING (company_code)
  ) WHERE NOT is_test
)"""


COMPANY_KEY_DEDUP_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {company_key_rows_cte()},
g AS (
  SELECT *, count(*) OVER w AS n, sum(CAST(is_paid AS BIGINT)) OVER w AS paid,
    CAST(row_number() OVER (PARTITION BY snapshot_date, coalesce(company_key, '#' || company_code) ORDER BY
      vehicle_count DESC NULLS LAST, trip_count_total DESC NULLS LAST, total_distance DESC NULLS LAST,
      user_count DESC NULLS LAST, company_code) AS INTEGER) AS keep_rank
  FROM keyed WINDOW w AS (PARTITION BY snapshot_date, coalesce(company_key, '#' || company_code))
)
SELECT snapshot_date, company_code, company_key, key_source, n AS account_count,
  CASE WHEN company_key IS NULL THEN 0 ELSE paid END AS paid_count, keep_rank,
  CASE WHEN company_key IS NULL OR n = 1 THEN false WHEN paid >= 2 THEN false
       WHEN paid = 1 THEN NOT (is_paid OR coalesce(trip_count_recent_2w >= 14, false))
       ELSE keep_rank > 1 END AS duplicate_exclude_flag
FROM g"""

ACCOUNT_OVERVIEW_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE},
latest AS (SELECT * FROM planned QUALIFY row_number() OVER (PARTITION BY company_code
      ORDER BY snapshot_date DESC, data_collection_time DESC NULLS LAST) = 1),
m AS ({ACCOUNT_MILESTONES_SQL}), t AS ({TEST_ACCOUNT_FLAGS_SQL}), s AS ({LATEST_ACCOUNT_SURVIVORS_SQL})
SELECT l.company_code, l.snapshot_date, l.company_name, m.signup_date, l.plan_detail, l.is_paid, l.license_count_adjusted, l.vehicle_count,
  l.user_count, l.trip_count_total, l.snapshot_date - l.last_trip_date_start::DATE AS days_since_last_trip,
  l.snapshot_date - l.pc_last_login_date::DATE AS days_since_last_login, m.paid_first_snapshot_date, m.churned_date, t.is_test_account,
  coalesce(l.user_count = 0, false) AS is_withdrawn, s.duplicate_exclude_flag, 'https://admin.example/company?seq=' || l.sequence_id AS admin_url
FROM latest l JOIN m USING (company_code) JOIN t USING (company_code) JOIN s USING (company_code)"""


def _revisions_sql() -> str:
    values = [c for c in SNAPSHOT_COLUMNS if c not in ("snapshot_date", "company_code", "upload_date")]
    state = ", ".join(values)
    numbers = {"license_count", *SNAPSHOT_COUNTERS, *SNAPSHOT_DISTANCES}
    parts = [f"""SELECT f.snapshot_date, '{c}' AS column_name, count(*) AS changed_accounts, {f"sum(l.{c} - f.{c})::BIGINT" if c in numbers else "NULL"} AS change_sum
FROM f JOIN l USING (snapshot_date, company_code) WHERE f.{c} IS DISTINCT FROM l.{c} GROUP BY f.snapshot_date""" for c in values]
    return f"""WITH u AS (SELECT DISTINCT {", ".join(SNAPSHOT_COLUMNS)} FROM (SELECT {_conform_cols()} FROM account_snapshots
                                                 WHERE company_code IS NOT NULL AND snapshot_date IS NOT NULL)),
e AS (SELECT *, min(upload_date) OVER k AS lo, max(upload_date) OVER k AS hi, count(*) OVER (PARTITION BY snapshot_date, company_code, upload_date) AS n
      FROM u WINDOW k AS (PARTITION BY snapshot_date, company_code)),
b AS (SELECT DISTINCT snapshot_date, company_code FROM e WHERE upload_date IN (lo, hi) AND n > 1),
f AS (SELECT snapshot_date, company_code, {state} FROM e ANTI JOIN b USING (snapshot_date, company_code) WHERE upload_date = lo),
l AS (SELECT snapshot_date, company_code, {state} FROM e ANTI JOIN b USING (snapshot_date, company_code) WHERE upload_date = hi)
""" + "\nUNION ALL ".join(parts)


UPLOAD_REVISIONS_SQL = _revisions_sql()
