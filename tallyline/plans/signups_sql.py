"""Reference SQL (DuckDB) for the admin export and the company-key signup policy (v3)."""

from __future__ import annotations

from tallyline.plans.accounts_sql import PLAN_CTE, SNAP_CTE, company_key_rows_cte

ADMIN_EXPORT_CLEAN_SQL = """SELECT company_code, company_name, signup_at,
  nullif(lower(regexp_replace(login_id, '^\\s+|\\s+$', '', 'g')), '') AS login_id,
  CASE signup_type WHEN 'PC' THEN 'PC' WHEN 'PC(데모)' THEN 'PC' WHEN 'Mobile' THEN 'mobile' WHEN 'AOS' THEN 'AOS'
       WHEN 'iOS' THEN 'iOS' ELSE 'unknown' END AS device_type
FROM admin_export WHERE company_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY row_no DESC) = 1"""

V3_CTE = f"""{SNAP_CTE}, {PLAN_CTE}, {company_key_rows_cte()},
pop AS (SELECT * FROM keyed WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap) AND signup_date IS NOT NULL),
v3 AS (
  SELECT a.company_code, CAST(a.signup_date AS DATE) AS signup_date, a.company_key,
    CASE WHEN a.company_key IS NULL THEN 'new'
         WHEN NOT EXISTS (SELECT 1 FROM pop b WHERE b.company_key = a.company_key AND b.signup_date < a.signup_date) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM pop b WHERE b.company_key = a.company_key AND b.signup_date < a.signup_date
                      AND b.first_trip_date_start < a.signup_date) THEN 'returning'
         ELSE 'duplicate' END AS kind,
    CASE WHEN a.company_key IS NULL THEN 0 ELSE
      (SELECT count(*) FROM pop b WHERE b.company_key = a.company_key AND b.signup_date < a.signup_date) END AS prior_count
  FROM pop a
)"""

SIGNUP_CLASSIFY_V3_SQL = f"WITH {V3_CTE}\nSELECT * FROM v3"

SIGNUP_TREND_SQL = f"""WITH {V3_CTE},
g AS (
  SELECT 'month' AS grain, CAST(date_trunc('month', signup_date) AS DATE) AS period_start, kind FROM v3
  UNION ALL
  SELECT 'week', CAST(signup_date - CAST((dayofweek(signup_date) + 3) % 7 AS INTEGER) AS DATE), kind FROM v3
)
SELECT grain, period_start, count(*) AS accounts, count(*) FILTER (WHERE kind = 'new') AS new_companies,
  count(*) FILTER (WHERE kind = 'returning') AS returning, count(*) FILTER (WHERE kind = 'duplicate') AS duplicates
FROM g GROUP BY 1, 2"""


def _v4_cte() -> str:
    from tallyline.plans.accounts_sql import digits, name_norm, test_flag

    return f"""{SNAP_CTE}, {PLAN_CTE},
export AS ({ADMIN_EXPORT_CLEAN_SQL}),
pop AS (
  SELECT * FROM (
    SELECT p.*, {name_norm('p.company_name')} AS nm, {digits('p.corporate_number')} AS num,
           {test_flag('p.company_name', 'p.company_code', 'p.corporate_number', 'o.override')} AS is_test, e.login_id
    FROM planned p LEFT JOIN account_overrides o USING (company_code) LEFT JOIN export e USING (company_code)
    WHERE p.snapshot_date = (SELECT max(snapshot_date) FROM snap) AND p.signup_date IS NOT NULL
  ) WHERE NOT is_test
),
edges AS (
  SELECT a.company_code AS u, b.company_code AS v FROM pop a JOIN pop b ON a.num = b.num AND a.company_code <> b.company_code
  UNION SELECT a.company_code, b.company_code FROM pop a JOIN pop b
    ON a.nm = b.nm AND a.nm <> '' AND a.login_id = b.login_id AND a.company_code <> b.company_code
  UNION SELECT new_code, prior_code FROM match_decisions WHERE answer = 'same'
    AND new_code IN (SELECT company_code FROM pop) AND prior_code IN (SELECT company_code FROM pop)
  UNION SELECT prior_code, new_code FROM match_decisions WHERE answer = 'same'
    AND new_code IN (SELECT company_code FROM pop) AND prior_code IN (SELECT company_code FROM pop)
),
reach AS (
  SELECT company_code AS src, company_code AS dst FROM pop
  UNION SELECT r.src, e.v FROM reach r JOIN edges e ON e.u = r.dst
),
comp AS (SELECT src AS company_code, min(dst) AS component_id FROM reach GROUP BY src),
prior AS (
  SELECT t.company_code, s.company_code AS prior_code, CAST(t.signup_date AS DATE) - 1 AS lookup_date,
    s.signup_date AS prior_signup_at, h.plan_detail AS prior_plan_detail, h.last_trip_date_start AS prior_last_trip_at,
    h.pc_last_login_date AS prior_last_login_at, CASE WHEN h.company_code IS NULL THEN 0 ELSE h.trip_count_total END
      AS prior_trip_count, t.signup_date AS t_signup
  FROM pop t JOIN comp tc ON tc.company_code = t.company_code
  JOIN comp sc ON sc.component_id = tc.component_id JOIN pop s ON s.company_code = sc.company_code
  LEFT JOIN planned h ON h.company_code = s.company_code AND h.snapshot_date = CAST(t.signup_date AS DATE) - 1
  WHERE s.signup_date < t.signup_date
),
gaps AS (
  SELECT *, CAST(CAST(t_signup AS DATE) - CAST(greatest(prior_signup_at,
      CASE WHEN prior_last_trip_at < t_signup THEN prior_last_trip_at END,
      CASE WHEN prior_last_login_at < t_signup THEN prior_last_login_at END) AS DATE) AS INTEGER) AS gap,
    coalesce(prior_plan_detail IN ('plus', 'premium'), false) AS sibling_paid
  FROM prior
),
v4 AS (
  SELECT p.company_code, CAST(p.signup_date AS DATE) AS signup_date,
    CASE WHEN g.n IS NULL THEN 'new' WHEN g.any_paid OR g.min_gap < 30 THEN 'duplicate' ELSE 'returning' END AS kind,
    coalesce(g.n, 0) AS sibling_count, g.min_gap, coalesce(g.any_paid, false) AS any_paid
  FROM pop p LEFT JOIN (SELECT company_code, count(*) AS n, min(gap) AS min_gap, bool_or(sibling_paid) AS any_paid
                        FROM gaps GROUP BY company_code) g USING (company_code)
)"""


ACCOUNT_COMPONENTS_SQL = f"""WITH RECURSIVE {_v4_cte()}
SELECT company_code, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

PRIOR_ACCOUNT_STATE_SQL = f"""WITH RECURSIVE {_v4_cte()}
SELECT company_code, prior_code, lookup_date, prior_signup_at, prior_plan_detail, prior_last_trip_at, prior_last_login_at,
  prior_trip_count FROM prior"""

SIGNUP_CLASSIFY_V4_SQL = f"WITH RECURSIVE {_v4_cte()}\nSELECT * FROM v4"

PRIOR_ACCOUNT_DETAIL_SQL = f"""WITH RECURSIVE {_v4_cte()}
SELECT g.company_code, g.prior_code, v.kind, g.sibling_paid AS is_paid, g.prior_trip_count AS trip_count,
  CAST(g.prior_signup_at AS DATE) AS prior_signup_date, g.gap AS idle_days
FROM gaps g JOIN v4 v USING (company_code) WHERE v.kind <> 'new'"""

REVIEW_CANDIDATES_SQL = f"""WITH RECURSIVE {_v4_cte()}
SELECT n.company_code AS new_code, p.company_code AS prior_code, n.company_name AS new_name, p.company_name AS prior_name,
  n.login_id AS new_login_id, p.login_id AS prior_login_id, n.num IS NOT NULL AS new_has_number,
  p.num IS NOT NULL AS prior_has_number, CAST(n.signup_date AS DATE) AS new_signup_date,
  CAST(p.signup_date AS DATE) AS prior_signup_date
FROM pop n JOIN pop p ON n.nm = p.nm AND n.nm <> '' AND p.signup_date < n.signup_date
JOIN comp cn ON cn.company_code = n.company_code JOIN comp cp ON cp.company_code = p.company_code
WHERE cn.component_id <> cp.component_id AND NOT (n.num IS NOT NULL AND p.num IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM match_decisions d WHERE d.new_code IS NOT NULL AND d.prior_code IS NOT NULL
    AND least(d.new_code, d.prior_code) = least(n.company_code, p.company_code)
    AND greatest(d.new_code, d.prior_code) = greatest(n.company_code, p.company_code))"""

POLICY_RECONCILE_SQL = f"""WITH RECURSIVE {_v4_cte()}, {company_key_rows_cte().replace('keyed AS', 'keyed3 AS')},
pop3 AS (SELECT * FROM keyed3 WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap) AND signup_date IS NOT NULL),
v3b AS (
  SELECT a.company_code,
    CASE WHEN a.company_key IS NULL THEN 'new'
         WHEN NOT EXISTS (SELECT 1 FROM pop3 b WHERE b.company_key = a.company_key AND b.signup_date < a.signup_date) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM pop3 b WHERE b.company_key = a.company_key AND b.signup_date < a.signup_date
                      AND b.first_trip_date_start < a.signup_date) THEN 'returning'
         ELSE 'duplicate' END AS kind
  FROM pop3 a
)
SELECT coalesce(a.company_code, b.company_code) AS company_code, a.kind AS kind_v3, b.kind AS kind_v4
FROM v3b a FULL JOIN v4 b USING (company_code) WHERE a.kind IS DISTINCT FROM b.kind"""


WEEK_CTE = """wk AS (SELECT CAST(s - CAST((dayofweek(s) + 3) % 7 AS INTEGER) AS DATE) AS w
                 FROM (SELECT max(snapshot_date) AS s FROM snap))"""

_METRICS = [
    ("new", "kind = 'new'"), ("new_pc", "kind = 'new' AND dev = 'PC'"), ("new_mobile", "kind = 'new' AND dev = 'mobile'"),
    ("new_aos", "kind = 'new' AND dev = 'AOS'"), ("new_ios", "kind = 'new' AND dev = 'iOS'"),
    ("new_web", "kind = 'new' AND dev IN ('PC', 'mobile')"), ("new_app", "kind = 'new' AND dev IN ('AOS', 'iOS')"),
    ("new_unknown", "kind = 'new' AND dev = 'unknown'"), ("returning", "kind = 'returning'"), ("duplicate", "kind = 'duplicate'"),
]

WEEKLY_SIGNUP_REPORT_SQL = f"""WITH RECURSIVE {_v4_cte()}, {WEEK_CTE},
k AS (SELECT v4.*, coalesce(e.device_type, 'unknown') AS dev,
        signup_date BETWEEN (SELECT w FROM wk) AND (SELECT w FROM wk) + 6 AS this_wk,
        signup_date BETWEEN (SELECT w FROM wk) - 7 AND (SELECT w FROM wk) - 1 AS last_wk
      FROM v4 LEFT JOIN export e USING (company_code))
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, count(*) FILTER (WHERE {c} AND this_wk) AS this_week, "
    f"count(*) FILTER (WHERE {c} AND last_wk) AS last_week, "
    f"count(*) FILTER (WHERE {c} AND this_wk) - count(*) FILTER (WHERE {c} AND last_wk) AS change FROM k"
    for m, c in _METRICS)

WEEKLY_SIGNUP_LIST_SQL = f"""WITH RECURSIVE {_v4_cte()}, {WEEK_CTE},
sib AS (SELECT company_code, string_agg(prior_code, ' ' ORDER BY prior_signup_at DESC, prior_code) AS codes
        FROM prior GROUP BY company_code)
SELECT v.company_code, p.company_name, v.signup_date, v.kind, coalesce(sib.codes, '') AS sibling_codes, p.vehicle_count,
  p.plan_detail, CASE WHEN e.device_type IN ('AOS', 'iOS') THEN 'app' WHEN e.device_type IN ('PC', 'mobile') THEN 'web'
                      ELSE 'unknown' END AS origin
FROM v4 v JOIN pop p USING (company_code) LEFT JOIN sib USING (company_code) LEFT JOIN export e USING (company_code)
WHERE v.signup_date BETWEEN (SELECT w FROM wk) AND (SELECT w FROM wk) + 6"""


def _company_key_comparison_sql() -> str:
    from tallyline.plans.accounts_sql import name_norm, survivors

    return f"""WITH {SNAP_CTE}, {PLAN_CTE}, {company_key_rows_cte()},
day AS (SELECT max(snapshot_date) AS d FROM snap),
k AS (
  SELECT *, CASE WHEN company_key IS NULL OR n = 1 THEN false WHEN paid >= 2 THEN false
       WHEN paid = 1 THEN NOT (is_paid OR coalesce(trip_count_recent_2w >= 14, false)) ELSE keep_rank > 1 END AS by_key
  FROM (SELECT *, count(*) OVER w AS n, sum(CAST(is_paid AS BIGINT)) OVER w AS paid,
          row_number() OVER (PARTITION BY coalesce(company_key, '#' || company_code) ORDER BY vehicle_count DESC NULLS LAST,
            trip_count_total DESC NULLS LAST, total_distance DESC NULLS LAST, user_count DESC NULLS LAST, company_code) AS keep_rank
        FROM keyed WHERE snapshot_date = (SELECT d FROM day) WINDOW w AS (PARTITION BY coalesce(company_key, '#' || company_code)))
),
named AS (SELECT p.*, {name_norm('p.company_name')} AS company_name_norm, o.override AS manual_override
          FROM planned p LEFT JOIN account_overrides o USING (company_code) WHERE p.snapshot_date = (SELECT d FROM day)),
byname AS ({survivors('named', 'company_name_norm')}),
j AS (SELECT k.company_code, k.nm, k.num, k.by_key, coalesce(NOT b.duplicate_keep_flag, false) AS by_name
      FROM k LEFT JOIN byname b USING (company_code))
SELECT (SELECT d FROM day) AS snapshot_date,
  (SELECT count(*) FROM (SELECT nm FROM j WHERE nm IS NOT NULL AND num IS NOT NULL GROUP BY nm HAVING count(DISTINCT num) >= 2))
    AS same_name_diff_number,
  (SELECT count(*) FROM (SELECT num FROM j WHERE nm IS NOT NULL AND num IS NOT NULL GROUP BY num HAVING count(DISTINCT nm) >= 2))
    AS same_number_diff_name,
  count(*) FILTER (WHERE by_name) AS excluded_by_name, count(*) FILTER (WHERE by_key) AS excluded_by_key,
  count(*) FILTER (WHERE by_name AND NOT by_key) AS revived, count(*) FILTER (WHERE by_key AND NOT by_name) AS newly_excluded
FROM j"""


COMPANY_KEY_COMPARISON_SQL = _company_key_comparison_sql()
