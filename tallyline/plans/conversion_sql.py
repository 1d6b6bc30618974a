"""Reference SQL (DuckDB) for the snapshot-based conversion inputs."""

from __future__ import annotations

from tallyline.plans.accounts_sql import LATEST_CTE, PLAN_CTE, PLAN_DETAIL, SNAP_CTE, test_flag
from tallyline.plans.source_sql import COMPANIES_CTE, PAYMENTS_CTE

TESTS_CTE = f"""tests AS (
  SELECT l.company_code FROM latest l LEFT JOIN account_overrides o USING (company_code)
  WHERE {test_flag('l.company_name', 'l.company_code', 'l.corporate_number', 'o.override')}
)"""

REPAIRED_STATUS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}, {TESTS_CTE}
SELECT snapshot_date, company_code, CAST(snapshot_date - CAST(signup_date AS DATE) + 1 AS INTEGER) AS day_no,
  coalesce(is_trial_active, false) AS trial,
  upper(coalesce(pricing_plan, '')) IN ('PLUS', 'PREMIUM') AND NOT coalesce(is_trial_active, false) AS paid,
  starts_with(coalesce(contract_type, ''), '계좌') AND coalesce(snapshot_date - CAST(signup_date AS DATE) + 1 <= 2, false)
    AS instant_bank,
  coalesce(vehicle_count, 0) AS vehicles
FROM snap WHERE company_code NOT IN (SELECT company_code FROM tests)"""

DAILY_TRANSITIONS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}, {TESTS_CTE},
base AS (
  SELECT company_code, snapshot_date, ({PLAN_DETAIL}) IN ('plus', 'premium') AS paid, coalesce(vehicle_count, 0) AS vehicles
  FROM snap WHERE company_code NOT IN (SELECT company_code FROM tests)
),
t AS (
  SELECT *, lag(snapshot_date) OVER w AS pd, lag(paid) OVER w AS pp, lag(vehicles) OVER w AS pv
  FROM base WINDOW w AS (PARTITION BY company_code ORDER BY snapshot_date)
),
c AS (SELECT * FROM t WHERE pd = snapshot_date - 1)
SELECT company_code, min(snapshot_date) AS snapshot_date, 'new_payment' AS kind, arg_min(vehicles, snapshot_date) AS vehicles,
  0 AS vehicle_change
FROM c WHERE NOT pp AND paid GROUP BY company_code
UNION ALL
SELECT company_code, snapshot_date, CASE WHEN vehicles > pv THEN 'upsell' ELSE 'reduction' END, vehicles, vehicles - pv
FROM c WHERE pp AND paid AND vehicles <> pv"""

PAID_ENTRIES_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {LATEST_CTE}, {TESTS_CTE},
t AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_snapshot_date, lag(plan_detail) OVER w AS prev_plan_detail
  FROM planned WINDOW w AS (PARTITION BY company_code ORDER BY snapshot_date)
)
SELECT company_code, snapshot_date, prev_snapshot_date, prev_plan_detail, plan_detail, pricing_plan, license_count,
  vehicle_count, CAST(snapshot_date - CAST(signup_date AS DATE) AS INTEGER) AS days,
  company_code IN (SELECT company_code FROM tests) AS is_test_account
FROM t WHERE plan_detail IN ('plus', 'premium') AND NOT coalesce(prev_plan_detail IN ('plus', 'premium'), false)"""

FIRST_PAID_PAYMENTS_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}, {TESTS_CTE}, {PAYMENTS_CTE}, {COMPANIES_CTE},
p AS (
  SELECT c.company_code, p.payment_id, p.created_at, p.license_count, p.amount
  FROM mpayments p JOIN mcompanies c USING (company_seq)
  WHERE p.state = 'Complete' AND p.contract_type = 'OFFICIAL' AND coalesce(p.plan_level <> 1, true) AND p.amount > 0
    AND NOT coalesce(contains(c.company_name, '테스트'), false) AND c.company_code IS NOT NULL
    AND c.company_code NOT IN (SELECT company_code FROM tests)
)
SELECT company_code, payment_id, CAST(created_at AS DATE) AS pay_date, coalesce(license_count, 0) AS vehicles, amount
FROM p QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY created_at NULLS FIRST, payment_id) = 1"""


def _repaired_body() -> str:
    return """rep AS (
  SELECT snapshot_date, company_code, coalesce(is_trial_active, false) AS trial,
    upper(coalesce(pricing_plan, '')) IN ('PLUS', 'PREMIUM') AND NOT coalesce(is_trial_active, false) AS paid,
    starts_with(coalesce(contract_type, ''), '계좌') AND coalesce(snapshot_date - CAST(signup_date AS DATE) + 1 <= 2, false)
      AS instant_bank,
    coalesce(vehicle_count, 0) AS vehicles, snapshot_date - CAST(signup_date AS DATE) + 1 AS day_no
  FROM snap WHERE company_code NOT IN (SELECT company_code FROM tests)
),
starts AS (
  SELECT company_code, min(snapshot_date) AS first_date, arg_min(paid AND instant_bank, snapshot_date) AS instant,
    min(snapshot_date) FILTER (WHERE trial) AS t, arg_min(vehicles, snapshot_date) FILTER (WHERE trial) AS tv,
    min(snapshot_date) FILTER (WHERE paid) AS p, arg_min(vehicles, snapshot_date) FILTER (WHERE paid) AS pv,
    arg_min(day_no, snapshot_date) FILTER (WHERE paid) AS pn, (SELECT min(snapshot_date) FROM snap) AS ws
  FROM rep GROUP BY company_code
),
fa_all AS (
  SELECT company_code, CASE WHEN t > ws THEN t END AS trial_start, CASE WHEN t > ws THEN tv END AS trial_vehicles,
    CASE WHEN p > ws AND NOT (instant AND first_date > ws) THEN p END AS paid_start,
    CASE WHEN p > ws AND NOT (instant AND first_date > ws) THEN pv END AS paid_vehicles,
    instant AND first_date > ws AS is_partner, pn, first_date
  FROM starts
),
fa AS (SELECT * FROM fa_all WHERE trial_start IS NOT NULL OR paid_start IS NOT NULL OR is_partner)"""


FIRST_ACTIVATION_SQL = f"""WITH {SNAP_CTE}, {LATEST_CTE}, {TESTS_CTE}, {_repaired_body()}
SELECT company_code, trial_start, trial_vehicles, paid_start, paid_vehicles, is_partner FROM fa"""


def _override_sql(final: str) -> str:
    from tallyline.plans.signups_sql import _v4_cte

    return f"""WITH RECURSIVE {_v4_cte()}, {LATEST_CTE}, {TESTS_CTE}, {PAYMENTS_CTE}, {COMPANIES_CTE}, {_repaired_body()},
fpp AS (
  SELECT company_code, CAST(created_at AS DATE) AS pay_date, coalesce(license_count, 0) AS vehicles FROM (
    SELECT c.company_code, p.payment_id, p.created_at, p.license_count
    FROM mpayments p JOIN mcompanies c USING (company_seq)
    WHERE p.state = 'Complete' AND p.contract_type = 'OFFICIAL' AND coalesce(p.plan_level <> 1, true) AND p.amount > 0
      AND NOT coalesce(contains(c.company_name, '테스트'), false) AND c.company_code IS NOT NULL
      AND c.company_code NOT IN (SELECT company_code FROM tests)
  ) QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY created_at NULLS FIRST, payment_id) = 1
),
covered AS (SELECT DISTINCT CAST(CAST(created_at AS DATE) - CAST((dayofweek(created_at) + 3) % 7 AS INTEGER) AS DATE) AS w
            FROM mpayments WHERE created_at IS NOT NULL),
inf AS (
  SELECT company_code, paid_start AS pay_date, paid_vehicles AS vehicles, 'inferred' AS source FROM fa
  WHERE paid_start IS NOT NULL
    AND CAST(paid_start - CAST((dayofweek(paid_start) + 3) % 7 AS INTEGER) AS DATE) NOT IN (SELECT w FROM covered)
),
opp AS (
  SELECT * FROM inf
  UNION ALL
  SELECT company_code, pay_date, vehicles, 'payments' FROM fpp
  WHERE CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) IN (SELECT w FROM covered)
    AND company_code IN (SELECT company_code FROM pop) AND company_code NOT IN (SELECT company_code FROM inf)
)
{final}"""


PAYMENT_OVERRIDE_PERIODS_SQL = _override_sql("SELECT * FROM opp")

COHORT_CONVERSION_SQL = _override_sql("""
, bounds AS (SELECT min(snapshot_date) AS f, max(snapshot_date) AS e FROM snap),
w0 AS (SELECT CAST(f + CAST((4 - dayofweek(f) + 7) % 7 AS INTEGER) AS DATE) AS w0, e FROM bounds),
weeks AS (SELECT CAST(unnest(generate_series((SELECT w0 FROM w0), (SELECT e FROM w0), INTERVAL 7 DAY)) AS DATE) AS week_start),
endv AS (SELECT company_code, coalesce(vehicle_count, 0) AS v FROM snap WHERE snapshot_date = (SELECT e FROM w0)),
cohort AS (
  SELECT v4.company_code, v4.signup_date, coalesce(endv.v, 0) AS vehicles,
    CAST(v4.signup_date - CAST((dayofweek(v4.signup_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start
  FROM v4 LEFT JOIN endv USING (company_code)
  WHERE v4.kind = 'new' AND v4.signup_date BETWEEN (SELECT w0 FROM w0) AND (SELECT e FROM w0)
),
j AS (SELECT c.*, o.pay_date, o.vehicles AS pv, CAST(o.pay_date - c.signup_date AS INTEGER) AS lag
      FROM cohort c LEFT JOIN opp o USING (company_code)),
per AS (
  SELECT week_start, count(*) AS cohort_size, sum(vehicles) AS cohort_vehicles,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 7) AS p7, coalesce(sum(pv) FILTER (WHERE lag BETWEEN 0 AND 7), 0) AS v7,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 14) AS p14, coalesce(sum(pv) FILTER (WHERE lag BETWEEN 0 AND 14), 0) AS v14,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 28) AS p28, coalesce(sum(pv) FILTER (WHERE lag BETWEEN 0 AND 28), 0) AS v28,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 56) AS p56, coalesce(sum(pv) FILTER (WHERE lag BETWEEN 0 AND 56), 0) AS v56,
    count(*) FILTER (WHERE lag >= 0) AS payers, median(lag) FILTER (WHERE lag >= 0) AS median_lag
  FROM j GROUP BY week_start
)
SELECT weeks.week_start, coalesce(cohort_size, 0) AS cohort_size, coalesce(cohort_vehicles, 0) AS cohort_vehicles,
  CASE WHEN weeks.week_start + 13 <= (SELECT e FROM w0) THEN coalesce(p7, 0) END AS paid_7,
  CASE WHEN weeks.week_start + 13 <= (SELECT e FROM w0) THEN coalesce(v7, 0) END AS paid_7_vehicles,
  CASE WHEN weeks.week_start + 20 <= (SELECT e FROM w0) THEN coalesce(p14, 0) END AS paid_14,
  CASE WHEN weeks.week_start + 20 <= (SELECT e FROM w0) THEN coalesce(v14, 0) END AS paid_14_vehicles,
  CASE WHEN weeks.week_start + 34 <= (SELECT e FROM w0) THEN coalesce(p28, 0) END AS paid_28,
  CASE WHEN weeks.week_start + 34 <= (SELECT e FROM w0) THEN coalesce(v28, 0) END AS paid_28_vehicles,
  CASE WHEN weeks.week_start + 62 <= (SELECT e FROM w0) THEN coalesce(p56, 0) END AS paid_56,
  CASE WHEN weeks.week_start + 62 <= (SELECT e FROM w0) THEN coalesce(v56, 0) END AS paid_56_vehicles,
  coalesce(payers, 0) AS payers, CAST(median_lag AS DOUBLE) AS median_lag
FROM weeks LEFT JOIN per USING (week_start)""")

WEEKLY_FUNNEL_SQL = _override_sql("""
, bounds AS (SELECT min(snapshot_date) AS f, max(snapshot_date) AS e FROM snap),
w0 AS (SELECT CAST(f + CAST((4 - dayofweek(f) + 7) % 7 AS INTEGER) AS DATE) AS w0, e FROM bounds),
weeks AS (SELECT CAST(unnest(generate_series((SELECT w0 FROM w0), (SELECT e FROM w0), INTERVAL 7 DAY)) AS DATE) AS week_start),
endv AS (SELECT company_code, coalesce(vehicle_count, 0) AS v FROM snap WHERE snapshot_date = (SELECT e FROM w0)),
newc AS (
  SELECT CAST(v4.signup_date - CAST((dayofweek(v4.signup_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
    count(*) AS new_companies, sum(coalesce(endv.v, 0)) AS new_vehicles
  FROM v4 LEFT JOIN endv USING (company_code)
  WHERE v4.kind = 'new' AND v4.signup_date BETWEEN (SELECT w0 FROM w0) AND (SELECT e FROM w0) GROUP BY 1
),
tr AS (SELECT company_code, trial_start, trial_vehicles FROM fa
       WHERE trial_start BETWEEN (SELECT w0 FROM w0) AND (SELECT e FROM w0)),
trc AS (SELECT CAST(trial_start - CAST((dayofweek(trial_start) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
          count(*) AS trial_companies, sum(trial_vehicles) AS trial_vehicles FROM tr GROUP BY 1),
pc AS (SELECT CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
         count(*) AS paid_companies, sum(vehicles) AS paid_vehicles
       FROM opp WHERE pay_date BETWEEN (SELECT w0 FROM w0) AND (SELECT e FROM w0) GROUP BY 1),
cv AS (SELECT CAST(trial_start - CAST((dayofweek(trial_start) + 3) % 7 AS INTEGER) AS DATE) AS week_start, count(*) AS converted
       FROM (SELECT DISTINCT tr.company_code, tr.trial_start FROM tr JOIN opp o USING (company_code) WHERE o.pay_date >= tr.trial_start)
       GROUP BY 1)
SELECT weeks.week_start, weeks.week_start + 6 AS week_end, coalesce(new_companies, 0) AS new_companies,
  coalesce(new_vehicles, 0) AS new_vehicles, coalesce(trial_companies, 0) AS trial_companies,
  coalesce(trial_vehicles, 0) AS trial_vehicles, coalesce(paid_companies, 0) AS paid_companies,
  coalesce(paid_vehicles, 0) AS paid_vehicles, coalesce(converted, 0) AS converted,
  CASE WHEN coalesce(trial_companies, 0) > 0 THEN coalesce(converted, 0) / trial_companies END AS conversion_rate,
  (SELECT e FROM w0) - weeks.week_start < 21 AS immature
FROM weeks LEFT JOIN newc USING (week_start) LEFT JOIN trc USING (week_start) LEFT JOIN pc USING (week_start)
  LEFT JOIN cv USING (week_start)""")

WEEKLY_YTD_SQL = _override_sql(f"""
, bounds AS (SELECT min(snapshot_date) AS f, max(snapshot_date) AS e FROM snap),
yr AS (SELECT make_date(year(e), 1, 1) AS j, e, f FROM bounds),
w0 AS (SELECT CAST(j + CAST((4 - dayofweek(j) + 7) % 7 AS INTEGER) AS DATE) AS w0, e,
              CAST(f + CAST((4 - dayofweek(f) + 7) % 7 AS INTEGER) AS DATE) AS feed_start FROM yr),
weeks AS (SELECT CAST(unnest(generate_series((SELECT w0 FROM w0), (SELECT e FROM w0), INTERVAL 7 DAY)) AS DATE) AS week_start),
endv AS (SELECT company_code, coalesce(vehicle_count, 0) AS v FROM snap WHERE snapshot_date = (SELECT e FROM w0)),
newc AS (
  SELECT CAST(v4.signup_date - CAST((dayofweek(v4.signup_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
    count(*) AS new_companies, sum(coalesce(endv.v, 0)) AS new_vehicles
  FROM v4 LEFT JOIN endv USING (company_code)
  WHERE v4.kind = 'new' AND v4.signup_date BETWEEN (SELECT w0 FROM w0) AND (SELECT e FROM w0) GROUP BY 1
),
src90 AS (SELECT f.* FROM fpp f JOIN pop p USING (company_code) WHERE f.pay_date - CAST(p.signup_date AS DATE) + 1 <= 90),
inf90 AS (SELECT inf.* FROM inf JOIN fa USING (company_code) WHERE fa.pn <= 90),
opp90 AS (
  SELECT * FROM inf90
  UNION ALL
  SELECT company_code, pay_date, vehicles, 'payments' FROM src90
  WHERE CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) IN (SELECT w FROM covered)
    AND company_code IN (SELECT company_code FROM pop) AND company_code NOT IN (SELECT company_code FROM inf90)
),
dt_base AS (
  SELECT company_code, snapshot_date, ({PLAN_DETAIL}) IN ('plus', 'premium') AS paid, coalesce(vehicle_count, 0) AS vehicles
  FROM snap WHERE company_code NOT IN (SELECT company_code FROM tests)
),
dt_lag AS (
  SELECT *, lag(snapshot_date) OVER w AS pd, lag(paid) OVER w AS pp, lag(vehicles) OVER w AS pv
  FROM dt_base WINDOW w AS (PARTITION BY company_code ORDER BY snapshot_date)
),
dt_day AS (SELECT * FROM dt_lag WHERE pd = snapshot_date - 1),
newpay AS (SELECT company_code, min(snapshot_date) AS pay_date, arg_min(vehicles, snapshot_date) AS vehicles
           FROM dt_day WHERE NOT pp AND paid GROUP BY company_code),
inf_all AS (
  SELECT company_code, pay_date, vehicles FROM newpay
  WHERE CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) NOT IN (SELECT w FROM covered)
),
opp_all AS (
  SELECT * FROM inf_all
  UNION ALL
  SELECT company_code, pay_date, vehicles FROM fpp
  WHERE CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) IN (SELECT w FROM covered)
    AND company_code IN (SELECT company_code FROM pop) AND company_code NOT IN (SELECT company_code FROM inf_all)
),
moves AS (SELECT company_code, snapshot_date, vehicles - pv AS ch FROM dt_day WHERE pp AND paid AND vehicles <> pv),
part AS (SELECT company_code, first_date AS d FROM fa WHERE is_partner),
wk90 AS (SELECT CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
           count(*) AS c, sum(vehicles) AS v FROM opp90 GROUP BY 1),
wkall AS (SELECT CAST(pay_date - CAST((dayofweek(pay_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
            count(*) AS c, sum(vehicles) AS v FROM opp_all GROUP BY 1),
wkpart AS (SELECT CAST(d - CAST((dayofweek(d) + 3) % 7 AS INTEGER) AS DATE) AS week_start, count(*) AS c FROM part GROUP BY 1),
wkmove AS (SELECT CAST(snapshot_date - CAST((dayofweek(snapshot_date) + 3) % 7 AS INTEGER) AS DATE) AS week_start,
             count(DISTINCT company_code) FILTER (WHERE ch > 0) AS ups, coalesce(sum(ch) FILTER (WHERE ch > 0), 0) AS added,
             -coalesce(sum(ch) FILTER (WHERE ch < 0), 0) AS removed FROM moves GROUP BY 1)
SELECT weeks.week_start, coalesce(newc.new_companies, 0) AS new_companies, coalesce(newc.new_vehicles, 0) AS new_vehicles,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wk90.c, 0) END AS paid90_companies,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wk90.v, 0) END AS paid90_vehicles,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkpart.c, 0) END AS partner_signups,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkall.c, 0) END AS paid_all_companies,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkall.v, 0) END AS paid_all_vehicles,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkmove.ups, 0) END AS upsell_accounts,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkmove.added, 0) END AS vehicles_added,
  CASE WHEN weeks.week_start >= (SELECT feed_start FROM w0) THEN coalesce(wkmove.removed, 0) END AS vehicles_removed
FROM weeks LEFT JOIN newc USING (week_start) LEFT JOIN wk90 USING (week_start) LEFT JOIN wkpart USING (week_start)
  LEFT JOIN wkall USING (week_start) LEFT JOIN wkmove USING (week_start)""")
