"""Reference SQL (DuckDB) for the monthly KPI queries: a plain range join of months and history."""

from __future__ import annotations

from tallyline.plans.accounts_sql import PLAN_CTE, SNAP_CTE, name_norm, survivors, test_flag

MONTH_END_CTE = """months AS (SELECT strftime(snapshot_date, '%Y-%m') AS ref_month, max(snapshot_date) AS ref_date FROM snap GROUP BY 1),
carried AS (
  SELECT m.ref_month, m.ref_date, s.* FROM months m JOIN planned s ON s.snapshot_date <= m.ref_date
  QUALIFY row_number() OVER (PARTITION BY m.ref_month, s.company_code ORDER BY s.snapshot_date DESC) = 1
),
grace AS (
  SELECT m.ref_month, m.ref_date, s.* FROM months m JOIN planned s ON s.snapshot_date = m.ref_date + 1
  WHERE strftime(s.signup_date, '%Y-%m') = m.ref_month
    AND NOT EXISTS (SELECT 1 FROM planned e WHERE e.company_code = s.company_code AND e.snapshot_date <= m.ref_date)
),
month_end AS (SELECT * FROM carried UNION ALL SELECT * FROM grace)"""

MONTH_END_STATE_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {MONTH_END_CTE}
SELECT ref_month, ref_date, company_code, snapshot_date AS state_date, pricing_plan, is_trial_active,
       license_count, vehicle_count, user_count, trip_count_total, trip_count_recent_2w
FROM month_end"""

JUDGED_CTE = f"""src AS (
  SELECT e.*, {name_norm('e.company_name')} AS company_name_norm, o.override AS manual_override, o.reason AS manual_override_reason,
         {test_flag('e.company_name', 'e.company_code', 'e.corporate_number', 'o.override')} AS is_test_account,
         coalesce(e.user_count = 0, false) AS is_withdrawn, strftime(e.signup_date, '%Y-%m') AS signup_year_month
  FROM month_end e LEFT JOIN account_overrides o USING (company_code)
),
flagged AS ({survivors('src', 'ref_month, company_name_norm')}),
judged AS (
  SELECT *, CASE WHEN is_test_account THEN 'test' WHEN is_withdrawn THEN 'withdrawn'
                 WHEN manual_override = 'exclude' THEN 'manual' WHEN dup_exclude THEN 'duplicate' END AS exclude_reason,
         NOT (is_test_account OR is_withdrawn OR dup_exclude) AS is_counted
  FROM (SELECT *, CASE WHEN manual_override = 'exclude' THEN true WHEN manual_override = 'keep' THEN false
                       ELSE NOT duplicate_keep_flag END AS dup_exclude FROM flagged)
)"""

MONTHLY_ACCOUNT_JUDGEMENT_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {MONTH_END_CTE}, {JUDGED_CTE}
SELECT ref_month, company_code, signup_year_month, plan_detail, license_count_adjusted, vehicle_count, user_count,
       group_size, paid_count, keep_rank, dup_exclude AS duplicate_exclude_flag, exclude_reason, is_counted
FROM judged"""

MONTHLY_SIGNUP_SUMMARY_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {MONTH_END_CTE}, {JUDGED_CTE},
c AS (SELECT * FROM judged WHERE is_counted AND signup_year_month = ref_month)
SELECT ref_month, count(*) AS signup_count,
  count(*) FILTER (WHERE is_paid) / count(*) AS paid_conversion_rate,
  CASE WHEN count(*) FILTER (WHERE is_paid) > 0
       THEN sum(license_count_adjusted) FILTER (WHERE is_paid) / count(*) FILTER (WHERE is_paid) END AS avg_license_paid,
  sum(license_count_adjusted) / count(*) AS avg_license_all,
  count(*) FILTER (WHERE is_paid) AS paid_count,
  CAST(sum(license_count_adjusted) AS BIGINT) AS license_total, CAST(sum(vehicle_count) AS BIGINT) AS vehicle_count
FROM c GROUP BY ref_month"""

MONTHLY_PLAN_BREAKDOWN_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {MONTH_END_CTE}, {JUDGED_CTE},
c AS (SELECT * FROM judged WHERE is_counted AND signup_year_month = ref_month)
SELECT ref_month, plan_detail, count(*) AS company_count, CAST(sum(license_count_adjusted) AS BIGINT) AS license_total,
  sum(license_count_adjusted) / count(*) AS avg_license,
  CAST(sum(vehicle_count) AS BIGINT) AS vehicle_total, CAST(sum(user_count) AS BIGINT) AS user_total
FROM c GROUP BY ref_month, plan_detail"""

MONTHLY_EXCLUSION_LIST_SQL = f"""WITH {SNAP_CTE}, {PLAN_CTE}, {MONTH_END_CTE}, {JUDGED_CTE}
SELECT ref_month, company_code, exclude_reason, plan_detail, group_size, paid_count, keep_rank, manual_override_reason
FROM judged WHERE signup_year_month = ref_month AND exclude_reason IS NOT NULL"""
