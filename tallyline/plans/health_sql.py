"""Reference SQL (DuckDB) for the customer health queries."""

from __future__ import annotations

from tallyline.plans.source_sql import (
    ADMIN_CTE,
    APP_CTE,
    COMPANIES_CTE,
    COMPANY_MASTER_SQL,
    COUNTABLE,
    FACTS_CTE,
    TOMBSTONED_CTE,
    USERS_CTE,
    merged_cte,
)
from tallyline.schemas import COMPANY_COLUMNS

PAY_STATE_COLUMNS = (
    "pay_state_id", "company_seq", "license_count", "pay_method", "previous_pay_method", "pay_cycle", "contract_begin_date",
    "contract_end_date", "trial_begin_date", "trial_end_date", "trial_cancel_date", "is_auto_pay", "is_trial_available", "is_trial_active",
    "is_downgrade_exempt", "created_at", "updated_at")
DEPARTMENT_COLUMNS = ("department_seq", "company_seq", "parent_department_seq", "depth", "created_at", "updated_at")
PURPOSE_COLUMNS = ("purpose_seq", "company_seq", "purpose_code", "purpose_type", "purpose_name", "purpose_state", "is_default",
                   "is_general_business", "created_at", "updated_at")
STATES_CTE = merged_cte("mstates", "pay_states", "pay_state_id", PAY_STATE_COLUMNS)
DEPARTMENTS_CTE = merged_cte("mdepartments", "departments", "department_seq", DEPARTMENT_COLUMNS)
PURPOSES_CTE = merged_cte("mpurposes", "trip_purposes", "purpose_seq", PURPOSE_COLUMNS)

COMPANY_APP_ADOPTION_SQL = f"""WITH {COMPANIES_CTE}, {USERS_CTE}, {ADMIN_CTE}, {APP_CTE},
owners AS (SELECT DISTINCT user_uid, company_seq FROM musers WHERE user_uid IS NOT NULL),
l AS (SELECT o.company_seq AS owner, a.* FROM mapp a JOIN owners o USING (user_uid))
SELECT c.company_seq, count(l.owner) AS app_login_count,
  count(*) FILTER (WHERE l.created_at >= (SELECT max(created_at) FROM mapp) - INTERVAL 30 DAY) AS app_login_30d,
  first(l.app_version ORDER BY l.created_at DESC NULLS LAST, l.login_id DESC) FILTER (WHERE l.app_version IS NOT NULL) AS app_latest_version,
  count(*) FILTER (WHERE l.os_type ILIKE 'ios') AS app_login_ios, count(*) FILTER (WHERE l.os_type ILIKE 'android') AS app_login_android,
  count(l.owner) FILTER (WHERE l.os_type IS NULL OR lower(l.os_type) NOT IN ('ios', 'android')) AS app_login_other,
  count(l.owner) = 0 AND EXISTS (SELECT 1 FROM madmin m WHERE m.company_seq = c.company_seq AND m.is_success) AS is_admin_only
FROM mcompanies c LEFT JOIN l ON l.owner = c.company_seq GROUP BY c.company_seq"""

COMPANY_ONBOARDING_HEALTH_SQL = f"""WITH {COMPANIES_CTE}, {USERS_CTE}, {DEPARTMENTS_CTE},
u AS (
  SELECT company_seq, count(*) AS n, count(*) FILTER (WHERE enabled_state = 'N') AS pending, count(DISTINCT email_domain) AS domains,
    count(*) FILTER (WHERE email_domain IN ('naver.com', 'gmail.com', 'daum.net', 'hanmail.net', 'nate.com', 'kakao.com', 'outlook.com',
                                            'hotmail.com', 'yahoo.com', 'icloud.com')) AS portal,
    count(*) FILTER (WHERE enabled_state = 'Y' AND role_seq IS DISTINCT FROM 0) AS members
  FROM musers GROUP BY company_seq
),
d AS (SELECT company_seq, count(*) AS n, max(depth) AS deepest FROM mdepartments GROUP BY company_seq)
SELECT c.company_seq, coalesce(u.n, 0) AS user_count_total, coalesce(pending, 0) AS pending_count, pending / u.n AS pending_rate,
  coalesce(domains, 0) AS email_domain_count, coalesce(portal = u.n, false) AS is_portal_email_only, coalesce(members > 0, false) AS has_member_user,
  coalesce(d.n, 0) AS department_count, coalesce(deepest, 0) AS department_max_depth, d.n IS NOT NULL AS has_department
FROM mcompanies c LEFT JOIN u USING (company_seq) LEFT JOIN d USING (company_seq)"""

COMPANY_CONTRACT_STATE_SQL = f"""WITH {COMPANIES_CTE}, {STATES_CTE},
s AS (SELECT * FROM mstates QUALIFY row_number() OVER (PARTITION BY company_seq ORDER BY updated_at DESC NULLS LAST, pay_state_id DESC) = 1)
SELECT c.company_seq, is_auto_pay, pay_method, pay_cycle, license_count, contract_begin_date, contract_end_date,
  contract_end_date - (SELECT max(updated_at)::DATE FROM mstates) AS days_to_contract_end, is_trial_active, trial_end_date,
  trial_cancel_date IS NOT NULL AS has_cancelled_trial
FROM mcompanies c LEFT JOIN s USING (company_seq)"""

CONTRACTS_BY_MONTH_END_SQL = f"""WITH m AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(updated_at)), date_trunc('month', max(updated_at)), INTERVAL 1 MONTH))) AS month_end
  FROM pay_states
),
v AS (
  SELECT * FROM m JOIN pay_states p ON p.updated_at::DATE <= month_end WHERE pay_state_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month_end, pay_state_id ORDER BY p.updated_at DESC, dt,
                             {", ".join(f"p.{c} DESC NULLS LAST" for c in PAY_STATE_COLUMNS)}) = 1
),
s AS (
  SELECT *, contract_begin_date <= month_end AND month_end <= contract_end_date AS pays FROM v WHERE company_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month_end, company_seq ORDER BY updated_at DESC, pay_state_id DESC) = 1
)
SELECT month_end, count(company_seq) AS companies, count(*) FILTER (WHERE pays) AS paying, count(*) FILTER (WHERE pays AND is_auto_pay) AS auto_pay,
  count(*) FILTER (WHERE contract_end_date < month_end) AS lapsed, count(*) FILTER (WHERE is_trial_active AND trial_end_date >= month_end) AS on_trial,
  coalesce(sum(license_count) FILTER (WHERE pays), 0) AS paying_licenses
FROM m LEFT JOIN s USING (month_end) GROUP BY month_end"""

TRIP_PURPOSE_FACTS_SQL = f"""WITH {TOMBSTONED_CTE}, {PURPOSES_CTE},
p AS (SELECT * FROM mpurposes QUALIFY row_number() OVER (PARTITION BY company_seq, purpose_code ORDER BY purpose_seq DESC) = 1)
SELECT t.trip_id, t.company_seq, t.trip_date, t.distance, {COUNTABLE} AS is_countable, t.purpose_code, p.purpose_name, p.purpose_type,
  p.is_general_business
FROM ttrips t LEFT JOIN p ON p.company_seq = t.company_seq AND p.purpose_code = t.purpose_code"""


CONTRACTS_BY_ENABLED_STATE_SQL = f"""WITH {COMPANIES_CTE}, {STATES_CTE},
s AS (SELECT * FROM mstates QUALIFY row_number() OVER (PARTITION BY company_seq ORDER BY updated_at DESC NULLS LAST, pay_state_id DESC) = 1),
d AS (SELECT max(updated_at)::DATE AS as_of FROM mstates)
SELECT enabled_state, count(*) AS companies, count(*) FILTER (WHERE contract_end_date < as_of) AS contract_expired,
  count(*) FILTER (WHERE contract_end_date >= as_of) AS contract_running, count(*) FILTER (WHERE is_auto_pay) AS auto_pay_on
FROM mcompanies LEFT JOIN s USING (company_seq), d GROUP BY enabled_state"""

COMPANY_HISTORY_SQL = f"""WITH v AS (
  SELECT * FROM companies WHERE updated_at IS NOT NULL AND company_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_seq, updated_at ORDER BY dt, {", ".join(f"{c} DESC NULLS LAST" for c in COMPANY_COLUMNS)}) = 1
),
n AS (
  SELECT *, lag(plan_level) OVER w IS DISTINCT FROM plan_level OR lag(enabled_state) OVER w IS DISTINCT FROM enabled_state
    OR lag(is_withdrawn) OVER w IS DISTINCT FROM is_withdrawn OR row_number() OVER w = 1 AS starts
  FROM v WINDOW w AS (PARTITION BY company_seq ORDER BY updated_at)
)
SELECT company_seq, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY company_seq ORDER BY updated_at) AS valid_to,
  plan_level, enabled_state, is_withdrawn
FROM n WHERE starts"""

COMPANY_RETENTION_SQL = f"""WITH {FACTS_CTE}, master AS ({COMPANY_MASTER_SQL}),
t AS (SELECT DISTINCT company_seq, date_trunc('month', trip_date)::DATE AS month FROM facts WHERE is_countable AND trip_date IS NOT NULL),
l AS (SELECT max(trip_date) AS day FROM facts WHERE is_countable),
c AS (SELECT company_seq, date_trunc('month', signup_date)::DATE AS cohort_month FROM master WHERE signup_date IS NOT NULL AND NOT is_test_account),
m AS (SELECT unnest(generate_series((SELECT min(month) FROM t), (SELECT max(month) FROM t), INTERVAL 1 MONTH))::DATE AS month)
SELECT cohort_month, date_diff('month', cohort_month, m.month) AS month_no, count(*) AS cohort_size, count(t.month) AS active_companies,
  count(t.month) / count(*) AS retention_rate,
  m.month = date_trunc('month', (SELECT day FROM l)) AND (SELECT day <> last_day(day) FROM l) AS is_partial
FROM c JOIN m ON m.month >= cohort_month LEFT JOIN t ON t.company_seq = c.company_seq AND t.month = m.month
GROUP BY cohort_month, m.month"""
