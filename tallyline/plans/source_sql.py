"""Reference SQL (DuckDB) for the product-database queries.

The version merge is stated directly from its rule with windows: reduce each extract to one row
per key, keep the first extract's row when its version is NULL, else the earliest row holding
the greatest version.
"""

from __future__ import annotations

from tallyline.config import URL_CREDENTIAL, URL_HOST, URL_PERSONAL_DATA
from tallyline.plans.accounts_sql import digits, generic_name, name_norm, nfkc
from tallyline.schemas import (
    ADMIN_LOGIN_COLUMNS,
    APP_LOGIN_COLUMNS,
    COMPANY_COLUMNS,
    PAYMENT_COLUMNS,
    TRIP_COLUMNS,
    USER_COLUMNS,
)


def merged_cte(name: str, table: str, key: str, columns) -> str:
    cols = ", ".join(columns)
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return f"""{name}_red AS (
  SELECT {cols}, dt FROM {table} WHERE {key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key}, dt ORDER BY updated_at DESC NULLS LAST, {order}) = 1
),
{name}_first AS (SELECT * FROM {name}_red QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY dt) = 1),
{name}_best AS (
  SELECT * FROM {name}_red WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC, dt) = 1
),
{name} AS (
  SELECT {cols} FROM {name}_first WHERE updated_at IS NULL
  UNION ALL
  SELECT {", ".join("b." + c for c in columns)} FROM {name}_best b JOIN {name}_first f USING ({key})
  WHERE f.updated_at IS NOT NULL
)"""


TRIPS_CTE = merged_cte("mtrips", "trips", "trip_id", TRIP_COLUMNS)
TOMBSTONED_CTE = f"""{TRIPS_CTE},
ttrips AS (
  SELECT * REPLACE (CASE WHEN trip_id IN (SELECT trip_id FROM trip_tombstones WHERE trip_id IS NOT NULL)
                         THEN true ELSE is_deleted END AS is_deleted)
  FROM mtrips
)"""
COMPANIES_CTE = merged_cte("mcompanies", "companies", "company_seq", COMPANY_COLUMNS)
USERS_CTE = merged_cte("musers", "company_users", "user_id", USER_COLUMNS)
PAYMENTS_CTE = merged_cte("mpayments", "payments", "payment_id", PAYMENT_COLUMNS)
ADMIN_CTE = merged_cte("madmin", "admin_logins", "login_id", ADMIN_LOGIN_COLUMNS)
APP_CTE = f"""mapp AS (
  SELECT {", ".join(APP_LOGIN_COLUMNS)} FROM app_logins WHERE login_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY dt, {", ".join(c + " DESC NULLS LAST" for c in APP_LOGIN_COLUMNS)}) = 1
)"""

COUNTABLE = ("(NOT coalesce(is_deleted, false) AND (merge_parent_seq IS NULL OR merge_parent_seq = 0) "
             "AND coalesce(overlap_state, 'NONE') <> 'REJECT')")
FACTS_CTE = f"""{TOMBSTONED_CTE},
facts AS (
  SELECT trip_id, company_seq, user_uid, trip_date, start_time, distance, {COUNTABLE} AS is_countable,
    CASE WHEN is_admin_created THEN 'admin' ELSE 'member' END AS actor,
    coalesce(gps_distance, 0) > 0 AS is_gps_trip,
    coalesce(driving_type <> '수동', false) AS has_auto_trigger,
    coalesce(oil_amount, 0) + coalesce(toll_amount, 0) + coalesce(etc_amount, 0) > 0 AS has_cost_entry,
    coalesce(approval_status IN ('N', 'X'), false) AS is_in_approval_flow,
    coalesce(connected_car_save, 'N') <> 'N' AS is_connected_car
  FROM ttrips
)"""

PLAN_NAME = "CASE plan_level WHEN 1 THEN 'free' WHEN 2 THEN 'plus' WHEN 3 THEN 'premium' END"

TRIP_VERSION_MERGE_SQL = f"WITH {TRIPS_CTE}\nSELECT * FROM mtrips"
TOMBSTONE_APPLY_SQL = f"WITH {TOMBSTONED_CTE}\nSELECT * FROM ttrips"
COMPANY_VERSION_MERGE_SQL = f"WITH {COMPANIES_CTE}\nSELECT * FROM mcompanies"
USER_VERSION_MERGE_SQL = f"WITH {USERS_CTE}\nSELECT * FROM musers"
PAYMENT_VERSION_MERGE_SQL = f"WITH {PAYMENTS_CTE}\nSELECT * FROM mpayments"
ADMIN_LOGIN_VERSION_MERGE_SQL = f"WITH {ADMIN_CTE}\nSELECT * FROM madmin"
APP_LOGIN_APPEND_SQL = f"WITH {APP_CTE}\nSELECT * FROM mapp"
TRIP_FACTS_SQL = f"WITH {FACTS_CTE}\nSELECT * FROM facts"

PAYMENT_LEDGER_SQL = f"""WITH {PAYMENTS_CTE}
SELECT payment_id, company_seq,
  CASE WHEN state = 'Cancel' THEN 'cancel' WHEN coalesce(refund_amount, 0) > 0 THEN 'refund'
       WHEN state = 'Complete' THEN 'success' ELSE 'pending' END AS result,
  CASE WHEN contract_type IN ('SCHEDULE', 'RENEW', 'RETRY', 'AGAIN') THEN 'renewal'
       WHEN contract_type IN ('UPGRADE', 'CHANGE', 'addCar', 'add') THEN 'expansion'
       WHEN contract_type = 'OFFICIAL' THEN 'conversion' ELSE 'other' END AS attempt_type,
  coalesce(amount, 0) - coalesce(refund_amount, 0) AS net_amount, {PLAN_NAME} AS plan_name, license_count,
  CAST(created_at AS DATE) AS event_date
FROM mpayments"""

COMPANY_MASTER_SQL = f"""WITH {COMPANIES_CTE}
SELECT company_seq, company_code, {PLAN_NAME} AS plan_name, {name_norm('company_name')} AS company_name_norm,
  {digits('company_number')} AS company_number_norm, {generic_name('company_name')} AS is_generic_name,
  (coalesce(contains(regexp_replace(lower(coalesce({nfkc('company_name')}, '')), '\\s', '', 'g') || ' ' ||
        lower(coalesce(company_code, '')), '테스트'), false)
   OR coalesce({digits('company_number')} = '0000000000', false)) AS is_test_account,
  (coalesce(setting_save_map_point = 'X', false) OR (setting_privacy_mode IS NOT NULL AND setting_privacy_mode <> 'none'))
    AS has_restricted_logging,
  is_withdrawn, signup_date
FROM mcompanies"""

NTH_TRIP_DATES_SQL = f"""WITH {FACTS_CTE},
r AS (
  SELECT company_seq, trip_date,
    row_number() OVER (PARTITION BY company_seq ORDER BY trip_date, start_time NULLS FIRST, trip_id) AS n
  FROM facts WHERE is_countable AND company_seq IS NOT NULL AND trip_date >= DATE '2016-01-01'
)
SELECT company_seq, min(trip_date) FILTER (WHERE n = 1) AS trip_1_date, min(trip_date) FILTER (WHERE n = 3) AS trip_3_date,
  min(trip_date) FILTER (WHERE n = 5) AS trip_5_date, min(trip_date) FILTER (WHERE n = 10) AS trip_10_date
FROM r GROUP BY company_seq"""

TRAILING_ACTIVITY_SQL = f"""WITH {FACTS_CTE},
c AS (SELECT company_seq, trip_date FROM facts WHERE is_countable AND company_seq IS NOT NULL),
span AS (SELECT company_seq, min(trip_date) AS f FROM c GROUP BY 1),
last AS (SELECT max(trip_date) AS l FROM facts),
spine AS (
  SELECT company_seq, CAST(unnest(generate_series(f, (SELECT l FROM last), INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT s.company_seq, s.day,
  (SELECT count(*) FROM c WHERE c.company_seq = s.company_seq AND c.trip_date <= s.day) AS trips_cum,
  (SELECT count(*) FROM c WHERE c.company_seq = s.company_seq AND c.trip_date <= s.day AND c.trip_date > s.day - 28)
    AS trips_trailing
FROM spine s"""

MERGE_INTEGRITY_SQL = f"""WITH {TOMBSTONED_CTE},
t AS (SELECT * FROM ttrips WHERE trip_date >= DATE '2016-01-01')
SELECT count(*) FILTER (WHERE merge_parent_seq > 0) AS child_rows,
  count(*) FILTER (WHERE is_merge_parent) AS parent_rows,
  count(*) FILTER (WHERE merge_parent_seq > 0 AND merge_parent_seq NOT IN (SELECT trip_id FROM t)) AS orphan_child_rows,
  count(*) FILTER (WHERE overlap_state = 'REJECT') AS overlap_reject_rows,
  count(*) FILTER (WHERE overlap_state = 'OWN') AS overlap_own_rows, count(*) AS total_rows
FROM t"""

GPS_COVERAGE_SQL = f"""WITH {TOMBSTONED_CTE}
SELECT CAST(year(trip_date) AS INTEGER) AS yr, count(*) AS row_cnt,
  count(*) FILTER (WHERE coalesce(gps_distance, 0) > 0) AS gps_rows,
  round(100.0 * count(*) FILTER (WHERE coalesce(gps_distance, 0) > 0) / count(*), 1) AS gps_pct,
  count(*) FILTER (WHERE coalesce(gps_distance, 0) = 0 AND distance > 0) AS manual_rows
FROM ttrips WHERE trip_date >= DATE '2016-01-01' GROUP BY 1"""

DRIVING_TYPES_SQL = f"""WITH {TOMBSTONED_CTE}
SELECT driving_type, count(*) AS row_cnt, count(*) FILTER (WHERE is_auto_start) AS auto_start_rows
FROM ttrips WHERE trip_date >= DATE '2016-01-01' GROUP BY 1"""

REGISTRATION_COVERAGE_SQL = f"""WITH {COMPANIES_CTE}
SELECT CAST(year(signup_date) AS INTEGER) AS signup_year, count(*) AS companies,
  count(*) FILTER (WHERE company_number IS NOT NULL AND company_number <> '') AS has_number,
  round(100.0 * count(*) FILTER (WHERE company_number IS NOT NULL AND company_number <> '') / count(*), 1) AS pct
FROM mcompanies GROUP BY 1"""

MIGRATION_SPIKES_SQL = f"""WITH {PAYMENTS_CTE}
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS row_cnt, min(contract_begin_date) AS min_begin,
  max(contract_begin_date) AS max_begin
FROM mpayments GROUP BY 1 ORDER BY row_cnt DESC, created_date NULLS LAST LIMIT 10"""

LOGIN_VOLUME_SQL = f"""WITH {ADMIN_CTE}, {APP_CTE}
SELECT tbl, yr, count(*) AS row_cnt FROM (
  SELECT 'login_admin' AS tbl, CAST(year(created_at) AS INTEGER) AS yr FROM madmin WHERE created_at >= TIMESTAMP '2016-01-01'
  UNION ALL
  SELECT 'login_app', CAST(year(created_at) AS INTEGER) FROM mapp WHERE created_at >= TIMESTAMP '2016-01-01'
) GROUP BY 1, 2"""

UID_OVERLAP_SQL = f"""WITH {ADMIN_CTE}, {APP_CTE}, {TOMBSTONED_CTE},
p AS (SELECT DISTINCT user_uid FROM madmin WHERE user_uid IS NOT NULL AND created_at >= TIMESTAMP '2016-01-01'),
a AS (SELECT DISTINCT user_uid FROM mapp WHERE user_uid IS NOT NULL AND created_at >= TIMESTAMP '2016-01-01'),
t AS (SELECT DISTINCT user_uid FROM ttrips WHERE user_uid IS NOT NULL AND trip_date >= DATE '2016-01-01')
SELECT (SELECT count(*) FROM p) AS pc_uids, (SELECT count(*) FROM a) AS app_uids,
  (SELECT count(*) FROM a WHERE user_uid IN (SELECT user_uid FROM p)) AS both_uids,
  (SELECT count(*) FROM a WHERE user_uid NOT IN (SELECT user_uid FROM t)) AS app_uids_without_trip"""

LOGIN_FAILURES_SQL = f"""WITH {ADMIN_CTE}
SELECT error_message, count(*) AS row_cnt, count(DISTINCT company_seq) AS companies
FROM madmin WHERE created_at >= TIMESTAMP '2016-01-01' AND NOT is_success
GROUP BY 1 ORDER BY row_cnt DESC, error_message NULLS LAST LIMIT 30"""

ROLE_CONSOLE_SHARE_SQL = f"""WITH {USERS_CTE}, {ADMIN_CTE},
ok AS (SELECT DISTINCT user_uid FROM madmin WHERE is_success AND user_uid IS NOT NULL AND created_at >= TIMESTAMP '2016-01-01')
SELECT coalesce(CAST(role_seq AS VARCHAR), 'NULL') AS role, count(*) AS users, count(DISTINCT company_seq) AS companies,
  count(*) FILTER (WHERE enabled_state = 'Y') AS active_users,
  count(*) FILTER (WHERE user_uid IN (SELECT user_uid FROM ok)) AS has_admin_login,
  round(100.0 * count(*) FILTER (WHERE user_uid IN (SELECT user_uid FROM ok)) / count(*), 1) AS admin_login_pct
FROM musers GROUP BY 1 ORDER BY users DESC, role LIMIT 30"""

PURPOSE_USAGE_SQL = f"""WITH {TOMBSTONED_CTE}
SELECT purpose_code, count(*) AS row_cnt, count(DISTINCT company_seq) AS companies
FROM ttrips WHERE trip_date >= DATE '2016-01-01' GROUP BY 1 ORDER BY row_cnt DESC, purpose_code NULLS LAST LIMIT 40"""

REFERER_EXPOSURE_SQL = f"""WITH {ADMIN_CTE}
SELECT nullif(lower(regexp_extract(referer, '{URL_HOST}', 1)), '') AS host, count(*) AS logins, count(*) FILTER (WHERE contains(referer, '?')) AS with_parameters,
  count(*) FILTER (WHERE regexp_matches(referer, '{URL_PERSONAL_DATA}')) AS with_personal_data,
  count(*) FILTER (WHERE regexp_matches(referer, '{URL_CREDENTIAL}')) AS with_credentials
FROM madmin WHERE created_at >= TIMESTAMP '2016-01-01' AND referer IS NOT NULL
GROUP BY 1 ORDER BY logins DESC, host NULLS LAST LIMIT 30"""

EVENT_TABLES_SQL = f"""WITH {TOMBSTONED_CTE}, {ADMIN_CTE}, {APP_CTE}
SELECT 'trips' AS table_name, date_trunc('month', trip_date)::DATE AS month, count(*) AS row_count, count(DISTINCT company_seq) AS owners FROM ttrips GROUP BY ALL
UNION ALL SELECT 'admin_logins', date_trunc('month', created_at)::DATE, count(*), count(DISTINCT company_seq) FROM madmin GROUP BY ALL
UNION ALL SELECT 'app_logins', date_trunc('month', created_at)::DATE, count(*), count(DISTINCT user_uid) FROM mapp GROUP BY ALL"""
