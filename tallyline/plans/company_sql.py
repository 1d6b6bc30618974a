"""Reference SQL (DuckDB) for the company roll-ups: logins, users, adoption stage, daily snapshot."""

from __future__ import annotations

from tallyline.plans.source_sql import ADMIN_CTE, APP_CTE, COMPANIES_CTE, FACTS_CTE, PAYMENTS_CTE, USERS_CTE

LOGIN_CTE = f"""{COMPANIES_CTE}, {ADMIN_CTE}, {APP_CTE}, {USERS_CTE},
cutoff AS (SELECT greatest((SELECT max(created_at) FROM madmin), (SELECT max(created_at) FROM mapp)) AS t),
owners AS (SELECT DISTINCT user_uid, company_seq FROM musers WHERE user_uid IS NOT NULL AND company_seq IS NOT NULL),
adm AS (
  SELECT company_seq,
    min(created_at) FILTER (WHERE is_success) AS admin_first_login_at,
    max(created_at) FILTER (WHERE is_success) AS admin_last_login_at,
    count(*) FILTER (WHERE is_success) AS admin_success_count,
    count(*) FILTER (WHERE NOT is_success) AS admin_fail_count,
    count(DISTINCT user_uid) AS admin_user_count,
    count(*) FILTER (WHERE is_success AND created_at >= (SELECT t FROM cutoff) - INTERVAL 30 DAY
                     AND created_at <= (SELECT t FROM cutoff)) AS admin_login_30d,
    first(is_success ORDER BY created_at DESC NULLS LAST, login_id DESC) AS last_attempt_success,
    first(error_message ORDER BY created_at DESC NULLS LAST, login_id DESC) FILTER (WHERE error_message IS NOT NULL)
      AS last_error_message
  FROM madmin WHERE company_seq IS NOT NULL GROUP BY company_seq
),
app AS (
  SELECT o.company_seq, min(a.created_at) AS app_first_login_at, max(a.created_at) AS app_last_login_at,
    count(*) AS app_login_count, count(DISTINCT a.user_uid) AS app_user_count, count(DISTINCT a.device_id) AS app_device_count
  FROM mapp a JOIN owners o USING (user_uid) GROUP BY o.company_seq
),
logins AS (
  SELECT c.company_seq, admin_first_login_at, admin_last_login_at, coalesce(admin_success_count, 0) AS admin_success_count,
    coalesce(admin_fail_count, 0) AS admin_fail_count, coalesce(admin_user_count, 0) AS admin_user_count,
    coalesce(admin_login_30d, 0) AS admin_login_30d, last_attempt_success, last_error_message,
    app_first_login_at, app_last_login_at, coalesce(app_login_count, 0) AS app_login_count,
    coalesce(app_user_count, 0) AS app_user_count, coalesce(app_device_count, 0) AS app_device_count,
    coalesce(app_login_count, 0) > 0 AS has_app_login,
    coalesce(NOT last_attempt_success, false) AND coalesce(admin_success_count, 0) > 0 AS is_blocked,
    CAST(CAST((SELECT t FROM cutoff) AS DATE) - CAST(greatest(admin_last_login_at, app_last_login_at) AS DATE) AS INTEGER)
      AS days_since_last_login
  FROM (SELECT DISTINCT company_seq FROM mcompanies) c LEFT JOIN adm USING (company_seq) LEFT JOIN app USING (company_seq)
)"""

COMPANY_LOGIN_SUMMARY_SQL = f"WITH {LOGIN_CTE}\nSELECT * FROM logins"

USER_SUMMARY_TAIL = """uasof AS (SELECT max(created_at) AS t FROM musers),
lic AS (
  SELECT company_seq, license_count FROM mpayments WHERE state = 'Complete' AND company_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_seq ORDER BY created_at DESC NULLS LAST, payment_id DESC) = 1
),
u AS (
  SELECT company_seq, count(*) AS user_count_total,
    count(*) FILTER (WHERE enabled_state = 'Y') AS active_count, count(*) FILTER (WHERE enabled_state = 'N') AS pending_count,
    count(*) FILTER (WHERE enabled_state = 'C') AS cancelled_count, count(*) FILTER (WHERE enabled_state = 'X') AS withdrawn_count,
    count(*) FILTER (WHERE enabled_state = 'B') AS blocked_count,
    count(*) FILTER (WHERE role_seq IS NOT DISTINCT FROM 0) AS admin_count,
    count(*) FILTER (WHERE role_seq IS DISTINCT FROM 0 AND enabled_state = 'Y') AS member_active_count,
    count(*) FILTER (WHERE created_at >= (SELECT t FROM uasof) - INTERVAL 90 DAY AND created_at <= (SELECT t FROM uasof))
      AS added_90d,
    count(*) FILTER (WHERE email_domain IN ('gmail.com', 'naver.com', 'daum.net', 'hanmail.net', 'nate.com', 'kakao.com'))
      AS portal_mail_users
  FROM musers WHERE company_seq IS NOT NULL GROUP BY company_seq
),
usum AS (
  SELECT c.company_seq, coalesce(user_count_total, 0) AS user_count_total, coalesce(active_count, 0) AS active_count,
    coalesce(pending_count, 0) AS pending_count, coalesce(cancelled_count, 0) AS cancelled_count,
    coalesce(withdrawn_count, 0) AS withdrawn_count, coalesce(blocked_count, 0) AS blocked_count,
    coalesce(admin_count, 0) AS admin_count, coalesce(member_active_count, 0) AS member_active_count,
    coalesce(added_90d, 0) AS added_90d, coalesce(portal_mail_users, 0) AS portal_mail_users, lic.license_count,
    CASE WHEN lic.license_count <> 0 THEN coalesce(active_count, 0) / lic.license_count END AS license_fill_rate,
    CASE WHEN coalesce(admin_count, 0) <> 0 THEN (user_count_total - admin_count) / admin_count END AS members_per_admin
  FROM (SELECT DISTINCT company_seq FROM mcompanies) c LEFT JOIN u USING (company_seq) LEFT JOIN lic USING (company_seq)
)"""
USER_SUMMARY_CTE = f"{COMPANIES_CTE}, {USERS_CTE}, {PAYMENTS_CTE}, {USER_SUMMARY_TAIL}"

COMPANY_USER_SUMMARY_SQL = f"WITH {USER_SUMMARY_CTE}\nSELECT * FROM usum"

ADMIN_CARDINALITY_SQL = f"""WITH {USER_SUMMARY_CTE}
SELECT count(*) FILTER (WHERE admin_count = 0) AS companies_without_admin,
  count(*) FILTER (WHERE admin_count = 1) AS companies_with_one_admin,
  count(*) FILTER (WHERE admin_count >= 2) AS companies_with_many_admins,
  count(*) FILTER (WHERE user_count_total = admin_count) AS companies_admin_only, count(*) AS companies
FROM usum WHERE user_count_total > 0"""

STAGE_CTE = f"""{FACTS_CTE}, {COMPANIES_CTE}, {USERS_CTE}, {PAYMENTS_CTE}, {ADMIN_CTE}, {APP_CTE},
lic AS (
  SELECT company_seq, license_count FROM mpayments WHERE state = 'Complete' AND company_seq IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_seq ORDER BY created_at DESC NULLS LAST, payment_id DESC) = 1
),
nth AS (
  SELECT company_seq, trip_date AS trip_5_date FROM (
    SELECT company_seq, trip_date, row_number() OVER (PARTITION BY company_seq ORDER BY trip_date, start_time NULLS FIRST, trip_id) AS n
    FROM facts WHERE is_countable AND company_seq IS NOT NULL AND trip_date >= DATE '2016-01-01') WHERE n = 5
),
members AS (SELECT * FROM musers WHERE role_seq IS DISTINCT FROM 0 AND company_seq IS NOT NULL),
ms AS (
  SELECT c.company_seq, CAST(c.signup_date AS DATE) AS signup_day,
    (SELECT CAST(min(created_at) AS DATE) FROM madmin a WHERE a.company_seq = c.company_seq AND a.is_success) AS admin_login,
    (SELECT min(trip_date) FROM facts t WHERE t.company_seq = c.company_seq AND t.is_countable AND t.actor = 'admin') AS admin_trip,
    (SELECT CAST(min(created_at) AS DATE) FROM members m WHERE m.company_seq = c.company_seq) AS member_invite,
    (SELECT CAST(min(p.created_at) AS DATE) FROM mapp p JOIN (SELECT DISTINCT user_uid, company_seq FROM members
       WHERE user_uid IS NOT NULL) m USING (user_uid) WHERE m.company_seq = c.company_seq) AS member_login,
    (SELECT min(trip_date) FROM facts t WHERE t.company_seq = c.company_seq AND t.is_countable AND t.actor = 'member') AS member_trip,
    (SELECT CAST(min(created_at) AS DATE) FROM mpayments p WHERE p.company_seq = c.company_seq AND p.state = 'Complete'
       AND coalesce(p.refund_amount, 0) <= 0) AS first_payment
  FROM mcompanies c
),
stage AS (
  SELECT ms.company_seq,
    CASE WHEN member_trip IS NOT NULL THEN 5 WHEN member_login IS NOT NULL THEN 4 WHEN member_invite IS NOT NULL THEN 3
         WHEN admin_trip IS NOT NULL THEN 2 WHEN admin_login IS NOT NULL THEN 1 ELSE 0 END AS stage,
    CASE WHEN member_invite IS NOT NULL THEN 'expansion' ELSE 'admin' END AS stage_group,
    CAST(admin_login - signup_day AS INTEGER) AS days_to_admin_login, CAST(admin_trip - signup_day AS INTEGER) AS days_to_admin_trip,
    CAST(member_invite - signup_day AS INTEGER) AS days_to_member_invite,
    CAST(member_login - signup_day AS INTEGER) AS days_to_member_login,
    CAST(member_trip - signup_day AS INTEGER) AS days_to_member_trip,
    CAST(first_payment - signup_day AS INTEGER) AS days_to_first_payment,
    nth.trip_5_date IS NOT NULL AS reached_aha,
    coalesce(lic.license_count <= 1, false) AS is_single_seat,
    admin_trip IS NOT NULL AND member_invite IS NULL AND NOT coalesce(lic.license_count <= 1, false) AS expansion_stalled,
    CASE WHEN first_payment IS NULL THEN NULL WHEN member_trip IS NULL THEN false ELSE member_trip < first_payment END
      AS expanded_before_payment
  FROM ms LEFT JOIN nth USING (company_seq) LEFT JOIN lic USING (company_seq)
)"""

COMPANY_ADOPTION_STAGE_SQL = f"WITH {STAGE_CTE}\nSELECT * FROM stage"

COMPANY_DAILY_SNAPSHOT_SQL = f"""WITH {FACTS_CTE}, {COMPANIES_CTE}, {USERS_CTE}, {PAYMENTS_CTE}, {ADMIN_CTE}, {APP_CTE},
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', (SELECT max(trip_date) FROM facts), INTERVAL 1 DAY)) AS DATE) AS d),
spine AS (SELECT c.company_seq, c.plan_level, c.enabled_state, c.is_withdrawn, days.d FROM mcompanies c CROSS JOIN days),
tr AS (SELECT company_seq, trip_date, coalesce(distance, 0) AS dist, actor FROM facts WHERE is_countable),
t AS (
  SELECT s.company_seq, s.d, count(tr.trip_date) AS trip_count_total, coalesce(sum(tr.dist), 0) AS trip_distance_total,
    count(*) FILTER (WHERE tr.actor = 'admin') AS admin_trip_count, count(*) FILTER (WHERE tr.actor = 'member') AS member_trip_count,
    min(tr.trip_date) AS first_trip_date, max(tr.trip_date) AS last_trip_date
  FROM spine s LEFT JOIN tr ON tr.company_seq = s.company_seq AND tr.trip_date <= s.d GROUP BY 1, 2
),
adm AS (SELECT company_seq, CAST(created_at AS DATE) AS day FROM madmin WHERE is_success),
a AS (SELECT s.company_seq, s.d, count(adm.day) AS admin_login_count FROM spine s
      LEFT JOIN adm ON adm.company_seq = s.company_seq AND adm.day <= s.d GROUP BY 1, 2),
owners AS (SELECT DISTINCT user_uid, company_seq FROM musers WHERE user_uid IS NOT NULL AND company_seq IS NOT NULL),
apl AS (SELECT o.company_seq, CAST(p.created_at AS DATE) AS day FROM mapp p JOIN owners o USING (user_uid)),
ap AS (SELECT s.company_seq, s.d, count(apl.day) AS app_login_count FROM spine s
       LEFT JOIN apl ON apl.company_seq = s.company_seq AND apl.day <= s.d GROUP BY 1, 2),
pay AS (SELECT company_seq, CAST(created_at AS DATE) AS day, coalesce(amount, 0) - coalesce(refund_amount, 0) AS net
        FROM mpayments WHERE state = 'Complete' AND coalesce(refund_amount, 0) <= 0),
py AS (SELECT s.company_seq, s.d, count(pay.day) AS payment_count_total, coalesce(sum(pay.net), 0) AS payment_amount_total,
              min(pay.day) AS first_payment_date, max(pay.day) AS last_payment_date
       FROM spine s LEFT JOIN pay ON pay.company_seq = s.company_seq AND pay.day <= s.d GROUP BY 1, 2)
SELECT s.d AS snapshot_date, s.company_seq, s.plan_level, s.enabled_state, s.is_withdrawn, t.trip_count_total,
  t.trip_distance_total, t.admin_trip_count, t.member_trip_count, t.first_trip_date, t.last_trip_date, a.admin_login_count,
  ap.app_login_count, py.payment_count_total, py.payment_amount_total, py.first_payment_date, py.last_payment_date
FROM spine s JOIN t USING (company_seq, d) JOIN a USING (company_seq, d) JOIN ap USING (company_seq, d)
  JOIN py USING (company_seq, d)"""


def _stage_inputs_cte() -> str:
    from tallyline.plans.accounts_sql import nfkc

    test = (f"(coalesce(contains(regexp_replace(lower(coalesce({nfkc('c.company_name')}, '')), '\\s', '', 'g') || ' ' || "
            f"lower(coalesce(c.company_code, '')), '테스트'), false) OR "
            f"coalesce(nullif(regexp_replace(c.company_number, '[^0-9]', '', 'g'), '') = '0000000000', false))")
    return f"""{STAGE_CTE},
ucount AS (
  SELECT company_seq, count(*) AS user_count_total, count(*) FILTER (WHERE enabled_state = 'Y') AS active_count,
    count(*) FILTER (WHERE role_seq IS DISTINCT FROM 0 AND enabled_state = 'Y') AS member_active_count
  FROM musers WHERE company_seq IS NOT NULL GROUP BY company_seq
),
trips_by_actor AS (
  SELECT company_seq, count(*) FILTER (WHERE actor = 'admin') AS admin_trip_count,
    count(*) FILTER (WHERE actor = 'member') AS member_trip_count
  FROM facts WHERE is_countable AND company_seq IS NOT NULL GROUP BY company_seq
),
active_members AS (
  SELECT m.company_seq, count(*) AS n FROM (SELECT DISTINCT company_seq, user_uid FROM members WHERE user_uid IS NOT NULL) m
  JOIN (SELECT DISTINCT company_seq, user_uid FROM facts WHERE is_countable AND actor = 'member') t USING (company_seq, user_uid)
  GROUP BY m.company_seq
),
s AS (
  SELECT st.*, coalesce(c.is_withdrawn, false) AS is_withdrawn, lic.license_count,
    CASE WHEN lic.license_count <> 0 THEN coalesce(u.active_count, 0) / lic.license_count END AS license_fill_rate,
    coalesce(u.user_count_total, 0) AS user_count_total,
    coalesce(ta.admin_trip_count, 0) AS admin_trip_count, coalesce(ta.member_trip_count, 0) AS member_trip_count,
    ms.first_payment AS first_payment_date, coalesce(ta.member_trip_count, 0) > 0 AS has_expanded,
    CASE WHEN u.member_active_count > 0 THEN coalesce(am.n, 0) / u.member_active_count END AS member_activation_rate,
    ms.admin_login, ms.admin_trip, ms.member_invite, ms.member_login, ms.member_trip, ms.signup_day
  FROM stage st JOIN mcompanies c USING (company_seq) JOIN ms USING (company_seq)
  LEFT JOIN lic USING (company_seq) LEFT JOIN ucount u USING (company_seq)
  LEFT JOIN trips_by_actor ta USING (company_seq) LEFT JOIN active_members am USING (company_seq)
  WHERE NOT {test}
)"""


STAGE_DISTRIBUTION_SQL = f"""WITH {_stage_inputs_cte()}
SELECT is_single_seat, stage, count(*) AS companies, count(*) FILTER (WHERE NOT is_withdrawn) AS alive,
  count(*) FILTER (WHERE first_payment_date IS NOT NULL) AS ever_paid,
  round(avg(CAST((SELECT max(trip_date) FROM ttrips) - greatest(admin_login, admin_trip, member_invite, member_login,
        member_trip, first_payment_date, signup_day) AS DOUBLE)), 0) AS avg_days_stuck,
  round(avg(license_count), 1) AS avg_license
FROM s GROUP BY 1, 2"""

EXPANSION_RETENTION_SQL = f"""WITH {_stage_inputs_cte()}
SELECT is_single_seat, has_expanded, count(*) AS companies, count(*) FILTER (WHERE is_withdrawn) AS withdrawn,
  round(100.0 * count(*) FILTER (WHERE is_withdrawn) / count(*), 1) AS withdrawn_pct,
  count(*) FILTER (WHERE first_payment_date IS NOT NULL) AS ever_paid, round(avg(license_count), 1) AS avg_license,
  round(avg(member_activation_rate) * 100, 1) AS avg_member_activation_pct
FROM s GROUP BY 1, 2"""

EXPANSION_PAYMENT_ORDER_SQL = f"""WITH {_stage_inputs_cte()}
SELECT expanded_before_payment, count(*) AS companies, count(*) FILTER (WHERE is_withdrawn) AS withdrawn,
  round(avg(days_to_first_payment), 0) AS avg_days_to_payment, round(avg(days_to_member_trip), 0) AS avg_days_to_member_trip
FROM s WHERE first_payment_date IS NOT NULL GROUP BY 1"""

SEAT_MATRIX_SQL = f"""WITH {_stage_inputs_cte()}
SELECT CASE WHEN license_count IS NULL THEN 'NULL' WHEN license_count <= 1 THEN '1' WHEN license_count <= 3 THEN '2-3'
            WHEN license_count <= 10 THEN '4-10' ELSE '11+' END AS license_bucket,
  CASE WHEN user_count_total = 0 THEN '0' WHEN user_count_total = 1 THEN '1' WHEN user_count_total <= 3 THEN '2-3'
       ELSE '4+' END AS user_bucket,
  count(*) AS companies, count(*) FILTER (WHERE is_withdrawn) AS withdrawn, count(*) FILTER (WHERE has_expanded) AS expanded,
  count(*) FILTER (WHERE first_payment_date IS NOT NULL) AS ever_paid, round(avg(admin_trip_count), 0) AS avg_admin_trips,
  round(avg(member_trip_count), 0) AS avg_member_trips
FROM s GROUP BY 1, 2"""

SEAT_SEGMENTS_SQL = f"""WITH {_stage_inputs_cte()}
SELECT CASE WHEN is_single_seat THEN 'single_seat' WHEN expansion_stalled THEN 'stalled' WHEN has_expanded THEN 'expanded'
            ELSE 'other' END AS segment,
  count(*) AS companies, count(*) FILTER (WHERE is_withdrawn) AS withdrawn,
  round(100.0 * count(*) FILTER (WHERE is_withdrawn) / count(*), 1) AS withdrawn_pct,
  round(avg(license_count), 1) AS avg_license, round(avg(license_fill_rate) * 100, 1) AS avg_fill_pct
FROM s GROUP BY 1"""

AHA_THRESHOLD_SQL = f"""WITH {_stage_inputs_cte()},
r AS (
  SELECT company_seq, trip_date, row_number() OVER (PARTITION BY company_seq ORDER BY trip_date, start_time NULLS FIRST, trip_id) AS k
  FROM facts WHERE is_countable AND company_seq IS NOT NULL AND trip_date >= DATE '2016-01-01'
),
lags AS (
  SELECT s.is_withdrawn, n.n, CAST(r.trip_date - s.signup_day AS INTEGER) AS d
  FROM s CROSS JOIN (VALUES (1), (3), (5), (10)) n(n) LEFT JOIN r ON r.company_seq = s.company_seq AND r.k = n.n
)
SELECT CAST(n AS INTEGER) AS n, count(*) FILTER (WHERE NOT is_withdrawn) AS alive, count(*) FILTER (WHERE is_withdrawn) AS churned,
  CASE WHEN count(*) FILTER (WHERE NOT is_withdrawn) > 0 THEN round(100.0 * count(*) FILTER (WHERE NOT is_withdrawn AND d <= 30)
       / count(*) FILTER (WHERE NOT is_withdrawn), 1) END AS alive_within_30d_pct,
  CASE WHEN count(*) FILTER (WHERE is_withdrawn) > 0 THEN round(100.0 * count(*) FILTER (WHERE is_withdrawn AND d <= 30)
       / count(*) FILTER (WHERE is_withdrawn), 1) END AS churned_within_30d_pct
FROM lags GROUP BY n"""


ACTIVITY_BY_STATE_SQL = f"""WITH {LOGIN_CTE}, {PAYMENTS_CTE}, {USER_SUMMARY_TAIL}
SELECT c.enabled_state, count(*) AS companies, count(*) FILTER (WHERE coalesce(us.active_count, 0) = 0) AS no_active_user,
  count(*) FILTER (WHERE l.admin_success_count = 0 AND l.app_login_count = 0) AS never_logged_in,
  round(avg(l.days_since_last_login), 0) AS avg_days_since_login
FROM mcompanies c LEFT JOIN logins l USING (company_seq) LEFT JOIN usum us USING (company_seq)
GROUP BY c.enabled_state"""


def user_count_reconcile_sql() -> str:
    from tallyline.plans.accounts_sql import LATEST_CTE, SNAP_CTE

    return f"""WITH {USER_SUMMARY_CTE}, {SNAP_CTE}, {LATEST_CTE}
SELECT c.company_code, us.user_count_total, us.active_count, us.pending_count, us.withdrawn_count,
  l.user_count AS snapshot_user_count, us.user_count_total - l.user_count AS diff_total,
  us.active_count - l.user_count AS diff_active
FROM usum us JOIN mcompanies c USING (company_seq) JOIN latest l ON l.company_code = c.company_code
WHERE us.user_count_total <> l.user_count
ORDER BY abs(us.active_count - l.user_count) DESC, c.company_code LIMIT 50"""


USER_COUNT_RECONCILE_SQL = user_count_reconcile_sql()
