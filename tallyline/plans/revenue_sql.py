"""Reference SQL (DuckDB) for the billing queries."""

from __future__ import annotations

from tallyline.plans.source_sql import PAYMENT_LEDGER_SQL, PAYMENTS_CTE, PLAN_NAME, merged_cte

SCHEDULE_COLUMNS = ("schedule_id", "company_seq", "amount", "plan_level", "license_count", "product_type", "pay_cycle", "status", "error_message",
                    "pay_date", "created_at", "updated_at")
SCHEDULES_CTE = merged_cte("mschedules", "pay_schedules", "schedule_id", SCHEDULE_COLUMNS)

BILLING_LEDGER_SQL = f"""WITH ledger AS ({PAYMENT_LEDGER_SQL}), {PAYMENTS_CTE}, {SCHEDULES_CTE}
SELECT 'payment' AS source, payment_id::VARCHAR AS event_id, l.company_seq, event_date, attempt_type, result, plan_name, l.license_count, p.amount,
  net_amount, NULL AS pay_cycle, NULL AS product_type, NULL AS error_message
FROM ledger l JOIN mpayments p USING (payment_id)
UNION ALL
SELECT 'schedule', schedule_id::VARCHAR, company_seq, pay_date::DATE, 'renewal',
  CASE status WHEN 'R' THEN 'reserved' WHEN 'Y' THEN 'success' WHEN 'C' THEN 'cancel' WHEN 'E' THEN 'fail' END, {PLAN_NAME}, license_count, amount,
  CASE WHEN status = 'Y' THEN amount ELSE 0 END, pay_cycle, product_type, error_message
FROM mschedules"""

RECURRING_REVENUE_SQL = f"""WITH ledger AS ({PAYMENT_LEDGER_SQL}), {PAYMENTS_CTE},
k AS (
  SELECT l.company_seq, net_amount, contract_begin_date AS b, contract_end_date AS e, term_month, created_at
  FROM ledger l JOIN mpayments p USING (payment_id)
  WHERE result = 'success' AND l.company_seq IS NOT NULL AND contract_begin_date IS NOT NULL AND contract_end_date IS NOT NULL AND term_month > 0
),
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', (SELECT min(b) FROM k)), date_trunc('month', (SELECT max(created_at) FROM k)),
                                             INTERVAL 1 MONTH))) AS month_end),
p AS (
  SELECT company_seq, month_end, sum(round(net_amount::DECIMAL(18, 4) / term_month)) AS a
  FROM m JOIN k ON b <= month_end AND month_end <= e GROUP BY ALL HAVING a <> 0
),
g AS (
  SELECT c.company_seq, m.month_end, coalesce(a, 0) AS a, lag(coalesce(a, 0), 1, 0) OVER w AS before,
    coalesce(count(a) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM (SELECT DISTINCT company_seq FROM k) c CROSS JOIN m LEFT JOIN p USING (company_seq, month_end)
  WINDOW w AS (PARTITION BY c.company_seq ORDER BY m.month_end)
)
SELECT month_end, count(*) FILTER (WHERE a <> 0) AS companies, sum(a)::BIGINT AS revenue,
  coalesce(sum(a) FILTER (WHERE earlier = 0), 0)::BIGINT AS new_revenue,
  coalesce(sum(a) FILTER (WHERE earlier > 0 AND before = 0), 0)::BIGINT AS returned_revenue,
  coalesce(sum(a - before) FILTER (WHERE a <> 0 AND before <> 0 AND a > before), 0)::BIGINT AS expansion,
  coalesce(sum(before - a) FILTER (WHERE a <> 0 AND before <> 0 AND a < before), 0)::BIGINT AS contraction,
  coalesce(sum(before) FILTER (WHERE a = 0), 0)::BIGINT AS lost_revenue
FROM g GROUP BY month_end"""
