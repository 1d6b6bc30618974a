"""Reference SQL (DuckDB) for the search-traffic reports."""

from __future__ import annotations

SEARCH_PAGE_DAILY_SQL = """SELECT data_date, url, country, device, sum(clicks) AS clicks, sum(impressions) AS impressions,
  CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
  CASE WHEN sum(impressions) <> 0 THEN sum(sum_position) / sum(impressions) END AS avg_position
FROM search_stats GROUP BY 1, 2, 3, 4"""

MONTHLY_CTE = """m AS (
  SELECT strftime(data_date, '%Y-%m') AS ym, sum(clicks) AS clicks, sum(impressions) AS impressions,
    CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr,
    CASE WHEN sum(impressions) <> 0 THEN sum(sum_position) / sum(impressions) END AS avg_position_weighted
  FROM search_stats GROUP BY 1
)"""

SEARCH_MONTHLY_SQL = f"WITH {MONTHLY_CTE}\nSELECT * FROM m"

YOY_CTE = f"""{MONTHLY_CTE},
y AS (
  SELECT c.ym, CAST(substr(c.ym, 1, 4) AS INTEGER) AS yr, CAST(substr(c.ym, 6, 2) AS INTEGER) AS mo,
    c.clicks, p.clicks AS clicks_prev_year,
    CASE WHEN p.clicks <> 0 THEN (c.clicks - p.clicks) / p.clicks END AS clicks_yoy,
    c.impressions, p.impressions AS impressions_prev_year,
    CASE WHEN p.impressions <> 0 THEN (c.impressions - p.impressions) / p.impressions END AS impressions_yoy,
    c.ctr, p.ctr AS ctr_prev_year, c.ctr - p.ctr AS ctr_delta
  FROM m c LEFT JOIN m p
    ON CAST(substr(p.ym, 1, 4) AS INTEGER) = CAST(substr(c.ym, 1, 4) AS INTEGER) - 1 AND substr(p.ym, 6, 2) = substr(c.ym, 6, 2)
)"""

SEARCH_YEAR_OVER_YEAR_SQL = f"WITH {YOY_CTE}\nSELECT * FROM y"

SEARCH_DASHBOARD_SQL = f"""WITH {YOY_CTE},
d AS ({SEARCH_PAGE_DAILY_SQL})
SELECT d.data_date, strftime(d.data_date, '%Y-%m') AS ym, d.url, d.country, d.device, d.clicks, d.impressions, d.ctr,
  d.avg_position, y.clicks_prev_year, y.impressions_prev_year, y.clicks_yoy, y.impressions_yoy, y.ctr_prev_year, y.ctr_delta
FROM d LEFT JOIN y ON y.ym = strftime(d.data_date, '%Y-%m')"""
