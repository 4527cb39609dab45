"""Reference SQL (DuckDB) for the reports in ``demand_reports``."""

from __future__ import annotations

from tabforge.plans.blend import BLEND_SQL
from tabforge.plans.retail import CLEAN_SALES_SQL, PRICE_REPAIR_SQL

_STEP = "SELECT date_block_num, {step} AS step, '{name}' AS name, item_price AS p, {quantity} AS q FROM {source}"
_KNOWN = """
  SELECT s.* FROM ({lines}) s JOIN products i ON s.item_id = i.item_id
  JOIN product_categories c ON i.item_category_id = c.item_category_id JOIN outlets o ON s.shop_id = o.shop_id
"""

CLEANING_AUDIT_SQL = (
    "WITH joined AS (" + _KNOWN.format(lines="SELECT * FROM daily_sales") + "),\n"
    "repaired AS (" + _KNOWN.format(lines=PRICE_REPAIR_SQL) + "),\n"
    "l AS (\n"
    + "\nUNION ALL ".join([
        _STEP.format(step=0, name="delivered", quantity="item_cnt_day", source="daily_sales"),
        _STEP.format(step=1, name="joined", quantity="item_cnt_day", source="joined"),
        _STEP.format(step=2, name="price_repaired", quantity="item_cnt_day", source="repaired"),
        _STEP.format(step=3, name="quantity_floored", quantity="greatest(item_cnt_day, 0)", source="repaired"),
        _STEP.format(step=4, name="price_trimmed", quantity="greatest(item_cnt_day, 0)",
                     source="repaired WHERE item_price < 100000"),
        _STEP.format(step=5, name="quantity_trimmed", quantity="greatest(item_cnt_day, 0)",
                     source="repaired WHERE item_price < 100000 AND item_cnt_day < 1000"),
    ])
    + """),
names AS (SELECT DISTINCT step, name FROM l),
months AS (SELECT DISTINCT date_block_num FROM daily_sales)
SELECT m.date_block_num, n.step, n.name, COUNT(l.q) AS lines, COALESCE(SUM(l.q), 0) AS units,
       COALESCE(SUM(CAST(l.p AS DECIMAL(18,2)) * CAST(l.q AS DECIMAL(10,0))), 0) AS revenue
FROM months m CROSS JOIN names n LEFT JOIN l ON l.date_block_num = m.date_block_num AND l.step = n.step
GROUP BY ALL
"""
)

FORECAST_REVENUE_OUTLOOK_SQL = (
    "WITH clean_lines AS (" + CLEAN_SALES_SQL + "),\nforecasts AS (" + BLEND_SQL + """),
prices AS (
  SELECT item_id, AVG(item_price) AS price FROM clean_lines l
  WHERE date_block_num = (SELECT MAX(date_block_num) FROM clean_lines x WHERE x.item_id = l.item_id)
  GROUP BY item_id
)
SELECT r.shop_id, p.item_category_id, COUNT(*) AS requests, COALESCE(SUM(f.item_cnt_month), 0) AS units,
       COALESCE(SUM(f.item_cnt_month * prices.price), 0) AS revenue,
       COALESCE(SUM(f.item_cnt_month) FILTER (WHERE prices.price IS NULL), 0) AS unpriced_units
FROM forecast_requests r LEFT JOIN forecasts f ON r.ID = f.ID
LEFT JOIN products p ON r.item_id = p.item_id LEFT JOIN prices ON r.item_id = prices.item_id
GROUP BY r.shop_id, p.item_category_id
"""
)

OUTLET_ITEM_SEASONALITY_SQL = (
    "WITH clean_lines AS (" + CLEAN_SALES_SQL + "),\nforecasts AS (" + BLEND_SQL + """),
categories AS (SELECT DISTINCT item_category_id FROM clean_lines),
u AS (
  SELECT c.item_category_id, t.t, COALESCE(SUM(l.item_cnt_day), 0) AS units
  FROM categories c CROSS JOIN range(34) t(t)
  LEFT JOIN clean_lines l ON l.item_category_id = c.item_category_id AND l.date_block_num = t.t GROUP BY ALL
),
ratios AS (
  SELECT a.item_category_id, a.t, a.units / (SUM(b.units * CASE WHEN abs(a.t - b.t) = 6 THEN 0.5 ELSE 1 END) / 12) AS r
  FROM u a JOIN u b ON a.item_category_id = b.item_category_id AND abs(a.t - b.t) <= 6
  WHERE a.t BETWEEN 6 AND 27 GROUP BY a.item_category_id, a.t, a.units
  HAVING SUM(b.units * CASE WHEN abs(a.t - b.t) = 6 THEN 0.5 ELSE 1 END) > 0
),
past AS (
  SELECT shop_id, item_id, SUM(item_cnt_day) AS units FROM clean_lines
  WHERE date_block_num BETWEEN 22 AND 33 GROUP BY shop_id, item_id
),
levels AS (
  SELECT p.item_category_id, SUM(f.item_cnt_month) / NULLIF(SUM(past.units) / 12, 0) AS forecast_index
  FROM forecast_requests r JOIN products p ON r.item_id = p.item_id LEFT JOIN forecasts f ON r.ID = f.ID
  LEFT JOIN past ON past.shop_id = r.shop_id AND past.item_id = r.item_id GROUP BY p.item_category_id
)
SELECT c.item_category_id, CAST(m.m AS INT) AS month_of_year, AVG(r.r) AS seasonal_index,
       CAST(COUNT(r.r) AS INT) AS months, ANY_VALUE(levels.forecast_index) AS forecast_index
FROM categories c CROSS JOIN range(1, 13) m(m)
LEFT JOIN ratios r ON r.item_category_id = c.item_category_id AND r.t % 12 + 1 = m.m
LEFT JOIN levels ON levels.item_category_id = c.item_category_id
GROUP BY c.item_category_id, m.m
"""
)
