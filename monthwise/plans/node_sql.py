"""Reference SQL (DuckDB dialect) for the node-sales jobs in ``node.py``."""

from monthwise.plans.supplied_sql import SIMPLE_BACKTEST_BODY, SUMMARY_COLUMNS_SQL

_NODE_MONTHS = r"""
  SELECT Node AS key,
    CAST(date_trunc('month', CASE WHEN regexp_matches(trim(date), '^\d{4}-\d{2}-\d{2}$')
                                  THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS DATE) AS date,
    CASE WHEN lower(CAST(sales_actual AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE sales_actual END AS v, loaded_at
  FROM node_sales
"""

PREPARE_NODE_PANEL_SQL = f"""
WITH rows AS ({_NODE_MONTHS}),
monthly AS (
  SELECT key, date, coalesce(sum(v), 0.0) AS sales_actual FROM rows
  WHERE key IS NOT NULL AND date IS NOT NULL GROUP BY key, date
), counted AS (SELECT *, count(*) OVER (PARTITION BY key) AS n FROM monthly)
SELECT key, date, sales_actual, 'N' AS seasonal,
       CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24'
            WHEN n >= 7 THEN '7–12' ELSE '<6' END AS hist_range
FROM counted
"""

STREAMING_NODE_MONTHLY_SQL = f"""
WITH rows AS ({_NODE_MONTHS})
SELECT key, date, coalesce(sum(v), 0.0) AS sales_actual, count(*) AS n_rows, max(loaded_at) AS last_loaded_at
FROM rows WHERE key IS NOT NULL AND date IS NOT NULL GROUP BY key, date
"""

_NODE_PANEL = """
{name}_monthly AS (
  SELECT key, date, coalesce(sum(v), 0.0) AS y FROM sales
  WHERE key IS NOT NULL AND date IS NOT NULL AND {seen} GROUP BY key, date
), {name} AS (
  SELECT key, date, y, 'N' AS seasonal,
         CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24'
              WHEN n >= 7 THEN '7–12' ELSE '<6' END AS hist_range
  FROM (SELECT *, count(*) OVER (PARTITION BY key) AS n FROM {name}_monthly)
)
"""

_FIRST_RUN = "loaded_at < TIMESTAMP '2025-02-15'"

# Both runs in full; only the nodes with new rows can differ.
NODE_FORECAST_REFRESH_SQL = (
    f"WITH later AS (WITH sales AS ({_NODE_MONTHS}), " + _NODE_PANEL.format(name="panel", seen="true") + SIMPLE_BACKTEST_BODY + f"SELECT {SUMMARY_COLUMNS_SQL} FROM summary)"
    f", earlier AS (WITH sales AS ({_NODE_MONTHS}), " + _NODE_PANEL.format(name="panel", seen=_FIRST_RUN) + SIMPLE_BACKTEST_BODY + "SELECT key, date, fcst_best_adj_model_adjusted AS previous_forecast FROM summary)"
    f", changed AS (SELECT DISTINCT key FROM ({_NODE_MONTHS}) WHERE date IS NOT NULL AND NOT {_FIRST_RUN})"
    " SELECT l.*, e.previous_forecast, c.key IS NOT NULL AS refreshed FROM later l LEFT JOIN earlier e ON e.key = l.key AND e.date = l.date LEFT JOIN changed c ON c.key = l.key"
)
