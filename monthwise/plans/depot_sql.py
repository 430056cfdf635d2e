"""Reference SQL (DuckDB dialect) for the depot-line jobs in ``depot.py``."""

from monthwise.plans.supplied_sql import SIMPLE_BACKTEST_BODY, SUMMARY_COLUMNS_SQL

# Depot lines with the parsed day, number and key.
DEPOT_LINES_CTE = r"""
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(Date), '^\d{4}-\d{2}-\d{2}$') THEN CAST(try_strptime(trim(Date), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(Date), '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime(trim(Date), '%d/%m/%Y') AS DATE)
         WHEN regexp_matches(trim(Date), '^\d{1,2}-\d{1,2}-\d{4}$') THEN CAST(try_strptime(trim(Date), '%d-%m-%Y') AS DATE)
    END AS sale_date,
    CASE WHEN regexp_matches(trim(UnitsSold), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
          AND NOT isinf(TRY_CAST(trim(UnitsSold) AS DOUBLE)) THEN TRY_CAST(trim(UnitsSold) AS DOUBLE) END AS units,
    concat_ws('_', coalesce(Channel, 'nan'), coalesce(Chain, 'nan'), coalesce(Depot, 'nan'),
              coalesce(SubCat, 'nan'), coalesce(SKU, 'nan')) AS key
  FROM depot_sales
)
"""

PARSE_SALE_DATES_SQL = DEPOT_LINES_CTE + """
SELECT DISTINCT Date AS raw_date, sale_date, CAST(date_trunc('month', sale_date) AS DATE) AS month
FROM lines WHERE Date IS NOT NULL
"""

COERCE_UNITS_SOLD_SQL = DEPOT_LINES_CTE + "SELECT DISTINCT UnitsSold AS raw_units, units FROM lines"

COMPOSITE_SERIES_KEY_SQL = DEPOT_LINES_CTE + "SELECT DISTINCT Channel, Chain, Depot, SubCat, SKU, key FROM lines"

HIERARCHY_MAP_SQL = DEPOT_LINES_CTE + """
SELECT DISTINCT key, Channel, Chain, Depot, SubCat, SKU FROM lines WHERE sale_date IS NOT NULL
"""

SEEDED_FLAG = "CASE WHEN right(md5('42:' || key), 1) IN ('0', '2', '4', '6', '8', 'a', 'c', 'e') THEN 'Y' ELSE 'N' END"

SEEDED_SEASONAL_FLAGS_SQL = DEPOT_LINES_CTE + f"""
SELECT DISTINCT key, {SEEDED_FLAG} AS seasonal FROM lines WHERE sale_date IS NOT NULL
"""

DEPOT_ROW_QUARANTINE_SQL = DEPOT_LINES_CTE + """
SELECT Date, Channel, Chain, Depot, SubCat, SKU, UnitsSold,
       CASE WHEN sale_date IS NULL THEN 'bad_date' ELSE 'bad_units' END AS reason
FROM lines
WHERE (sale_date IS NULL OR units IS NULL)
  AND Channel IS NOT NULL AND Chain IS NOT NULL AND Depot IS NOT NULL AND SubCat IS NOT NULL AND SKU IS NOT NULL
"""

# The depot panel in the shape of the supplied panel (target column y), so
# the supplied-panel backtest SQL can run on it unchanged.
DEPOT_PANEL_CTE = DEPOT_LINES_CTE + f"""
, monthly AS (
  SELECT key, CAST(date_trunc('month', sale_date) AS DATE) AS date, coalesce(sum(units), 0.0) AS y
  FROM lines WHERE sale_date IS NOT NULL GROUP BY 1, 2
), counted AS (SELECT *, count(*) OVER (PARTITION BY key) AS n FROM monthly)
, panel AS (
  SELECT key, date, y, {SEEDED_FLAG} AS seasonal,
         CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24'
              WHEN n >= 7 THEN '7–12' ELSE '<6' END AS hist_range
  FROM counted
)
"""

PREPARE_DEPOT_PANEL_SQL = DEPOT_PANEL_CTE + "SELECT key, date, y AS unitssold, seasonal, hist_range FROM panel"

DEPOT_SIMPLE_FORECAST_SQL = DEPOT_PANEL_CTE + SIMPLE_BACKTEST_BODY + f"SELECT {SUMMARY_COLUMNS_SQL} FROM summary"

_LEVELS = ["Channel", "Chain", "Depot", "SubCat"]


def _level_sql(n: int) -> str:
    shown = ", ".join(c if k < n else f"CAST(NULL AS VARCHAR) AS {c}" for k, c in enumerate(_LEVELS))
    groups = ", ".join([*_LEVELS[:n], "date"])
    return f"""
SELECT {n} AS level, {shown}, date, sum(actual_value) AS actual_value,
  sum(fcst_best_raw_model_unadjusted) AS fcst_best_raw_model_unadjusted,
  sum(fcst_best_raw_model_adjusted) AS fcst_best_raw_model_adjusted,
  sum(fcst_best_adj_model_adjusted) AS fcst_best_adj_model_adjusted, count(*) AS n_keys
FROM summary JOIN placed USING (key) GROUP BY {groups}"""


# A key's parts are the smallest whole set that forms it, NULL before any text.
DEPOT_HIERARCHY_TOTALS_SQL = DEPOT_PANEL_CTE + SIMPLE_BACKTEST_BODY + """
, placed AS (
  SELECT key, Channel, Chain, Depot, SubCat FROM lines WHERE sale_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY Channel NULLS FIRST, Chain NULLS FIRST, Depot NULLS FIRST,
                                                       SubCat NULLS FIRST, SKU NULLS FIRST) = 1
)
""" + "\nUNION ALL".join(_level_sql(n) for n in range(5))
