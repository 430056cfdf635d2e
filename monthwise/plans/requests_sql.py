"""Reference SQL (DuckDB dialect) for the request jobs in ``requests.py``."""

from monthwise.plans.supplied_sql import SCOPED_BACKTEST_BODY, SUMMARY_COLUMNS_SQL

_CUTOFF = r"""CASE WHEN regexp_matches(trim({c}), '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE)
       WHEN regexp_matches(trim({c}), '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END"""

# Requests with their key parts, parsed cutoffs, the named source's
# columns and the first failed check.
CHECKED_REQUESTS_CTE = r"""
WITH req AS (
  SELECT *,
    list_filter(list_transform(regexp_split_to_array(regexp_replace(coalesce(key_cols, ''), '(\s)[xX](\s)', '\1,\2', 'g'), '[,+|;]'),
                               lambda p: trim(p)), lambda p: p <> '') AS parts,
    """ + _CUTOFF.format(c="validation_cutoff") + """ AS vc,
    """ + _CUTOFF.format(c="test_cutoff") + """ AS tc,
    """ + _CUTOFF.format(c="forecast_cutoff") + """ AS fc,
    CASE source_table
      WHEN 'depot_sales' THEN ['date', 'channel', 'chain', 'depot', 'subcat', 'sku', 'unitssold']
      WHEN 'node_sales' THEN ['date', 'platform', 'business_unit', 'small_c', 'brand', 'basepack', 'sales_actual', 'node', 'loaded_at']
      WHEN 'monthly_panel' THEN ['key', 'seasonal', 'date', 'y', 'hist_range'] END AS cols
  FROM forecast_requests
), checked AS (
  SELECT *,
    CASE WHEN cols IS NULL THEN 'unknown_source'
         WHEN NOT coalesce(list_contains(cols, lower(trim(target_col))), false) THEN 'missing_target'
         WHEN NOT coalesce(list_contains(cols, lower(trim(date_col))), false) THEN 'missing_date'
         WHEN len(parts) = 0 OR NOT list_bool_and(list_transform(parts, lambda p: list_contains(cols, lower(p))))
           THEN 'missing_key_column'
         WHEN vc IS NULL OR tc IS NULL OR fc IS NULL OR day(vc) <> 1 OR day(tc) <> 1 OR day(fc) <> 1 THEN 'bad_cutoff'
         WHEN NOT (vc < tc AND tc < fc) THEN 'cutoff_order'
         WHEN horizon IS NULL OR horizon < 1 THEN 'bad_horizon' END AS reason
  FROM req
)
"""

VALIDATE_FORECAST_REQUESTS_SQL = CHECKED_REQUESTS_CTE + """
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM checked
"""

KEY_SPEC_COMPONENTS_SQL = CHECKED_REQUESTS_CTE + """
SELECT request_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS component
FROM checked WHERE len(parts) > 0
"""

_DAY_ISO = r"CASE WHEN regexp_matches(trim({t}), '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN CAST(try_strptime(trim({t}), '%Y-%m-%d') AS DATE) END"
_DAY_ANY = r"""CASE WHEN regexp_matches(trim({t}), '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN CAST(try_strptime(trim({t}), '%Y-%m-%d') AS DATE)
     WHEN regexp_matches(trim({t}), '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime(trim({t}), '%d/%m/%Y') AS DATE)
     WHEN regexp_matches(trim({t}), '^\d{{1,2}}-\d{{1,2}}-\d{{4}}$') THEN CAST(try_strptime(trim({t}), '%d-%m-%Y') AS DATE) END"""

_KEY = ("CASE WHEN len(r.parts) = 1 THEN s.m[lower(r.parts[1])] "
        "ELSE array_to_string(list_transform(r.parts, lambda p: coalesce(s.m[lower(p)], 'nan')), '_') END")

# Every accepted request's (key, month) pairs, read from its source with
# its own key and date columns.
REQUEST_MONTHS_CTE = CHECKED_REQUESTS_CTE + """
, ok AS (SELECT * FROM checked WHERE reason IS NULL)
, depot AS (SELECT map_from_entries([('date', Date), ('channel', Channel), ('chain', Chain), ('depot', Depot),
                                     ('subcat', SubCat), ('sku', SKU), ('unitssold', UnitsSold)]) AS m FROM depot_sales)
, node AS (SELECT map_from_entries([('date', date), ('platform', Platform), ('business_unit', business_unit),
                                    ('small_c', small_c), ('brand', brand), ('basepack', CAST(basepack AS VARCHAR)),
                                    ('sales_actual', CAST(sales_actual AS VARCHAR)), ('node', Node),
                                    ('loaded_at', CAST(loaded_at AS VARCHAR))]) AS m FROM node_sales)
, upl AS (SELECT map_from_entries([('key', key), ('seasonal', seasonal), ('date', CAST(date AS VARCHAR)),
                                   ('y', CAST(y AS VARCHAR)), ('hist_range', hist_range)]) AS m FROM monthly_panel)
, months AS (
  SELECT r.request_id, """ + _KEY + """ AS key,
         date_trunc('month', """ + _DAY_ANY.format(t="s.m[lower(trim(r.date_col))]") + """) AS month
  FROM ok r JOIN depot s ON r.source_table = 'depot_sales'
  UNION ALL
  SELECT r.request_id, """ + _KEY + """,
         date_trunc('month', """ + _DAY_ISO.format(t="s.m[lower(trim(r.date_col))]") + """)
  FROM ok r JOIN node s ON r.source_table = 'node_sales'
  UNION ALL
  SELECT r.request_id, """ + _KEY + """,
         date_trunc('month', """ + _DAY_ISO.format(t="s.m[lower(trim(r.date_col))]") + """)
  FROM ok r JOIN upl s ON r.source_table = 'monthly_panel'
)
, keys AS (
  SELECT request_id, key, min(month) AS first_month, count(DISTINCT month) AS n
  FROM months WHERE key IS NOT NULL AND month IS NOT NULL GROUP BY request_id, key
)
, labelled AS (
  SELECT *, CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24'
                 WHEN n >= 7 THEN '7–12' ELSE '<6' END AS hist_range FROM keys
)
, qualified AS (
  SELECT l.request_id, l.key FROM labelled l JOIN ok r USING (request_id)
  WHERE l.first_month <= r.fc
    AND (r.hist_filter IS NULL OR l.hist_range = r.hist_filter)
    AND (r.debug_keys IS NULL OR len(r.debug_keys) = 0 OR list_contains(r.debug_keys, l.key))
)
"""

REQUEST_SERIES_METERING_SQL = REQUEST_MONTHS_CTE + """
SELECT r.request_id, r.user_name, count(q.key) AS series
FROM ok r LEFT JOIN qualified q USING (request_id)
GROUP BY r.request_id, r.user_name
"""

_LABEL = ("CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24' "
          "WHEN n >= 7 THEN '7–12' ELSE '<6' END")


_FLAG = "CASE WHEN starts_with(trim(upper(coalesce({flag}, 'NA'))), 'Y') THEN 'Y' ELSE 'N' END"

# Each source's rows as a map of its columns' texts, its date parser and its numbers.
_SERVED = {
    "depot_sales": ("""map_from_entries([('date', Date), ('channel', Channel), ('chain', Chain), ('depot', Depot), ('subcat', SubCat),
                                    ('sku', SKU), ('unitssold', UnitsSold)])""", _DAY_ANY,
                    r"""CASE WHEN regexp_matches(trim({v}), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim({v}) AS DOUBLE) END""",
                    "r.seasonal_default"),
    "node_sales": ("""map_from_entries([('date', date), ('platform', Platform), ('business_unit', business_unit), ('small_c', small_c), ('brand', brand),
                                   ('basepack', CAST(basepack AS VARCHAR)), ('sales_actual', CAST(sales_actual AS VARCHAR)), ('node', Node),
                                   ('loaded_at', CAST(loaded_at AS VARCHAR))])""", _DAY_ISO, "TRY_CAST({v} AS DOUBLE)", "r.seasonal_default"),
    "monthly_panel": ("""map_from_entries([('key', key), ('seasonal', seasonal), ('date', CAST(date AS VARCHAR)), ('y', CAST(y AS VARCHAR)),
                                      ('hist_range', hist_range)])""", _DAY_ISO, "TRY_CAST({v} AS DOUBLE)", "coalesce(s.m['seasonal'], r.seasonal_default)"),
}


def served_requests_sql(sources: list[str]) -> str:
    """Summary rows of every accepted request on the given sources."""
    parts = []
    for source in sources:
        texts, day, number, flag = _SERVED[source]
        parts.append(f"""
  SELECT r.request_id AS sc, {_KEY} AS key, CAST(date_trunc('month', {day.format(t="s.m[lower(trim(r.date_col))]")}) AS DATE) AS date,
         {number.format(v="s.m[lower(trim(r.target_col))]")} AS v, {_FLAG.format(flag=flag)} AS flag
  FROM ok r JOIN (SELECT {texts} AS m FROM {source}) s ON r.source_table = '{source}'""")
    named = ", ".join(f"'{s}'" for s in sources)
    return CHECKED_REQUESTS_CTE + f"""
, ok AS (SELECT * FROM checked WHERE reason IS NULL AND source_table IN ({named}))
, req_rows AS (""" + "\n  UNION ALL".join(parts) + """
)
, req_monthly AS (
  SELECT sc, key, date, min(flag) AS flag,
         coalesce(sum(CASE WHEN lower(CAST(v AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE v END), 0.0) AS y
  FROM req_rows WHERE key IS NOT NULL AND date IS NOT NULL GROUP BY sc, key, date
)
, req_counted AS (
  SELECT *, count(*) OVER (PARTITION BY sc, key) AS n, min(date) OVER (PARTITION BY sc, key) AS first_seen,
         min(flag) OVER (PARTITION BY sc, key) AS seasonal
  FROM req_monthly
)
, spanel AS (
  SELECT c.sc, c.key, c.date, c.y, c.seasonal, """ + _LABEL + """ AS hist_range
  FROM req_counted c JOIN ok r ON r.request_id = c.sc
  WHERE c.first_seen <= r.fc
    AND (r.hist_filter IS NULL OR """ + _LABEL + """ = r.hist_filter)
    AND (r.debug_keys IS NULL OR len(r.debug_keys) = 0 OR list_contains(r.debug_keys, c.key))
)
, runs AS (SELECT request_id AS sc, vc, tc, fc, horizon AS h FROM ok)
""" + SCOPED_BACKTEST_BODY + f"SELECT sc AS request_id, {SUMMARY_COLUMNS_SQL} FROM summary"


NODE_SIMPLE_REQUEST_SQL = served_requests_sql(["node_sales"])

SERVE_REQUEST_QUEUE_SQL = served_requests_sql(list(_SERVED))
