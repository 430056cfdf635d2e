"""Reference SQL (DuckDB dialect) for the supplied-panel jobs.

Each constant states, in plain joins and filters over the raw
``monthly_panel`` table, what the matching job in ``supplied.py`` returns
for the standard run (cutoffs 2024-06-01, 2024-09-01, 2024-12-01, horizon
3). Tests run both and compare; nothing in the library executes these.
"""

# The prepared panel: one row per (key, month), Y/N flag, history range.
PREPARED_PANEL_CTE = """
WITH raw AS (
  SELECT key, CAST(date_trunc('month', date) AS DATE) AS date,
         CASE WHEN lower(CAST(y AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE y END AS y,
         CASE WHEN starts_with(trim(upper(coalesce(seasonal, 'NA'))), 'Y') THEN 'Y' ELSE 'N' END AS flag
  FROM monthly_panel WHERE key IS NOT NULL AND date IS NOT NULL
), monthly AS (
  SELECT key, date, coalesce(sum(y), 0.0) AS y, min(flag) AS flag FROM raw GROUP BY key, date
), counted AS (
  SELECT *, min(flag) OVER (PARTITION BY key) AS seasonal, count(*) OVER (PARTITION BY key) AS n FROM monthly
), panel AS (
  SELECT key, date, y, seasonal,
         CASE WHEN n >= 36 THEN '36+' WHEN n >= 25 THEN '25–36' WHEN n >= 13 THEN '13–24'
              WHEN n >= 7 THEN '7–12' ELSE '<6' END AS hist_range
  FROM counted
)
"""

PREPARED_PANEL_SQL = PREPARED_PANEL_CTE + "SELECT key, date, y, seasonal, hist_range FROM panel"

HISTORY_RANGE_LABELS_SQL = PREPARED_PANEL_CTE + """
SELECT key, count(*) AS n_months, min(hist_range) AS hist_range,
       CASE WHEN min(hist_range) IN ('36+', '25–36') THEN '24+' ELSE min(hist_range) END AS bucket
FROM panel GROUP BY key
"""

SERIES_IN_RANGE_13_24_SQL = PREPARED_PANEL_CTE + "SELECT * FROM panel WHERE hist_range = '13–24'"

ZERO_FILLED_TO_VALIDATION_SQL = """
SELECT key, date, y,
       CASE WHEN date <= DATE '2024-06-01' AND (y IS NULL OR lower(CAST(y AS VARCHAR)) LIKE '%nan%') THEN 0.0 ELSE y END AS y_filled
FROM monthly_panel WHERE key IS NOT NULL AND date IS NOT NULL
"""

GAP_FILLED_TO_VALIDATION_SQL = PREPARED_PANEL_CTE + """
, firsts AS (SELECT key, min(date) AS first_month FROM panel GROUP BY key)
, grid AS (
  SELECT key, CAST(unnest(generate_series(first_month, DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS date
  FROM firsts WHERE first_month <= DATE '2024-06-01'
)
SELECT g.key, g.date, coalesce(p.y, 0.0) AS y, p.key IS NULL AS filled
FROM grid g LEFT JOIN panel p ON p.key = g.key AND p.date = g.date
UNION ALL
SELECT key, date, y, false FROM panel WHERE date > DATE '2024-06-01'
"""

PERIOD_LABELS_SQL = PREPARED_PANEL_CTE + """
SELECT key, date,
  CASE WHEN date <= DATE '2024-06-01' THEN 'train' WHEN date <= DATE '2024-09-01' THEN 'validation'
       WHEN date <= DATE '2024-12-01' THEN 'testing' ELSE 'forecasting' END AS period,
  CASE WHEN date <= DATE '2024-06-01' THEN NULL WHEN date <= DATE '2024-09-01' THEN DATE '2024-06-01'
       WHEN date <= DATE '2024-12-01' THEN DATE '2024-09-01' ELSE DATE '2024-12-01' END AS origin
FROM panel WHERE date <= DATE '2025-03-01'
"""

OUTPUT_CALENDAR_SQL = PREPARED_PANEL_CTE + """
, firsts AS (SELECT key, min(date) AS first_month FROM panel GROUP BY key)
, grid AS (
  SELECT key, CAST(unnest(generate_series(first_month, DATE '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS date
  FROM firsts
)
SELECT g.key, g.date, p.y AS actual_value FROM grid g LEFT JOIN panel p ON p.key = g.key AND p.date = g.date
"""

PANEL_PROFILE_SQL = PREPARED_PANEL_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT key) AS n_keys, count(DISTINCT date) AS n_months,
       min(date) AS first_month, max(date) AS last_month FROM panel
"""

HISTORY_RANGE_MIX_SQL = PREPARED_PANEL_CTE + """
SELECT seasonal, hist_range, CASE WHEN hist_range IN ('36+', '25–36') THEN '24+' ELSE hist_range END AS bucket,
       count(DISTINCT key) AS n_keys, count(*) AS n_rows
FROM panel GROUP BY seasonal, hist_range
"""

STALE_HIST_RANGE_SQL = PREPARED_PANEL_CTE + """
SELECT DISTINCT r.key, r.hist_range AS supplied, p.hist_range AS computed
FROM monthly_panel r JOIN (SELECT DISTINCT key, hist_range FROM panel) p ON p.key = r.key
WHERE r.key IS NOT NULL AND r.date IS NOT NULL AND r.hist_range IS NOT NULL AND r.hist_range <> p.hist_range
"""

MODEL_ROUTING_SQL = PREPARED_PANEL_CTE + """
, keys AS (
  SELECT DISTINCT key, seasonal, CASE WHEN hist_range IN ('36+', '25–36') THEN '24+' ELSE hist_range END AS bucket
  FROM panel
)
SELECT DISTINCT k.key, k.seasonal, k.bucket, r.model, CAST(r.priority AS INTEGER) AS priority
FROM keys k JOIN route_rules r ON r.seasonal = k.seasonal AND r.bucket = k.bucket
"""

_FLAG_NOTE = "CASE WHEN starts_with(trim(upper(coalesce(flag, 'NA'))), 'Y') THEN 'Y' ELSE 'N' END"

SERIES_SEASONAL_FLAGS_SQL = f"""
SELECT series_key, min({_FLAG_NOTE}) AS seasonal, count(*) AS n_notes FROM series_flags GROUP BY series_key
"""

LATEST_SEASONAL_FLAGS_CTE = f"""
WITH latest AS (
  SELECT series_key, min({_FLAG_NOTE}) AS seasonal, noted_at
  FROM series_flags s
  WHERE noted_at = (SELECT max(noted_at) FROM series_flags t WHERE t.series_key = s.series_key)
  GROUP BY series_key, noted_at
)
"""

LATEST_SEASONAL_FLAGS_SQL = LATEST_SEASONAL_FLAGS_CTE + "SELECT series_key, seasonal, noted_at FROM latest"

PANEL_WITH_LATEST_FLAGS_SQL = PREPARED_PANEL_CTE.replace("WITH raw AS", LATEST_SEASONAL_FLAGS_CTE + ", raw AS") + """
SELECT p.key, p.date, p.y, coalesce(l.seasonal, p.seasonal) AS seasonal, p.hist_range,
       CASE WHEN l.series_key IS NULL THEN 'panel' ELSE 'note' END AS flag_source
FROM panel p LEFT JOIN latest l ON l.series_key = p.key
"""

LAG_FEATURES_SQL = PREPARED_PANEL_CTE + """
SELECT key, date, y,
  lag(y, 1) OVER w AS lag1, lag(y, 2) OVER w AS lag2, lag(y, 3) OVER w AS lag3
FROM panel WINDOW w AS (PARTITION BY key ORDER BY date)
"""

ROLLING_FEATURES_SQL = PREPARED_PANEL_CTE + """
SELECT key, date,
  CASE WHEN count(y) OVER w3 = 3 THEN avg(y) OVER w3 END AS rolling_mean_3m,
  CASE WHEN count(y) OVER w6 = 6 THEN avg(y) OVER w6 END AS rolling_mean_6m,
  CASE WHEN count(y) OVER w3 = 3 THEN stddev_samp(y) OVER w3 END AS rolling_std_3m
FROM panel
WINDOW w3 AS (PARTITION BY key ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (PARTITION BY key ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

CALENDAR_FEATURES_SQL = PREPARED_PANEL_CTE + """
SELECT key, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN month(date) IN (3, 6, 9, 12) THEN 1 ELSE 0 END AS month_end_flag
FROM panel
"""

LEAD_TARGETS_SQL = PREPARED_PANEL_CTE + """
SELECT key, date, target_h1, target_h2, target_h3 FROM (
  SELECT key, date, lead(y, 1) OVER w AS target_h1, lead(y, 2) OVER w AS target_h2, lead(y, 3) OVER w AS target_h3,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY key) AS n
  FROM panel WINDOW w AS (PARTITION BY key ORDER BY date)
) WHERE rn + 3 <= n
"""

MONTHLY_SHARE_PROFILE_SQL = PREPARED_PANEL_CTE + """
, t AS (SELECT key, year(date) AS yr, CAST(month(date) AS INTEGER) AS month, y FROM panel WHERE date <= DATE '2024-06-01')
, s AS (SELECT key, month, CASE WHEN sum(y) OVER (PARTITION BY key, yr) > 0
                                THEN y / sum(y) OVER (PARTITION BY key, yr) ELSE 0.0 END AS share FROM t)
, m AS (SELECT key, month, avg(share) AS r FROM s GROUP BY key, month)
, grid AS (SELECT DISTINCT t.key, g.month FROM t CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month) g)
SELECT grid.key, grid.month, coalesce(m.r, 1.0 / 12) AS avg_monthly_ratio
FROM grid LEFT JOIN m ON m.key = grid.key AND m.month = grid.month
"""

POSITIVE_SALES_PROFILE_SQL = PREPARED_PANEL_CTE + """
, t AS (SELECT key, CAST(month(date) AS INTEGER) AS month, y FROM panel WHERE date <= DATE '2024-06-01')
, m AS (SELECT key, month, avg(y) AS mean_y FROM t WHERE y > 0 GROUP BY key, month)
, r AS (SELECT key, month, mean_y / sum(mean_y) OVER (PARTITION BY key) AS ratio FROM m)
, grid AS (SELECT DISTINCT t.key, g.month FROM t CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month) g)
SELECT grid.key, grid.month, coalesce(r.ratio, 1.0 / 12) AS ratio
FROM grid LEFT JOIN r ON r.key = grid.key AND r.month = grid.month
"""

EXOG_MONTH_FEATURES_SQL = PREPARED_PANEL_CTE + """
, e AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS date,
    avg(CASE WHEN lower(CAST(promo_depth AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE promo_depth END) AS promo_depth,
    avg(CASE WHEN lower(CAST(price_index AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE price_index END) AS price_index,
    avg(holiday_days) AS holiday_days,
    avg(CASE WHEN lower(CAST(temperature_c AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE temperature_c END) AS temperature_c
  FROM exog_monthly GROUP BY 1
)
SELECT p.key, p.date, p.y, e.promo_depth, e.price_index, e.holiday_days, e.temperature_c
FROM panel p LEFT JOIN e ON e.date = p.date
"""

MOVING_AVERAGE_TREND_SQL = PREPARED_PANEL_CTE + """
, span AS (SELECT key, min(date) AS f, max(date) AS l FROM panel WHERE date <= DATE '2024-12-01' GROUP BY key)
, grid AS (SELECT key, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS date FROM span)
SELECT g.key, g.date, avg(p.y) AS ma9
FROM grid g LEFT JOIN panel p ON p.key = g.key AND p.date <= g.date AND p.date >= g.date - INTERVAL 8 MONTH
GROUP BY g.key, g.date
"""

RECENT_RANGE_BOUNDS_SQL = PREPARED_PANEL_CTE + """
, r AS (SELECT key, y, row_number() OVER (PARTITION BY key ORDER BY date DESC) AS rn
        FROM panel WHERE date <= DATE '2024-12-01')
SELECT key, greatest(min(y), 0.0) AS lower_bound, max(y) AS upper_bound
FROM r WHERE rn <= 6 GROUP BY key HAVING count(*) = 6
"""

NEGATIVE_VALUE_REPAIR_SQL = PREPARED_PANEL_CTE + """
, k AS (
  SELECT key,
    min(y) FILTER (WHERE date >= DATE '2024-06-01' AND y > 0) AS min_pos,
    arg_max(y, date) FILTER (WHERE date < DATE '2024-06-01') AS last_before,
    count(*) FILTER (WHERE date < DATE '2024-06-01') AS n_before
  FROM panel GROUP BY key
)
SELECT p.key, p.date, p.y,
  CASE WHEN p.date >= DATE '2024-06-01' AND p.y < 0 AND k.n_before > 0 THEN coalesce(k.min_pos, k.last_before)
       ELSE p.y END AS adj_y
FROM panel p JOIN k USING (key)
"""

# ------------------------------------------------------------ simple backtest

# Split sizes, Naive values, window means and predictions, written as plain
# joins of each target month against the panel rows a model may see. The
# body reads ``spanel(sc, key, date, y, seasonal, hist_range)`` and
# ``runs(sc, vc, tc, fc, h)``: ``sc`` scopes independent runs (one request
# each, or a single constant run).
SCOPED_BACKTEST_BODY = """
, origins AS (
  SELECT sc, 'validation' AS period, vc AS origin, CAST(datediff('month', vc, tc) AS INTEGER) AS steps FROM runs
  UNION ALL SELECT sc, 'testing', tc, CAST(datediff('month', tc, fc) AS INTEGER) FROM runs
  UNION ALL SELECT sc, 'forecasting', fc, CAST(h AS INTEGER) FROM runs
)
, keys AS (
  SELECT p.sc, p.key, min(p.date) AS first_month, min(p.seasonal) AS seasonal, min(p.hist_range) AS hist_range,
    count(*) FILTER (WHERE p.date <= r.vc) AS n_train,
    count(*) FILTER (WHERE p.date > r.vc AND p.date <= r.tc) AS n_val,
    count(*) FILTER (WHERE p.date > r.tc AND p.date <= r.fc) AS n_test,
    count(*) FILTER (WHERE p.date <= r.fc) AS n_hist
  FROM spanel p JOIN runs r ON r.sc = p.sc GROUP BY p.sc, p.key
)
, fb AS (SELECT *, (n_train < 3 OR n_val = 0) AS fallback FROM keys)
, targets AS (
  SELECT k.sc, k.key, k.fallback, o.period, o.origin, s.h,
         CAST(o.origin + to_months(CAST(s.h AS INTEGER)) AS DATE) AS date
  FROM fb k JOIN origins o ON o.sc = k.sc CROSS JOIN (SELECT unnest(range(1, 121)) AS h) s
  WHERE s.h <= o.steps
)
, naive AS (
  SELECT o.sc, o.key, o.period, arg_max(p.y, p.date) AS naive
  FROM (SELECT DISTINCT sc, key, period, origin FROM targets) o
  JOIN spanel p ON p.sc = o.sc AND p.key = o.key AND p.date <= o.origin
  GROUP BY o.sc, o.key, o.period
)
, win AS (
  SELECT t.sc, t.key, t.period, t.date,
    avg(p.y) FILTER (WHERE p.date >= t.date - INTERVAL 3 MONTH) AS l3m, avg(p.y) AS l6m
  FROM targets t JOIN spanel p ON p.sc = t.sc AND p.key = t.key AND p.date <= t.origin AND p.date < t.date
                               AND p.date >= t.date - INTERVAL 6 MONTH
  GROUP BY t.sc, t.key, t.period, t.date
)
, preds AS (
  SELECT t.sc, t.key, m.model, m.priority, t.period, t.date,
    CASE m.model WHEN 'L3M' THEN coalesce(w.l3m, n.naive) WHEN 'L6M' THEN coalesce(w.l6m, n.naive)
                 ELSE n.naive END AS pred
  FROM targets t
  CROSS JOIN (VALUES ('L3M', 1), ('L6M', 2), ('Naive', 3)) m(model, priority)
  LEFT JOIN naive n ON n.sc = t.sc AND n.key = t.key AND n.period = t.period
  LEFT JOIN win w ON w.sc = t.sc AND w.key = t.key AND w.period = t.period AND w.date = t.date
  WHERE NOT t.fallback OR (t.period = 'forecasting' AND m.model = 'Naive')
)
, scored AS (
  SELECT pr.*, pa.y AS a FROM preds pr LEFT JOIN spanel pa ON pa.sc = pr.sc AND pa.key = pr.key AND pa.date = pr.date
  WHERE pr.period IN ('validation', 'testing')
)
, bias AS (
  SELECT sc, key, model,
    sum(a) FILTER (WHERE period = 'validation' AND a IS NOT NULL) AS sa,
    sum(pred) FILTER (WHERE period = 'validation' AND a IS NOT NULL) AS sf,
    count(*) FILTER (WHERE period = 'validation' AND a IS NOT NULL AND a <> 0 AND (a - pred) / a > 0) AS npos,
    count(*) FILTER (WHERE period = 'validation' AND a IS NOT NULL AND a <> 0 AND (a - pred) / a < 0) AS nneg
  FROM scored GROUP BY sc, key, model
)
, factor AS (
  SELECT sc, key, model,
    CASE WHEN sa IS NULL OR sa = 0 OR sf = 0 OR (npos > 0 AND nneg > 0) THEN 1.0
         ELSE 1 + (sa / sf - 1) / 2 END AS bias_factor
  FROM bias
)
, errs AS (
  SELECT s.sc, s.key, s.model, min(s.priority) AS priority,
    avg(abs(coalesce(s.a, 0) - coalesce(s.pred, 0))) FILTER (WHERE s.period = 'validation') AS val_error,
    avg(abs(coalesce(s.a, 0) - coalesce(s.pred, 0))) FILTER (WHERE s.period = 'testing') AS test_error,
    avg(abs(coalesce(s.a, 0) - coalesce(s.pred * f.bias_factor, 0))) FILTER (WHERE s.period = 'testing')
      AS adj_test_error,
    min(f.bias_factor) AS bias_factor
  FROM scored s JOIN factor f ON f.sc = s.sc AND f.key = s.key AND f.model = s.model
  GROUP BY s.sc, s.key, s.model
)
, errors AS (
  SELECT sc, key, model, priority, val_error, test_error, adj_test_error,
         val_error + test_error AS total_error_raw, val_error + adj_test_error AS total_error_adj, bias_factor
  FROM errs
)
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY sc, key ORDER BY round(total_error_raw, 6), priority) AS r_raw,
    row_number() OVER (PARTITION BY sc, key ORDER BY round(total_error_adj, 6), priority) AS r_adj
  FROM errors
)
, champs AS (
  SELECT a.sc, a.key, a.model AS best_model_raw, b.model AS best_model_bias_adj,
         a.bias_factor AS raw_factor, b.bias_factor AS adj_factor
  FROM ranked a JOIN ranked b ON a.sc = b.sc AND a.key = b.key AND a.r_raw = 1 AND b.r_adj = 1
)
, grid AS (
  SELECT k.sc, k.key, k.seasonal, k.hist_range, k.fallback, r.vc, r.tc, r.fc,
         CAST(unnest(generate_series(k.first_month, CAST(r.fc + to_months(CAST(r.h AS INTEGER)) AS DATE),
                                     INTERVAL 1 MONTH)) AS DATE) AS date
  FROM fb k JOIN runs r ON r.sc = k.sc
)
, rows AS (
  SELECT g.*, pa.y AS actual_value,
    CASE WHEN g.date <= g.vc THEN 'train' WHEN g.date <= g.tc THEN 'validation'
         WHEN g.date <= g.fc THEN 'testing' ELSE 'forecasting' END AS period,
    coalesce(c.best_model_raw, 'Naive') AS best_model_raw, coalesce(c.best_model_bias_adj, 'Naive') AS best_model_bias_adj,
    coalesce(c.raw_factor, 1.0) AS raw_factor, coalesce(c.adj_factor, 1.0) AS adj_factor
  FROM grid g LEFT JOIN spanel pa ON pa.sc = g.sc AND pa.key = g.key AND pa.date = g.date
  LEFT JOIN champs c ON c.sc = g.sc AND c.key = g.key
)
, summary AS (
  SELECT r.sc, r.date, r.key, r.seasonal, r.hist_range, r.actual_value,
    CASE WHEN r.period <> 'train' THEN p1.pred END AS fcst_best_raw_model_unadjusted,
    CASE WHEN r.period IN ('testing', 'forecasting') THEN p1.pred * r.raw_factor
         WHEN r.period = 'validation' THEN p1.pred END AS fcst_best_raw_model_adjusted,
    CASE WHEN r.period IN ('testing', 'forecasting') THEN p2.pred * r.adj_factor
         WHEN r.period = 'validation' THEN p2.pred END AS fcst_best_adj_model_adjusted,
    r.best_model_raw, r.best_model_bias_adj, r.period
  FROM rows r
  LEFT JOIN preds p1 ON p1.sc = r.sc AND p1.key = r.key AND p1.date = r.date AND p1.model = r.best_model_raw
  LEFT JOIN preds p2 ON p2.sc = r.sc AND p2.key = r.key AND p2.date = r.date AND p2.model = r.best_model_bias_adj
)
"""

# The standard run as one scope over the prepared panel.
STANDARD_RUN_CTE = """
, spanel AS (SELECT 0 AS sc, key, date, y, seasonal, hist_range FROM panel)
, runs AS (SELECT 0 AS sc, DATE '2024-06-01' AS vc, DATE '2024-09-01' AS tc, DATE '2024-12-01' AS fc, 3 AS h)
"""

SIMPLE_BACKTEST_BODY = STANDARD_RUN_CTE + SCOPED_BACKTEST_BODY

SIMPLE_BACKTEST_CTE = PREPARED_PANEL_CTE + SIMPLE_BACKTEST_BODY

NAIVE_FORECAST_SQL = PREPARED_PANEL_CTE + """
, last AS (SELECT key, arg_max(y, date) AS naive FROM panel WHERE date <= DATE '2024-12-01' GROUP BY key)
SELECT key, CAST(DATE '2024-12-01' + to_months(CAST(h AS INTEGER)) AS DATE) AS date, CAST(h AS INTEGER) AS h,
       naive AS pred
FROM last CROSS JOIN (SELECT unnest(range(1, 4)) AS h)
"""


def _window_forecast_sql(months: int) -> str:
    return PREPARED_PANEL_CTE + f"""
, last AS (SELECT key, arg_max(y, date) AS naive FROM panel WHERE date <= DATE '2024-12-01' GROUP BY key)
, t AS (SELECT key, naive, CAST(h AS INTEGER) AS h, CAST(DATE '2024-12-01' + to_months(CAST(h AS INTEGER)) AS DATE) AS d
        FROM last CROSS JOIN (SELECT unnest(range(1, 4)) AS h))
SELECT t.key, t.d AS date, t.h, coalesce(avg(p.y), min(t.naive)) AS pred
FROM t LEFT JOIN panel p ON p.key = t.key AND p.date >= t.d - INTERVAL {months} MONTH AND p.date < t.d
                         AND p.date <= DATE '2024-12-01'
GROUP BY t.key, t.d, t.h
"""


L3M_FORECAST_SQL = _window_forecast_sql(3)
L6M_FORECAST_SQL = _window_forecast_sql(6)

SIMPLE_BACKTEST_PREDICTIONS_SQL = SIMPLE_BACKTEST_CTE + "SELECT key, model, period, date, pred FROM preds"

SIMPLE_MODEL_ERRORS_SQL = SIMPLE_BACKTEST_CTE + """
SELECT key, model, val_error, test_error, adj_test_error, total_error_raw, total_error_adj, bias_factor FROM errors
"""

SIMPLE_CHAMPIONS_SQL = SIMPLE_BACKTEST_CTE + """
SELECT key, best_model_raw, best_model_bias_adj, raw_factor, adj_factor FROM champs
"""

SUMMARY_COLUMNS_SQL = """date, key, seasonal, hist_range, actual_value, fcst_best_raw_model_unadjusted,
  fcst_best_raw_model_adjusted, fcst_best_adj_model_adjusted, best_model_raw, best_model_bias_adj, period"""

SIMPLE_MODEL_FORECAST_SQL = SIMPLE_BACKTEST_CTE + f"SELECT {SUMMARY_COLUMNS_SQL} FROM summary"

SIMPLE_DETAIL_TABLE_SQL = SIMPLE_BACKTEST_CTE + """
, f AS (SELECT key, model, bias_factor FROM errors)
SELECT r.key, r.date, r.period, r.actual_value,
  l3.pred AS L3M_pred, l6.pred AS L6M_pred, nv.pred AS Naive_pred,
  CASE WHEN r.period IN ('testing', 'forecasting') AND NOT r.fallback THEN l3.pred * f3.bias_factor END AS L3M_adj_pred,
  CASE WHEN r.period IN ('testing', 'forecasting') AND NOT r.fallback THEN l6.pred * f6.bias_factor END AS L6M_adj_pred,
  CASE WHEN r.period IN ('testing', 'forecasting') AND NOT r.fallback THEN nv.pred * fn.bias_factor END AS Naive_adj_pred
FROM rows r
LEFT JOIN preds l3 ON l3.key = r.key AND l3.date = r.date AND l3.model = 'L3M'
LEFT JOIN preds l6 ON l6.key = r.key AND l6.date = r.date AND l6.model = 'L6M'
LEFT JOIN preds nv ON nv.key = r.key AND nv.date = r.date AND nv.model = 'Naive'
LEFT JOIN f f3 ON f3.key = r.key AND f3.model = 'L3M'
LEFT JOIN f f6 ON f6.key = r.key AND f6.model = 'L6M'
LEFT JOIN f fn ON fn.key = r.key AND fn.model = 'Naive'
"""

SIMPLE_MONTHLY_TOTALS_SQL = SIMPLE_BACKTEST_CTE + """
SELECT date, sum(actual_value) AS actual_value,
  sum(fcst_best_raw_model_unadjusted) AS fcst_best_raw_model_unadjusted,
  sum(fcst_best_raw_model_adjusted) AS fcst_best_raw_model_adjusted,
  sum(fcst_best_adj_model_adjusted) AS fcst_best_adj_model_adjusted, count(*) AS n_keys
FROM summary GROUP BY date
"""

SHORT_HISTORY_FALLBACK_SQL = SIMPLE_BACKTEST_CTE + """
, last AS (SELECT key, arg_max(y, date) AS naive FROM panel WHERE date <= DATE '2024-12-01' GROUP BY key)
SELECT k.key, CAST(DATE '2024-12-01' + to_months(CAST(h AS INTEGER)) AS DATE) AS date, l.naive AS pred,
       k.n_train AS n_train_months
FROM fb k LEFT JOIN last l ON l.key = k.key CROSS JOIN (SELECT unnest(range(1, 4)) AS h)
WHERE k.fallback
"""

SERIES_RUN_STATUS_SQL = SIMPLE_BACKTEST_CTE + """
SELECT key, CASE WHEN n_hist = 0 THEN 'no_history' WHEN fallback THEN 'fallback' ELSE 'backtested' END AS status,
       n_train AS n_train_months, n_val AS n_validation_months, n_test AS n_test_months
FROM fb
"""

CHAMPION_ERROR_SUMMARY_SQL = SIMPLE_BACKTEST_CTE + """
, pts AS (
  SELECT s.period, 'raw' AS champion, coalesce(s.actual_value, 0) AS a, coalesce(s.fcst_best_raw_model_unadjusted, 0) AS f
  FROM summary s JOIN fb k ON k.key = s.key AND NOT k.fallback WHERE s.period IN ('validation', 'testing')
  UNION ALL
  SELECT s.period, 'adjusted', coalesce(s.actual_value, 0), coalesce(s.fcst_best_adj_model_adjusted, 0)
  FROM summary s JOIN fb k ON k.key = s.key AND NOT k.fallback WHERE s.period IN ('validation', 'testing')
)
SELECT period, champion, count(*) AS n_points, avg(abs(a - f)) AS mae,
       CASE WHEN sum(a) <> 0 THEN sum(abs(a - f)) / sum(a) END AS wape
FROM pts GROUP BY period, champion
"""

NAIVE_BIAS_ADJUSTED_FORECAST_SQL = SIMPLE_BACKTEST_CTE + """
SELECT p.key, p.date, p.pred, e.bias_factor, p.pred * e.bias_factor AS adj_pred
FROM preds p JOIN errors e ON e.key = p.key AND e.model = 'Naive'
WHERE p.model = 'Naive' AND p.period = 'forecasting'
"""

EXPANDING_WINDOW_FOLDS_SQL = PREPARED_PANEL_CTE + """
, r AS (
  SELECT key, date, row_number() OVER (PARTITION BY key ORDER BY date) AS pos,
         count(*) OVER (PARTITION BY key) - 3 AS n
  FROM panel WHERE date <= DATE '2024-06-01'
)
, u AS (SELECT *, n // 4 AS t FROM r WHERE pos <= n AND n >= 15)
, f AS (SELECT u.*, CAST(fold AS INTEGER) AS fold FROM u CROSS JOIN (SELECT unnest(range(1, 4)) AS fold))
SELECT key, fold, date,
  CASE WHEN pos <= n - (4 - fold) * t THEN 'train' ELSE 'validate' END AS role
FROM f WHERE pos <= n - (3 - fold) * t
"""

REPLAYED_FORECAST_ACCURACY_SQL = PREPARED_PANEL_CTE + """
, runs AS (
  SELECT c AS sc, c - INTERVAL 6 MONTH AS vc, c - INTERVAL 3 MONTH AS tc, c AS fc, 3 AS h
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-12-01', DATE '2024-11-01', INTERVAL 1 MONTH)) AS DATE) AS c)
)
, spanel AS (SELECT r.sc, p.* FROM panel p CROSS JOIN runs r)
""" + SCOPED_BACKTEST_BODY + """
SELECT sc AS forecast_cutoff, CAST(datediff('month', sc, date) AS INTEGER) AS h, count(*) AS n_points,
  avg(abs(actual_value - fcst_best_raw_model_unadjusted)) AS mae_raw,
  sum(abs(actual_value - fcst_best_raw_model_unadjusted)) / nullif(sum(actual_value), 0) AS wape_raw,
  avg(abs(actual_value - fcst_best_adj_model_adjusted)) AS mae_adjusted,
  sum(abs(actual_value - fcst_best_adj_model_adjusted)) / nullif(sum(actual_value), 0) AS wape_adjusted
FROM summary
WHERE period = 'forecasting' AND date <= DATE '2024-12-01' AND actual_value IS NOT NULL
  AND fcst_best_raw_model_unadjusted IS NOT NULL AND fcst_best_adj_model_adjusted IS NOT NULL
GROUP BY 1, 2
"""
