"""Every supplied-panel job against its reference SQL, on the regular
tables and on the small copy with nulls, repeats and repeated keys."""

import pytest

from monthwise.plans import models as M
from monthwise.plans import supplied as S
from monthwise.plans import supplied_sql as Q
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (S.supplied_panel, Q.PREPARED_PANEL_SQL, ["key", "date"]),
    (S.history_range_labels, Q.HISTORY_RANGE_LABELS_SQL, ["key"]),
    (S.select_series_by_range, Q.SERIES_IN_RANGE_13_24_SQL, ["key", "date"]),
    (S.asof_zero_fill, Q.ZERO_FILLED_TO_VALIDATION_SQL, None),
    (S.gap_fill_months, Q.GAP_FILLED_TO_VALIDATION_SQL, ["key", "date"]),
    (S.period_labels, Q.PERIOD_LABELS_SQL, ["key", "date"]),
    (S.output_calendar, Q.OUTPUT_CALENDAR_SQL, ["key", "date"]),
    (S.panel_profile, Q.PANEL_PROFILE_SQL, None),
    (S.history_range_mix, Q.HISTORY_RANGE_MIX_SQL, ["seasonal", "hist_range"]),
    (S.stale_hist_range_check, Q.STALE_HIST_RANGE_SQL, ["key", "supplied"]),
    (S.model_routing, Q.MODEL_ROUTING_SQL, ["key", "model"]),
    (S.series_seasonal_flags, Q.SERIES_SEASONAL_FLAGS_SQL, ["series_key"]),
    (S.latest_seasonal_flags, Q.LATEST_SEASONAL_FLAGS_SQL, ["series_key"]),
    (S.panel_with_latest_flags, Q.PANEL_WITH_LATEST_FLAGS_SQL, ["key", "date"]),
    (S.lag_features, Q.LAG_FEATURES_SQL, ["key", "date"]),
    (S.rolling_features, Q.ROLLING_FEATURES_SQL, ["key", "date"]),
    (S.calendar_features, Q.CALENDAR_FEATURES_SQL, ["key", "date"]),
    (S.lead_targets, Q.LEAD_TARGETS_SQL, ["key", "date"]),
    (S.monthly_share_profile, Q.MONTHLY_SHARE_PROFILE_SQL, ["key", "month"]),
    (S.positive_sales_profile, Q.POSITIVE_SALES_PROFILE_SQL, ["key", "month"]),
    (S.exog_month_features, Q.EXOG_MONTH_FEATURES_SQL, ["key", "date"]),
    (S.moving_average_trend, Q.MOVING_AVERAGE_TREND_SQL, ["key", "date"]),
    (S.recent_range_bounds, Q.RECENT_RANGE_BOUNDS_SQL, ["key"]),
    (S.negative_value_repair, Q.NEGATIVE_VALUE_REPAIR_SQL, ["key", "date"]),
    (S.naive_forecast, Q.NAIVE_FORECAST_SQL, ["key", "date"]),
    (S.l3m_forecast, Q.L3M_FORECAST_SQL, ["key", "date"]),
    (S.l6m_forecast, Q.L6M_FORECAST_SQL, ["key", "date"]),
    (S.simple_backtest_predictions, Q.SIMPLE_BACKTEST_PREDICTIONS_SQL, ["key", "model", "period", "date"]),
    (S.simple_model_errors, Q.SIMPLE_MODEL_ERRORS_SQL, ["key", "model"]),
    (S.simple_champions, Q.SIMPLE_CHAMPIONS_SQL, ["key"]),
    (S.simple_model_forecast, Q.SIMPLE_MODEL_FORECAST_SQL, ["key", "date"]),
    (S.simple_detail_table, Q.SIMPLE_DETAIL_TABLE_SQL, ["key", "date"]),
    (S.replayed_forecast_accuracy, Q.REPLAYED_FORECAST_ACCURACY_SQL, ["forecast_cutoff", "h"]),
    (S.simple_monthly_totals, Q.SIMPLE_MONTHLY_TOTALS_SQL, ["date"]),
    (S.short_history_fallback, Q.SHORT_HISTORY_FALLBACK_SQL, ["key", "date"]),
    (S.series_run_status, Q.SERIES_RUN_STATUS_SQL, ["key"]),
    (S.champion_error_summary, Q.CHAMPION_ERROR_SUMMARY_SQL, ["period", "champion"]),
    (S.naive_bias_adjusted_forecast, Q.NAIVE_BIAS_ADJUSTED_FORECAST_SQL, ["key", "date"]),
    (M.expanding_window_folds, Q.EXPANDING_WINDOW_FOLDS_SQL, ["key", "fold", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql, key):
    root = data_dir(scale) if scale != "odd" else data_dir("odd")
    assert_same(job(spark, root), duck(root, sql), key)
