"""Jobs over an uploaded monthly panel (``monthly_panel``): preparation,
labels, features and the simple-model backtest with champion selection.

The standard run uses cutoffs 2024-06-01 (validation), 2024-09-01 (test)
and 2024-12-01 (forecast) with a three-month horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW, SIMPLE_MODELS, RunWindow
from monthwise.functions import month_index
from monthwise.functions.labels import RANGE_13_24
from monthwise.operators import backtest as bt
from monthwise.operators import features as ft
from monthwise.operators import panel as pn
from monthwise.operators.prepare import prepare_supplied_panel as _prepare
from monthwise.operators.ranges import sales_ranges
from monthwise.plans.common import run_label, store, table_path
from monthwise.session import cut_lineage
from monthwise.sources import KeyedTable, read_table

W = DEFAULT_WINDOW


def supplied_panel(spark: SparkSession, root: str) -> DataFrame:
    """The prepared panel (lazy): one row per key and month."""
    return _prepare(read_table(spark, root, "monthly_panel"))


def prepare_supplied_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean the uploaded panel and write it as the prepared-panel table."""
    p = supplied_panel(spark, root)
    return store(spark, p, "prepared_panel", run_label("supplied", root))


def history_range_labels(spark, root):
    return pn.history_range_labels(supplied_panel(spark, root))


def select_series_by_range(spark, root, label: str = RANGE_13_24):
    return pn.select_series_by_range(supplied_panel(spark, root), label)


def sample_series(spark, root, n_rows: int = 5, seed: int = 42):
    return pn.sample_series(supplied_panel(spark, root), n_rows, seed)


def asof_zero_fill(spark, root, cutoff: dt.date = W.validation_cutoff):
    return pn.asof_zero_fill(read_table(spark, root, "monthly_panel"), cutoff)


def gap_fill_months(spark, root, cutoff: dt.date = W.validation_cutoff):
    return pn.gap_fill_months(supplied_panel(spark, root), cutoff)


def period_labels(spark, root, window: RunWindow = W):
    return pn.period_labels(supplied_panel(spark, root), window)


def output_calendar(spark, root, window: RunWindow = W):
    return pn.output_calendar(supplied_panel(spark, root), window.last_month)


def panel_profile(spark, root):
    return pn.panel_profile(supplied_panel(spark, root))


def history_range_mix(spark, root):
    return pn.history_range_mix(supplied_panel(spark, root))


def stale_hist_range_check(spark, root):
    return pn.stale_hist_range_check(read_table(spark, root, "monthly_panel"), supplied_panel(spark, root))


def model_routing(spark, root):
    return pn.model_routing(supplied_panel(spark, root), read_table(spark, root, "route_rules"))


def series_seasonal_flags(spark, root):
    return pn.series_seasonal_flags(read_table(spark, root, "series_flags"))


def latest_seasonal_flags(spark, root):
    """Merge all planner notes into the stored flag table and return it;
    only series whose flag is new or newer are written."""
    notes = read_table(spark, root, "series_flags")
    table = KeyedTable(spark, table_path(spark, f"seasonal_flags/{run_label('flags', root)}"), ["series_key"])
    held = table.read()
    flags = pn.merge_flag_notes(held, notes)
    table.put(table.next_version(), flags if held is None else flags.exceptAll(held))
    return table.read()


def panel_with_latest_flags(spark, root):
    notes = read_table(spark, root, "series_flags")
    p = pn.panel_with_latest_flags(supplied_panel(spark, root), pn.latest_seasonal_flags(notes))
    return store(spark, p, "flagged_panel", run_label("flagged", root))


# -------------------------------------------------------------------- features

def lag_features(spark, root):
    return ft.lag_features(supplied_panel(spark, root))


def rolling_features(spark, root):
    return ft.rolling_features(supplied_panel(spark, root))


def calendar_features(spark, root):
    return ft.calendar_features(supplied_panel(spark, root))


def lead_targets(spark, root, horizon: int = 3):
    return ft.lead_targets(supplied_panel(spark, root), horizon=horizon)


def monthly_share_profile(spark, root, cutoff: dt.date = W.validation_cutoff):
    return ft.monthly_share_profile(supplied_panel(spark, root), cutoff)


def positive_sales_profile(spark, root, cutoff: dt.date = W.validation_cutoff):
    return ft.positive_sales_profile(supplied_panel(spark, root), cutoff)


def exog_month_features(spark, root):
    p = supplied_panel(spark, root)
    out = ft.exog_month_features(p, read_table(spark, root, "exog_monthly"))
    return out.select("key", "date", "y", *ft.EXOG_SIGNALS)


# ------------------------------------------------------------ simple backtest

def simple_state(spark, root, window: RunWindow = W) -> DataFrame:
    return bt.series_state(bt.with_run(supplied_panel(spark, root), window))


def _single_origin(spark, root, model: str, origin: dt.date, horizon: int) -> DataFrame:
    """Forecasts of one simple model from one origin for every key with a
    month on or before it."""
    window = RunWindow(dt.date(1900, 1, 1), dt.date(1900, 2, 1), origin, horizon)
    state = simple_state(spark, root, window).where(F.col("n_hist") > 0)
    p = bt.simple_predictions(state, models=[model], periods=["forecasting"], honour_fallback=False)
    return p.select("key", "date", F.col("h").cast("int").alias("h"), "pred")


def naive_forecast(spark, root):
    return _single_origin(spark, root, "Naive", W.forecast_cutoff, W.horizon)


def l3m_forecast(spark, root):
    return _single_origin(spark, root, "L3M", W.forecast_cutoff, W.horizon)


def l6m_forecast(spark, root):
    return _single_origin(spark, root, "L6M", W.forecast_cutoff, W.horizon)


class SimpleRun:
    """The simple backtest of one panel: state, predictions, errors and the
    per-key results, built lazily and shared by the result tables."""

    def __init__(self, panel: DataFrame, window: RunWindow = W, value: str = "y",
                 scope: list[str] | None = None, with_run: bool = True):
        self.scope = list(scope or [])
        p = bt.with_run(panel, window) if with_run else panel
        # the state feeds predictions, errors and results: materialise it once
        self.state = cut_lineage(bt.series_state(p, value=value, scope=self.scope))
        # one exchange by key; errors, champions and the per-key maps all
        # aggregate by key and reuse it
        self.preds = bt.simple_predictions(self.state, self.scope).repartition(*self.scope, "key")
        self.errors = bt.model_errors(self.preds, self.state, self.scope)
        self.results = bt.series_results(self.state, self.preds, self.errors, self.scope)

    def summary(self, extra=None) -> DataFrame:
        return bt.summary_rows(self.results, self.scope, extra)

    def detail(self, extra=None) -> DataFrame:
        return bt.detail_rows(self.results, SIMPLE_MODELS, self.scope, extra)


def simple_backtest_predictions(spark, root):
    run = SimpleRun(supplied_panel(spark, root))
    return run.preds.select("key", "model", "period", "date", "pred")


def simple_model_errors(spark, root):
    run = SimpleRun(supplied_panel(spark, root))
    return run.errors.drop("priority", "complete")


def simple_champions(spark, root):
    run = SimpleRun(supplied_panel(spark, root))
    return bt.champions(run.errors)


def simple_model_forecast(spark, root):
    """Backtest L3M, L6M and Naive, pick champions, and write the summary
    under this run's label (a rerun replaces only that label)."""
    run = SimpleRun(supplied_panel(spark, root))
    return store(spark, run.summary(), "simple_summary", run_label("simple", root))


def simple_detail_table(spark, root):
    return SimpleRun(supplied_panel(spark, root)).detail()


def simple_monthly_totals(spark, root):
    return bt.monthly_totals(SimpleRun(supplied_panel(spark, root)).summary())


def short_history_fallback(spark, root):
    return bt.short_history_fallback(simple_state(spark, root))


def series_run_status(spark, root):
    """Per-key treatment of the standard run, written next to its results."""
    st = bt.run_status(simple_state(spark, root))
    return store(spark, st, "run_status", run_label("simple", root))


def champion_error_summary(spark, root):
    run = SimpleRun(supplied_panel(spark, root))
    return bt.champion_error_summary(run.summary(), run.state)


#: Forecast cutoffs of the replayed runs: each month from December 2023 to November 2024.
REPLAYED_CUTOFFS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(11, 23)]
#: The last month with all its sales; later ones don't count as outcomes.
LAST_WHOLE_MONTH = dt.date(2024, 12, 1)


def replay_accuracy(panel: DataFrame, cutoffs: list[dt.date], last_month: dt.date, horizon: int = 3) -> DataFrame:
    """Errors of the champions that each of the ``cutoffs`` would have chosen,
    on the months after it up to ``last_month``: one row per cutoff and step.

    The validation and test windows of a replayed run are the three months
    before each other. All runs share one exchange of the panel by key.
    """
    back = lambda d, n: F.add_months(F.lit(d), -n)
    runs = F.array(*[F.struct(F.lit(c).alias("forecast_cutoff"), back(c, 6).alias("_vc"), back(c, 3).alias("_tc"), F.lit(c).alias("_fc"),
                              F.lit(horizon).alias("_h")) for c in cutoffs])
    rows = panel.select("*", F.explode(runs).alias("r")).select(*panel.columns, "r.*")
    summary = SimpleRun(rows, scope=["forecast_cutoff"], with_run=False).summary()
    y, raw, adjusted = (F.col(c) for c in ("actual_value", "fcst_best_raw_model_unadjusted", "fcst_best_adj_model_adjusted"))
    scored = summary.where((F.col("period") == "forecasting") & (F.col("date") <= F.lit(last_month)) & y.isNotNull() & raw.isNotNull() & adjusted.isNotNull())
    share = lambda f: F.try_divide(F.sum(F.abs(y - f)), F.sum(y))
    return scored.groupBy("forecast_cutoff", (month_index("date") - month_index("forecast_cutoff")).cast("int").alias("h")).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(F.abs(y - raw)).alias("mae_raw"), share(raw).alias("wape_raw"),
        F.avg(F.abs(y - adjusted)).alias("mae_adjusted"), share(adjusted).alias("wape_adjusted"))


def replayed_forecast_accuracy(spark, root):
    """Replay the monthly run for each month of a past year and score its champions."""
    return replay_accuracy(supplied_panel(spark, root), REPLAYED_CUTOFFS, LAST_WHOLE_MONTH)


def sales_range_forecast(spark, root):
    """Range that each series' sales of the coming months fall into four times out of five."""
    return sales_ranges(supplied_panel(spark, root), W)


def naive_bias_adjusted_forecast(spark, root):
    run = SimpleRun(supplied_panel(spark, root))
    naive = run.preds.where((F.col("model") == "Naive") & (F.col("period") == "forecasting"))
    fac = run.errors.where(F.col("model") == "Naive").select("key", "bias_factor")
    return naive.join(fac, "key").select(
        "key", "date", "pred", "bias_factor", (F.col("pred") * F.col("bias_factor")).alias("adj_pred"))


def recent_range_bounds(spark, root, origin: dt.date = W.forecast_cutoff, rows: int = 6):
    from monthwise.operators.adjust import recent_range_bounds as rrb
    return rrb(supplied_panel(spark, root), origin, rows)


def negative_value_repair(spark, root, cutoff: dt.date = W.validation_cutoff):
    from monthwise.operators.adjust import negative_value_repair as nvr
    return nvr(supplied_panel(spark, root), cutoff)


def moving_average_trend(spark, root, cutoff: dt.date = W.forecast_cutoff):
    from monthwise.operators.decompose import moving_average_trend as mat
    return mat(supplied_panel(spark, root), cutoff)


def simple_summary(spark, root):
    """The simple backtest's summary rows, lazily (nothing is written)."""
    return SimpleRun(supplied_panel(spark, root)).summary()
