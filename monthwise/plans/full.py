"""Full routed forecasting runs: each series is routed by its seasonal
flag and history bucket to candidate models (moving averages, exponential
smoothing, trend-by-share, last-year trend, changepoint, seasonal ARIMA,
tree ensembles), backtested at three origins, bias-corrected, and given its
champion forecast, with the wide detail table and feature importances.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import ALL_MODEL_NAMES, DEFAULT_WINDOW, FEATURE_COLUMNS, SIMPLE_MODELS, RunWindow
from monthwise.functions import routing_bucket
from monthwise.operators import backtest as bt
from monthwise.operators import features as ft
from monthwise.operators import fitted as fm
from monthwise.operators import kernels as K
from monthwise.operators import pooled
from monthwise.operators import prepare as pr
from monthwise.operators import tree_features as tf
from monthwise.operators.series import fit_series_batches, months_of
from monthwise.plans.common import input_version, is_stored, run_label, store, table_path
from monthwise.plans.supplied import SimpleRun, supplied_panel
from monthwise.session import cut_lineage
from monthwise.sources import read_table, run_path

W = DEFAULT_WINDOW


#: Output tables of a stored routed run, written in this order; the last one marks the run as complete.
RUN_TABLES = ["model_errors", "champions", "fit_status", "importances", "detail", "summary"]


class RoutedRun:
    """A routed backtest of one panel.

    Simple models are Spark expressions over the series state, smoothing and
    trend models small fits grouped by key, and the others learned from all
    series together. Their forecasts meet in one table.
    """

    def __init__(self, panel: DataFrame, rules: DataFrame | None, window: RunWindow = W, value: str = "y",
                 models: list[str] | None = None, exog: DataFrame | None = None):
        p = fm.with_candidates(bt.with_run(panel, window), rules, models)
        self.state = cut_lineage(bt.series_state(p, value=value))
        named = {r["model"] for r in (p.sparkSession.createDataFrame([(m,) for m in models], "model string") if models else rules.select("model").distinct()).collect()}
        fitted = fm.fitted_predictions(p.where(fm.needs_fit(F.col("candidates"))), value).select(
            "key", "model", "period", "h", "pred", F.when(F.col("status").startswith("failed"), F.col("status")).alias("message"))
        outputs, self.importances = fitted, p.sparkSession.createDataFrame([], "model string, period string, feature string, importance double")
        if families := sorted({fm.POOLED_FAMILIES[m] for m in named if m in fm.POOLED_FAMILIES}):
            learned, weights = pooled.forecasts(panel, window, families, exog, value)
            # a family may stand behind several names
            names = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(f).alias("of")) for m, f in fm.POOLED_FAMILIES.items() if m in named]))
            by_name = lambda df: df.select("*", names.alias("n")).where(F.col("n.of") == F.col("family"))
            outputs = fitted.unionByName(by_name(learned).select("key", "n.model", "period", "h", "pred", F.lit(None).cast("string").alias("message")))
            self.importances = by_name(weights).select("n.model", "period", "feature", "importance")
        self.owed = cut_lineage(bt.candidate_forecasts(self.state, outputs, fm.MINIMUM_MONTHS))
        columns = ["key", "model", "priority", "period", "origin", "h", "date", "pred"]
        self.preds = bt.simple_predictions(self.state).select(*columns).unionByName(self.owed.select(*columns))
        self.errors = cut_lineage(bt.model_errors(self.preds, self.state, with_future=True))
        self.results = bt.series_results(self.state, self.preds, self.errors)

    def summary(self) -> DataFrame:
        return bt.summary_rows(self.results)

    def detail(self) -> DataFrame:
        return bt.detail_rows(self.results, ALL_MODEL_NAMES, extra=["seasonal", "hist_range", "best_model_raw",
                                                                    "best_model_bias_adj"])

    def model_errors(self) -> DataFrame:
        """Errors of every routed candidate of every backtested series."""
        routed = self.state.select("key", "seasonal", routing_bucket("hist_range").alias("bucket"))
        return self.errors.where(F.col("priority") < bt.RESERVE_PRIORITY).join(routed, "key").select(
            "key", "seasonal", "bucket", "model", "priority", "val_error", "test_error", "adj_test_error",
            "total_error_raw", "total_error_adj", "bias_factor", "complete")

    def champions(self) -> DataFrame:
        """Champions of every routed series; Naive for those too short to backtest."""
        return self.results.select("key", "seasonal", routing_bucket("hist_range").alias("bucket"), "fallback",
                                   "best_model_raw", "best_model_bias_adj", "raw_factor", "adj_factor")

    def fit_status(self) -> DataFrame:
        """Per series, model and origin: 'ok' with all forecasts, 'too_short' or 'failed', and why."""
        of_three = F.when(F.max(F.col("status") == "too_short"), "too_short").when(F.min(F.col("status") == "ok"), "ok").otherwise("failed")
        return self.owed.groupBy("key", "model", "period", "origin").agg(
            F.max("n_months").cast("bigint").alias("n_months"), of_three.alias("status"), F.max("message").alias("message"))


def stored_run(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The routed run over the supplied panel, as the tables in ``RUN_TABLES``.

    It is computed once for each state of the input files and read back after
    that, so that its errors, champions and statuses always belong together.
    """
    inputs = ["monthly_panel", "route_rules", "exog_monthly"]
    label = run_label("full", root, input_version(spark, root, *inputs))
    name = lambda t: f"full_{t}"
    if not is_stored(spark, name(RUN_TABLES[-1]), label):
        panel, rules, exog = supplied_panel(spark, root), read_table(spark, root, "route_rules"), read_table(spark, root, "exog_monthly")
        run = RoutedRun(panel, rules, exog=exog)
        for t in RUN_TABLES:
            store(spark, getattr(run, t)() if t != "importances" else run.importances, name(t), label)
    return {t: spark.read.parquet(run_path(table_path(spark, name(t)), label)) for t in RUN_TABLES}


def panel_full_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every supplied series with the default routing rules."""
    return stored_run(spark, root)["summary"]


def full_model_errors(spark: SparkSession, root: str) -> DataFrame:
    return stored_run(spark, root)["model_errors"]


def full_champions(spark: SparkSession, root: str) -> DataFrame:
    return stored_run(spark, root)["champions"]


def fit_status(spark: SparkSession, root: str) -> DataFrame:
    return stored_run(spark, root)["fit_status"]


def pooled_signal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every series from every origin with one model learned from
    all of them and the external signals; writes the features' importances.

    The trees are boosted on absolute loss: sales have rare high peaks, which
    pull a mean up, and the size of the errors is what planners pay for.
    """
    found, weights = pooled.forecasts(supplied_panel(spark, root), W, ["absolute_boost"], read_table(spark, root, "exog_monthly"))
    store(spark, weights, "pooled_importances", run_label("pooled", root))
    return found.select("key", "period", "origin", "date", "pred")


def _learned(spark, root, family: str) -> DataFrame:
    found, _ = pooled.forecasts(supplied_panel(spark, root), W, [family])
    return found.select("key", "period", "origin", "h", "date", "pred")


def forest_forecast(spark, root):
    """Random forest learned from all series: forecasts from every origin."""
    return _learned(spark, root, "forest")


def squared_boost_forecast(spark, root):
    """Trees boosted on squared loss, learned from all series."""
    return _learned(spark, root, "squared_boost")


def absolute_loss_boost_forecast(spark, root):
    """Trees boosted on absolute loss, learned from all series."""
    return _learned(spark, root, "absolute_boost")


def sarima_forecast(spark, root):
    """Linear autoregression on recent values and the same month last year, learned from all series."""
    return _learned(spark, root, "linear")


def feature_importances(spark, root):
    """Importance of each feature in every learned model of the routed run."""
    return stored_run(spark, root)["importances"]


def detail_table(spark, root):
    """Wide detail rows of the routed run: all model names' raw and adjusted
    forecasts, the parts of the series key and the twelve features."""
    detail = stored_run(spark, root)["detail"]
    shares = ft.monthly_share_profile(supplied_panel(spark, root), W.validation_cutoff)
    feats = detail_features(detail.select("key", "date", "actual_value"), shares=shares)
    # a key names its parts only where it has as many as there are
    parts = F.split("key", "_")
    named = [F.when(F.size(parts) == len(pr.DEPOT_KEY_PARTS), parts[k]).alias(p) for k, p in enumerate(pr.DEPOT_KEY_PARTS)]
    return detail.select("*", *named).join(feats, ["key", "date"], "left")


def _single_model(spark, root, model: str) -> DataFrame:
    candidates = fm.with_candidates(bt.with_run(supplied_panel(spark, root), W), None, [model])
    fitted = fm.fitted_predictions(candidates, "y")
    return fitted.select("key", "period", "origin", "h", "date", "pred", "status")


def holt_forecast(spark, root):
    return _single_model(spark, root, "HoltWinters")


def tbf_forecast(spark, root):
    return _single_model(spark, root, "TBF")


def ly_trend_forecast(spark, root):
    return _single_model(spark, root, "LY_trend")


# ------------------------------------------------------------ decompositions

def lowess_trend_rows(panel: DataFrame, value: str = "y", frac: float = 0.3) -> DataFrame:
    """Robust LOWESS trend of every series against day numbers (trailing
    3-row mean for series under 12 rows), one row per panel row."""
    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        days = [np.asarray(d) + dt.date(1970, 1, 1).toordinal() for d in batch["days"]]
        return pd.DataFrame({"key": batch["key"], "days": batch["days"], "trend": K.lowess_or_means(days, list(batch["y"]), frac)})
    fits = fit_series_batches(panel.select("key", "date", value), fit, "key string, days array<int>, trend array<double>", value)
    return fits.select("key", F.explode(F.arrays_zip("days", "trend")).alias("r")).select(
        "key", F.date_from_unix_date("r.days").alias("date"), F.col("r.trend").alias("lowess_trend"))


def lowess_trend(spark, root):
    return lowess_trend_rows(supplied_panel(spark, root))


def smoothed_levels(panel: DataFrame, window: RunWindow = W, value: str = "y") -> DataFrame:
    """Per series and origin, the smoothed level of the share-based model:
    the last one-step fitted value of Holt's method on the trailing
    nine-month mean of the rows up to the origin."""
    origins = window.origins

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        rows, months, ys = [], [], []
        for key, m, y in zip(batch["key"], map(months_of, batch["days"]), batch["y"]):
            for period, o in origins:
                if n := int(np.searchsorted(m, K.month_number(o), side="right")):
                    rows.append((key, period, o, n))
                    months.append(m[:n])
                    ys.append(y[:n])
        found = pd.DataFrame(rows, columns=["key", "period", "origin", "n_rows"])
        found.insert(3, "level", K.smoothed_levels(months, ys))
        return found
    return fit_series_batches(panel.select("key", "date", value), fit, "key string, period string, origin date, level double, n_rows int", value)


def smoothed_level(spark, root):
    return smoothed_levels(supplied_panel(spark, root))


# ------------------------------------------------------- bands and enrichment

def _zero_filled_grid(spark, root, window: RunWindow = W):
    """Each series' months from its first month to the last forecast month
    with its actual values (NULL for missing months), the input of the
    bands."""
    from monthwise.operators.panel import output_calendar
    grid = output_calendar(supplied_panel(spark, root), window.last_month)
    return grid


def monthly_bands(spark, root):
    """Upper and lower bands of every series from its history up to the
    forecast cutoff, extended over the forecast months."""
    from monthwise.operators.adjust import monthly_bands as mb
    return mb(_zero_filled_grid(spark, root), W.forecast_cutoff)


def clip_to_bands(spark, root):
    """The simple-model champion forecasts of the forecasting months clipped
    into each series' bands."""
    from monthwise.operators.adjust import clip_to_bands as clip, monthly_bands as mb
    from monthwise.plans.supplied import simple_summary
    bands = mb(_zero_filled_grid(spark, root), W.forecast_cutoff)
    return clip(simple_summary(spark, root), bands)


def detail_features(results_grid: DataFrame, panel_value: str = "actual_value", window: RunWindow = W,
                    shares: DataFrame | None = None) -> DataFrame:
    """The twelve feature columns of the detail rows, recomputed on each
    series' result grid with missing actuals read as 0: trend and
    seasonality fitted as of the forecast cutoff, lags and rolling
    statistics over the grid rows, calendar columns, and monthly shares as
    of the validation cutoff."""

    g = results_grid.select("key", "date", F.coalesce(F.col(panel_value), F.lit(0.0)).alias("y"))
    run = g.select("*", F.lit(window.forecast_cutoff).alias("_vc"), F.lit(window.forecast_cutoff).alias("_tc"),
                   F.lit(window.forecast_cutoff).alias("_fc"), F.lit(int(window.horizon)).alias("_h"))
    ts = tf.trend_season_rows(run, periods=["forecasting"]).select("key", "date", "trend", "seasonality")
    w = ft.by_key_date()
    base = g.select("key", "date", *[F.lag("y", k).over(w).alias(f"lag{k}") for k in (1, 2, 3)],
                    *ft.rolling_columns("y"), *ft.calendar_columns())
    out = base.join(ts, ["key", "date"], "left")
    if shares is not None:
        out = out.join(shares.withColumnRenamed("avg_monthly_ratio", "monthly_ratio"), ["key", "month"], "left")
        out = out.withColumn("monthly_ratio", F.coalesce("monthly_ratio", F.lit(1.0 / 12)))
    else:
        out = out.withColumn("monthly_ratio", F.lit(1.0 / 12))
    return out.select("key", "date", *FEATURE_COLUMNS)


def detail_feature_enrichment(spark, root):
    """Detail rows of the simple backtest with the twelve features added."""
    panel = supplied_panel(spark, root)
    detail = SimpleRun(panel).detail()
    shares = ft.monthly_share_profile(panel, W.validation_cutoff)
    feats = detail_features(detail.select("key", "date", "actual_value"), shares=shares)
    return detail.join(feats, ["key", "date"], "left")


def depot_batch_forecast(spark, root):
    """Batch run over raw depot lines: prepare the panel, route every series
    by the rules, backtest, bias-correct, pick champions, and write the
    summary, the detail (with each series' hierarchy) and the importances
    under this run's label."""
    raw = read_table(spark, root, "depot_sales")
    label = run_label("depot-batch", root)
    hierarchy = store(spark, pr.depot_hierarchy_map(raw), "depot_hierarchy", label)
    panel = store(spark, pr.prepare_depot_panel(raw), "depot_panel", label)
    run = RoutedRun(panel, read_table(spark, root, "route_rules"), value="unitssold")
    store(spark, run.detail().join(hierarchy, "key", "left"), "depot_batch_detail", label)
    store(spark, run.importances, "depot_batch_importances", label)
    return store(spark, run.summary(), "depot_batch_summary", label)


def depot_detail_report(spark, root):
    """Everything known about each depot series and month in one table: the
    parts of its key, actuals, all simple forecasts, champions and features."""
    raw = read_table(spark, root, "depot_sales")
    panel = cut_lineage(pr.prepare_depot_panel(raw))
    run = SimpleRun(panel, value="unitssold")
    summary, detail = run.summary(), run.detail()
    shares = ft.monthly_share_profile(panel, W.validation_cutoff, "unitssold")
    feats = detail_features(detail.select("key", "date", "actual_value"), shares=shares)
    report = (summary.join(pr.depot_hierarchy_map(raw), "key").join(detail.drop("period", "actual_value"), ["key", "date"]).join(feats, ["key", "date"])
              .select(*bt.SUMMARY_COLUMNS, *pr.DEPOT_KEY_PARTS, *[f"{m}{kind}" for m in SIMPLE_MODELS for kind in ("_pred", "_adj_pred")], *FEATURE_COLUMNS))
    return store(spark, report, "depot_detail_report", run_label("depot-report", root))
