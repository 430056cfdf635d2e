"""Jobs exposing each model family, decomposition and feature table of the
routed run on its own, over the supplied monthly panel, for every series
and the three standard origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW, FEATURE_COLUMNS
from monthwise.operators import backtest as bt
from monthwise.operators import features as ft
from monthwise.operators import fitted as fm
from monthwise.operators import tree_features as tf
from monthwise.operators import trend_season as ts
from monthwise.operators import tuning
from monthwise.plans.common import run_label, store
from monthwise.plans.full import lowess_trend_rows
from monthwise.plans.supplied import supplied_panel
from monthwise.session import cut_lineage
from monthwise.sources import read_table

W = DEFAULT_WINDOW


def _run_panel(spark, root, models):
    return fm.with_candidates(bt.with_run(supplied_panel(spark, root), W), None, models)


def _fitted_only(spark, root, model: str) -> DataFrame:
    preds = fm.fitted_predictions(_run_panel(spark, root, [model]), "y")
    return preds.select("key", "period", "origin", "h", "date", "pred", "status")


def changepoint_forecast(spark, root):
    return _fitted_only(spark, root, "Prophet")


def holt_winters_seasonal_forecast(spark, root):
    """Holt-Winters with a twelve-month season, additive and (for positive
    series) multiplicative, for the series flagged seasonal."""
    p = fm.with_candidates(bt.with_run(supplied_panel(spark, root).where(F.col("seasonal") == "Y"), W), None,
                           ["HoltWintersAdditive", "HoltWintersMultiplicative"])
    preds = fm.fitted_predictions(p, "y")
    season = F.when(F.col("model") == "HoltWintersAdditive", F.lit("additive")).otherwise(F.lit("multiplicative"))
    return preds.select("key", season.alias("season"), "period", "origin", "h", "date", "pred", "status")


# ------------------------------------------------------------ decompositions

def stl_seasonality(spark, root):
    """Trend, season and rest of every series of two years or more."""
    return ts.seasonal_component(supplied_panel(spark, root)).drop("detrended")


def recency_weighted_season_index(spark, root):
    return ts.recency_weighted_index(supplied_panel(spark, root))


def trend_extrapolation(spark, root, months: int = 3):
    """Trend and seasonal index of every series, both continued some months past its end."""
    panel = supplied_panel(spark, root)
    by_month = Window.partitionBy("key").orderBy("date")
    trend = lowess_trend_rows(panel)
    slope = (F.col("lowess_trend") - F.lag("lowess_trend").over(by_month)) / F.months_between("date", F.lag("date").over(by_month))
    ahead = F.when(F.lead("date").over(by_month).isNull(), F.sequence(F.lit(0), F.lit(months))).otherwise(F.array(F.lit(0)))
    rows = trend.select("*", F.coalesce(slope, F.lit(0.0)).alias("slope"), ahead.alias("ahead")).withColumn("k", F.explode("ahead")).select(
        "key", F.add_months("date", F.col("k")).alias("date"), (F.col("lowess_trend") + F.col("k") * F.col("slope")).alias("lowess_trend"))
    season = ts.recency_weighted_index(panel).withColumnRenamed("season_index", "seasonality")
    return (rows.join(panel.select("key", "date", "y"), ["key", "date"], "left").withColumn("month", F.month("date"))
            .join(season, ["key", "month"]).select("key", "date", "y", "lowess_trend", "seasonality"))


def changepoint_trend(spark, root):
    """Trend of every series as known at the forecast cutoff, at each of its months."""
    p = bt.with_run(supplied_panel(spark, root), W)
    return (tf.trend_season_rows(p, periods=["forecasting"]).where(F.col("date") <= F.col("origin")).select("key", "date", "trend"))


def trend_season_features(spark, root):
    """Per series and origin: the trend and seasonality feature columns at
    every visible month and at the months the origin predicts."""
    return tf.trend_season_rows(bt.with_run(supplied_panel(spark, root), W)).drop("has_trend_model")


# -------------------------------------------------------------- feature tables

def _feature_parts(spark, root):
    p = bt.with_run(supplied_panel(spark, root), W)
    both = cut_lineage(tf.trend_season_rows(p))
    shares = tf.share_by_origin(tf.origin_rows(p))
    return p, both, shares


def direct_feature_table(spark, root):
    """Training rows of the direct tree models: twelve features and the
    lead targets, per series and origin."""
    p, both, shares = _feature_parts(spark, root)
    f = tf.direct_feature_table(p, "y", both, shares).where(F.col("role") == "train")
    return f.select("key", "period", "origin", "date", *FEATURE_COLUMNS,
                    *[F.col("targets")[i].alias(f"target_h{i + 1}") for i in range(3)])


def scoring_feature_rows(spark, root):
    p, both, shares = _feature_parts(spark, root)
    f = tf.direct_feature_table(p, "y", both, shares)
    return tf.scoring_feature_rows(f, both, shares).drop("has_trend_model")


def one_step_feature_table(spark, root):
    """Feature rows for one-step models over each whole series: trend,
    seasonality, lags, rolling statistics, calendar (with quarter-end
    flag), monthly shares as of the validation cutoff and the monthly
    external signals; only complete rows."""
    panel = supplied_panel(spark, root)
    one = bt.with_run(panel, W).withColumn("_vc", F.col("_fc")).withColumn("_tc", F.col("_fc"))
    both = (tf.trend_season_rows(one).where(F.col("origin") == F.lit(W.forecast_cutoff))
          .dropDuplicates(["key", "date"]).select("key", "date", "trend", "seasonality"))
    shares = ft.monthly_share_profile(panel, W.validation_cutoff).withColumnRenamed("avg_monthly_ratio",
                                                                                    "monthly_ratio")
    exog = ft.exog_monthly_means(read_table(spark, root, "exog_monthly"))
    w = ft.by_key_date()
    base = panel.select("key", "date", "y", *[F.lag("y", k).over(w).alias(f"lag{k}") for k in (1, 2, 3)],
                        *ft.rolling_columns("y"), *ft.calendar_columns())
    out = (base.join(both, ["key", "date"], "left").join(shares, ["key", "month"], "left")
           .join(F.broadcast(exog), "date", "left"))
    cols = ["key", "date", "y", "trend", "seasonality", "lag1", "lag2", "lag3", "rolling_mean_3m",
            "rolling_mean_6m", "rolling_std_3m", "year", "month", "quarter", "month_end_flag", "monthly_ratio",
            *ft.EXOG_SIGNALS]
    return out.select(*cols).dropna()


# ------------------------------------------------------------------- tuning

def expanding_window_folds(spark, root):
    return tuning.expanding_window_folds(supplied_panel(spark, root), W.validation_cutoff)


def _tuned(spark, root, family: str) -> DataFrame:
    found = tuning.tune(supplied_panel(spark, root), W.validation_cutoff, family)
    return store(spark, found, f"tuning_{family}", run_label("tuning", root))


def tune_forest(spark, root):
    """Settings of the pooled forest with their errors."""
    return _tuned(spark, root, "forest")


def tune_squared_boost(spark, root):
    return _tuned(spark, root, "squared_boost")


def tune_absolute_boost(spark, root):
    return _tuned(spark, root, "absolute_boost")
