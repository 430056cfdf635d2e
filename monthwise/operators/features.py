"""Per-month features for the tree models, all window or aggregate
expressions over the key partitioning.

Lags, rolling statistics and lead targets count *rows* of the key, not
calendar months: across a missing month the previous row is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_start
from monthwise.functions.parsing import clean_measure



def by_key():
    return Window.partitionBy("key")


def by_key_date():
    return Window.partitionBy("key").orderBy("date")


def lag_features(panel: DataFrame, value: str = "y", lags=(1, 2, 3)) -> DataFrame:
    """y of the 1st, 2nd and 3rd earlier row of the same key."""
    return panel.select("key", "date", value, *[F.lag(value, k).over(by_key_date()).alias(f"lag{k}") for k in lags])


def _rolling(value: str, n: int, fn):
    frame = by_key_date().rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, fn(value).over(frame))


def rolling_columns(value: str = "y"):
    """Mean of the previous 3 and 6 rows and sample spread of the previous 3,
    NULL unless the window is full."""
    return [
        _rolling(value, 3, F.avg).alias("rolling_mean_3m"),
        _rolling(value, 6, F.avg).alias("rolling_mean_6m"),
        _rolling(value, 3, F.stddev_samp).alias("rolling_std_3m"),
    ]


def rolling_features(panel: DataFrame, value: str = "y") -> DataFrame:
    return panel.select("key", "date", *rolling_columns(value))


def calendar_columns(date_col: str = "date"):
    d = F.col(date_col)
    return [
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.when(F.month(d).isin(3, 6, 9, 12), F.lit(1)).otherwise(F.lit(0)).alias("month_end_flag"),
    ]


def calendar_features(panel: DataFrame) -> DataFrame:
    return panel.select("key", "date", *calendar_columns())


def lead_targets(panel: DataFrame, value: str = "y", horizon: int = 3) -> DataFrame:
    """y of the next ``horizon`` rows; only rows that have all of them."""
    leads = [F.lead(value, h).over(by_key_date()).alias(f"target_h{h}") for h in range(1, horizon + 1)]
    has_all = F.lead(F.lit(1), horizon).over(by_key_date())
    return (
        panel.select("key", "date", *leads, has_all.alias("_has"))
        .where(F.col("_has").isNotNull()).drop("_has")
    )


def _twelve_months(per_month: DataFrame, keys: DataFrame, value: str, out: str) -> DataFrame:
    """Spread (key, month, value) over months 1..12, 1/12 where absent.

    The per-key month map holds at most 12 entries, so this is a bounded
    per-key lookup rather than a join against a keys x months grid.
    """
    maps = per_month.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("month", value))).alias("_m"))
    return (
        keys.join(maps, "key", "left")
        .select("key", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "_m")
        .select("key", "month", F.coalesce(F.try_element_at("_m", F.col("month")), F.lit(1.0 / 12)).alias(out))
    )


def monthly_share_profile(panel: DataFrame, cutoff: dt.date, value: str = "y") -> DataFrame:
    """Average share of the calendar-year total per key and month of the
    year, from rows up to ``cutoff``; a year's total that is not above 0
    gives share 0; months without rows get 1/12. Not rescaled."""
    t = panel.where(F.col("date") <= F.lit(cutoff)).select(
        "key", value, F.year("date").alias("_yr"), F.month("date").alias("month"))
    total = F.sum(value).over(Window.partitionBy("key", "_yr"))
    shares = t.withColumn("_share", F.when(total > 0, F.col(value) / total).otherwise(F.lit(0.0)))
    per_month = shares.groupBy("key", "month").agg(F.avg("_share").alias("_avg"))
    keys = t.select("key").distinct()
    return _twelve_months(per_month, keys, "_avg", "avg_monthly_ratio")


def positive_sales_profile(panel: DataFrame, cutoff: dt.date, value: str = "y") -> DataFrame:
    """Per key and month of the year: mean of positive values up to
    ``cutoff`` divided by the sum of those monthly means; 1/12 for months
    (or keys) without a positive value. Not rescaled."""
    t = panel.where(F.col("date") <= F.lit(cutoff))
    means = (
        t.where(F.col(value) > 0).groupBy("key", F.month("date").alias("month"))
        .agg(F.avg(value).alias("_mean"))
    )
    ratios = means.withColumn("_ratio", F.col("_mean") / F.sum("_mean").over(by_key()))
    keys = t.select("key").distinct()
    return _twelve_months(ratios, keys, "_ratio", "ratio")


EXOG_SIGNALS = ["promo_depth", "price_index", "holiday_days", "temperature_c"]


def exog_monthly_means(exog: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Weekly external signals -> one row per month with each signal's mean
    (NULL and NaN ignored)."""
    signals = [c for c in exog.columns if c != date_col]
    return exog.groupBy(month_start(date_col).alias("date")).agg(
        *[F.avg(clean_measure(c)).alias(c) for c in signals])


def exog_month_features(panel: DataFrame, exog: DataFrame, value: str = "y") -> DataFrame:
    """Attach the monthly signal means to every panel month (joined on the
    month alone). The monthly table has one row per calendar month, a size
    bounded by the calendar, so it is broadcast."""
    m = exog_monthly_means(exog)
    return panel.select("key", "date", value).join(F.broadcast(m), "date", "left")
