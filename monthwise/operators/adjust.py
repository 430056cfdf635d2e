"""Forecast adjustments: recent-range clamp, negative repair, bands and
clipping. All are window or aggregate expressions over the key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_index



def by_key():
    return Window.partitionBy("key")


def by_key_date():
    return Window.partitionBy("key").orderBy("date")


def recent_range_bounds(panel: DataFrame, origin: dt.date, rows: int = 6, value: str = "y") -> DataFrame:
    """Clamp range from the last ``rows`` rows on or before ``origin``:
    lower = max(min, 0), upper = max. Keys with fewer rows get no bounds."""
    last_first = Window.partitionBy("key").orderBy(F.col("date").desc())
    recent = (
        panel.where(F.col("date") <= F.lit(origin))
        .withColumn("_rn", F.row_number().over(last_first))
        .where(F.col("_rn") <= rows)
    )
    b = recent.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return b.where(F.col("_n") == rows).select(
        "key", F.greatest(F.col("_lo"), F.lit(0.0)).alias("lower_bound"), F.col("_hi").alias("upper_bound"))


def clamp(f: Column, lower: Column, upper: Column) -> Column:
    """Upper bound first, then lower bound; NULL bounds leave ``f`` alone."""
    capped = F.when(upper.isNotNull() & (f > upper), upper).otherwise(f)
    return F.when(lower.isNotNull() & (capped < lower), lower).otherwise(capped)


def negative_value_repair(panel: DataFrame, cutoff: dt.date, value: str = "y", out: str = "adj_y") -> DataFrame:
    """From ``cutoff`` on (inclusive), a negative value takes the smallest
    positive value of that span, else the latest value before the cutoff.
    Keys with nothing before the cutoff, and earlier rows, are unchanged."""
    c = F.lit(cutoff)
    d, v = F.col("date"), F.col(value)
    after = d >= c
    min_pos = F.min(F.when(after & (v > 0), v)).over(by_key())
    last_before = F.max_by(v, F.when((d < c) & v.isNotNull(), d)).over(by_key())
    has_before = F.count(F.when(d < c, F.lit(1))).over(by_key()) > 0
    repaired = F.when(after & (v < 0) & has_before, F.coalesce(min_pos, last_before, v)).otherwise(v)
    return panel.select("key", "date", value, repaired.alias(out))


def monthly_bands(grid: DataFrame, train_till: dt.date, value: str = "actual_value", window: int = 3) -> DataFrame:
    """Upper and lower bands per key from a monthly grid (key, date, value).

    On rows up to ``train_till``: centred rolling max and min over
    ``window`` rows (full windows only), forward filled; leading rows with
    no band yet are dropped; a centred mean over ``window`` rows with mirrored
    edges smooths them, and a least-squares line on row position extends them over
    the key's remaining months, floored by the recent band minimum and the
    recent actuals (the lower band also at 0). Keys with fewer than
    ``window`` training rows get no bands.
    """
    lo_off, hi_off = -(window // 2), (window - 1) // 2
    frame = by_key_date().rowsBetween(lo_off, hi_off)
    ffill = by_key_date().rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    last_month = grid.groupBy("key").agg(F.max("date").alias("_end"))
    train = grid.where(F.col("date") <= F.lit(train_till))
    full = F.count(v).over(frame) == window
    t = train.select(
        "key", "date", value,
        F.count(F.lit(1)).over(by_key()).alias("_n"),
        F.when(full, F.max(v).over(frame)).alias("_rmax"),
        F.when(full, F.min(v).over(frame)).alias("_rmin"),
    ).where(F.col("_n") >= window)
    t = t.select("key", "date", value,
                 F.last("_rmax", ignorenulls=True).over(ffill).alias("_up"),
                 F.last("_rmin", ignorenulls=True).over(ffill).alias("_lo"))
    t = t.where(F.col("_up").isNotNull() & F.col("_lo").isNotNull())

    def smooth(c: str) -> Column:
        """Centred mean over ``window`` rows; beyond its ends the series is mirrored."""
        every = F.collect_list(c).over(by_key_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        row, n = F.row_number().over(by_key_date()) - 1, F.size(every)

        def at(k: int) -> Column:
            place = row + k
            place = F.when(place < 0, -place - 1).when(place >= n, 2 * n - place - 1).otherwise(place)
            return F.get(every, place)

        return sum((at(k) for k in range(lo_off, hi_off + 1)), F.lit(0.0)) / window

    backwards = Window.partitionBy("key").orderBy(F.col("date").desc())
    t = t.select("key", "date", value, smooth("_up").alias("upper_band"), smooth("_lo").alias("lower_band"),
                 (F.row_number().over(by_key_date()) - 1).alias("_pos"),
                 F.row_number().over(backwards).alias("_rdesc"), F.count(v).over(backwards).alias("_actuals"))
    recent = F.col("_rdesc") <= window
    recent_actual = F.when(F.col("_actuals") <= window, v)  # NULL where the month has no actual
    fit = t.groupBy("key").agg(
        F.count(F.lit(1)).alias("_m"), F.max("date").alias("_last"),
        F.coalesce(F.regr_slope("upper_band", "_pos"), F.lit(0.0)).alias("_su"),
        F.coalesce(F.regr_intercept("upper_band", "_pos"), F.avg("upper_band")).alias("_iu"),
        F.coalesce(F.regr_slope("lower_band", "_pos"), F.lit(0.0)).alias("_sl"),
        F.coalesce(F.regr_intercept("lower_band", "_pos"), F.avg("lower_band")).alias("_il"),
        F.min(F.when(recent, F.col("upper_band"))).alias("_minu"),
        F.min(F.when(recent, F.col("lower_band"))).alias("_minl"),
        F.min(recent_actual).alias("_amin"), F.max(recent_actual).alias("_amax"),
    ).join(last_month, "key")
    gap = (month_index("_end") - month_index("_last")).cast("int")
    fut = fit.where(gap > 0).select("*", F.explode(F.sequence(F.lit(1), gap)).alias("_k"))
    x = F.col("_m") - 1 + F.col("_k")
    min_upper = F.greatest(F.col("_minu"), F.col("_amax"))
    min_lower = F.greatest(F.col("_minl"), F.greatest(F.col("_amin"), F.lit(0.0)))
    future = fut.select(
        "key", F.add_months("_last", F.col("_k")).alias("date"), F.lit(None).cast("double").alias(value),
        F.greatest(F.col("_iu") + F.col("_su") * x, min_upper).alias("upper_band"),
        F.greatest(F.col("_il") + F.col("_sl") * x, min_lower).alias("lower_band"),
    )
    return t.select("key", "date", value, "upper_band", "lower_band").unionByName(future)


def clip_to_bands(summary: DataFrame, bands: DataFrame,
                  columns=("fcst_best_raw_model_unadjusted", "fcst_best_raw_model_adjusted",
                           "fcst_best_adj_model_adjusted")) -> DataFrame:
    """Clip the champion forecasts of forecasting months into the bands;
    months without a band are unchanged."""
    b = bands.select("key", "date", F.col("lower_band").alias("_lo"), F.col("upper_band").alias("_hi"))
    j = summary.join(b, ["key", "date"], "left")
    fut = F.col("period") == "forecasting"
    out = [
        F.when(fut & F.col(c).isNotNull() & F.col("_lo").isNotNull(),
               F.least(F.greatest(F.col(c), F.col("_lo")), F.col("_hi"))).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in summary.columns
    ]
    return j.select(*out)
