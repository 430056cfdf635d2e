"""Trend and seasonal decomposition of each series.

The calendar moving average is a window over a gap-expanded monthly grid.
The robust smoothers (LOWESS, STL) are grouped fits: Spark groups the
panel by key and each task fits the series it holds with a short NumPy
routine, returning rows; a series is at most a few hundred months, so a
group never grows with the size of the data set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_seq



def by_key():
    return Window.partitionBy("key")


def by_key_date():
    return Window.partitionBy("key").orderBy("date")


def dense_months(panel: DataFrame, last: dt.date | None = None, value: str = "y") -> DataFrame:
    """Each key's months from its first row to its last row (or ``last``),
    missing months included with a NULL value. Built by expanding each row
    over the gap before the next one, so no calendar join is needed."""
    p = panel if last is None else panel.where(F.col("date") <= F.lit(last))
    nxt = F.lead("date").over(by_key_date())
    g = p.select("key", "date", value, F.coalesce(F.add_months(nxt, -1), F.col("date")).alias("_stop"))
    return g.select("key", "date", value, F.explode(month_seq(F.col("date"), F.col("_stop"))).alias("_m")).select(
        "key", F.col("_m").alias("date"), F.when(F.col("_m") == F.col("date"), F.col(value)).alias(value))


def moving_average_trend(panel: DataFrame, cutoff: dt.date, value: str = "y", months: int = 9) -> DataFrame:
    """Trailing mean over ``months`` calendar months (current included) of
    the key's observed months, on every month from its first to its last
    month up to ``cutoff``; NULL when the window holds no observed month."""
    d = dense_months(panel, cutoff, value)
    w = by_key_date().rowsBetween(-(months - 1), 0)
    return d.select("key", "date", F.avg(value).over(w).alias(f"ma{months}"))
