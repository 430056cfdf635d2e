"""Trend and season of single series.

The seasonal component is a Spark expression: what is left of each month after
its centred yearly mean, by month of the year. The smooth trend that can be
continued past the data is a small least-squares fit for each series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.decompose import dense_months

#: Months that a trend fit needs, and those for a yearly season.
LEAST_MONTHS, SEASON_MONTHS = 5, 24


def seasonal_component(panel: DataFrame, value: str = "y") -> DataFrame:
    """(key, date, trend, detrended, seasonal, residual) for each observed month of the series that span two years.

    The trend is the mean over a year around the month, shorter at the ends.
    The season is the median of what is left in the same month of all years,
    so single outliers move it little, and has mean 0 over the year.
    """
    span, by_month = Window.partitionBy("key"), Window.partitionBy("key").orderBy("date")
    around = by_month.rowsBetween(-6, 6)
    # the months half a year before and after are the same month of the year, so each counts half
    halves = [F.lag(value, 6).over(by_month), F.lead(value, 6).over(by_month)]
    half_sum = sum((F.coalesce(0.5 * h, F.lit(0.0)) for h in halves), F.lit(0.0))
    half_count = sum((F.when(h.isNotNull(), 0.5).otherwise(0.0) for h in halves), F.lit(0.0))
    grid = dense_months(panel, value=value).select(
        "key", "date", F.col(value).alias("y"), F.count(F.lit(1)).over(span).alias("n"),
        ((F.sum(value).over(around) - half_sum) / (F.count(value).over(around) - half_count)).alias("trend"))
    left = grid.where((F.col("n") >= SEASON_MONTHS) & F.col("y").isNotNull()).withColumn("detrended", F.col("y") - F.col("trend"))
    by_month = left.groupBy("key", F.month("date").alias("month")).agg(F.median("detrended").alias("s"))
    season = by_month.select("key", "month", (F.col("s") - F.avg("s").over(span)).alias("seasonal"))
    return left.withColumn("month", F.month("date")).join(season, ["key", "month"]).select(
        "key", "date", "trend", "detrended", "seasonal", (F.col("detrended") - F.col("seasonal")).alias("residual"))


def recency_weighted_index(panel: DataFrame, value: str = "y", alpha: float = 0.85) -> DataFrame:
    """(key, month, season_index) for all twelve months of every series: its values above the trend, averaged with
    weight ``alpha`` for each year of age; 0 for months without any and for series shorter than two years."""
    parts = seasonal_component(panel, value)
    age = F.max(F.year("date")).over(Window.partitionBy("key")) - F.year("date")
    weighted = parts.select("key", F.month("date").alias("month"), F.pow(F.lit(alpha), age).alias("w"), F.greatest("detrended", F.lit(0.0)).alias("v"))
    known = weighted.groupBy("key", "month").agg((F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("season_index"))
    months = panel.select("key").distinct().select("key", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return months.join(known, ["key", "month"], "left").fillna(0.0, ["season_index"])


def trend_and_season(months: np.ndarray, y: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Piecewise-linear trend and yearly waves of one series at the months ``at``; None under LEAST_MONTHS values.

    Ridge regression: bends of the trend cost, so that it goes on straight where the data don't ask for one.
    """
    n = len(y)
    if n < LEAST_MONTHS:
        return None
    first, span = months[0], max(int(months[-1] - months[0]), 1)
    knots = np.linspace(0, 0.8, min(6, n // 6) + 2)[1:-1]
    waves = np.arange(1, 4 if span + 1 >= SEASON_MONTHS else 1)

    def columns(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        t, turn = (m - first) / span, 2 * np.pi * m[:, None] * waves / 12
        return (np.column_stack([np.ones(len(m)), t, np.maximum(t[:, None] - knots, 0)]), np.hstack([np.sin(turn), np.cos(turn)]))

    scale = np.abs(y).mean() or 1.0
    trend, season = columns(months)
    x = np.hstack([trend, season])
    cost = np.concatenate([[1e-6, 1e-3], np.full(len(knots), 0.3), np.full(season.shape[1], 0.1)])
    w = np.linalg.solve(x.T @ x + np.diag(cost), x.T @ (y / scale)) * scale
    trend, season = columns(at)
    return trend @ w[:trend.shape[1]], season @ w[trend.shape[1]:]
