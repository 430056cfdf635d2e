"""Which series have a yearly season, told from their values."""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import month_index

#: Months that a series needs to be tested.
LEAST_MONTHS = 24


def detected_seasons(panel: DataFrame, cutoff: dt.date, value: str = "y") -> DataFrame:
    """(key, n_months, wave_share, seasonal) from the months up to ``cutoff``.

    ``wave_share`` is the part of the squared residuals of a straight line that
    a yearly wave explains. The series is seasonal when the wave is worth its
    two parameters by Akaike's criterion. Both fits follow from the covariances
    of time, wave and values, so one aggregation serves all series.
    """
    turn = 2 * F.pi() * F.col("t") / 12
    x = panel.where(F.col("date") <= F.lit(cutoff)).select("key", F.col(value).cast("double").alias("y"), month_index("date").cast("double").alias("t")) \
        .withColumn("c", F.cos(turn)).withColumn("s", F.sin(turn))
    pairs = ["".join(p) for p in combinations_with_replacement("tcsy", 2)]
    cov = x.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), *[F.covar_pop(*p).alias(p) for p in pairs])
    order = "tcsy"
    # what is left of each covariance without the straight line; unknown for a single month, which has none
    rest = lambda a, b: F.col(a + b) - F.try_divide(F.col("t" + a) * F.col("t" + b), F.col("tt"))
    left = cov.select("key", "n", "mean", "yy", *[rest(*sorted(p, key=order.index)).alias(f"r{p}") for p in ("cc", "cs", "ss", "cy", "sy", "yy")])
    det = F.col("rcc") * F.col("rss") - F.col("rcs") ** 2
    both = F.try_divide(F.col("rss") * F.col("rcy") ** 2 - 2 * F.col("rcs") * F.col("rcy") * F.col("rsy") + F.col("rcc") * F.col("rsy") ** 2, det)
    one = F.greatest(F.try_divide(F.col("rcy") ** 2, F.col("rcc")), F.try_divide(F.col("rsy") ** 2, F.col("rss")))
    # months all half a year apart leave one direction of the wave only
    gain = F.when(det > 1e-9 * F.col("rcc") * F.col("rss"), both).otherwise(one)
    exact = F.col("ryy") <= 1e-12 * F.col("yy") + 1e-24 * F.col("mean") ** 2
    share = F.when((F.col("n") >= LEAST_MONTHS) & ~exact, F.least(F.greatest(F.try_divide(gain, F.col("ryy")), F.lit(0.0)), F.lit(1.0)))
    limit = 1 - F.pow(F.col("n").cast("double"), -2 / F.col("n"))
    return left.withColumn("wave_share", share).select(
        "key", F.col("n").alias("n_months"), "wave_share", F.when(F.col("wave_share") > limit, "Y").otherwise("N").alias("seasonal"))
