"""Forecast models learned from all series together.

Each row of the feature table is one series at one month, looking one or more
months ahead. Values are divided by the series' own recent level, so small and
large series teach the same model, and a series of two months is forecast by
what longer ones have shown. Training and scoring are Spark ML jobs over that
table; nothing is fitted for a single series.

For every origin a model learns only from target months up to it, and features
use nothing after the month they are taken at.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import RunWindow
from monthwise.functions import month_seq
from monthwise.operators.features import EXOG_SIGNALS, exog_monthly_means
from monthwise.session import cut_lineage, spread_by_key

HISTORY_FEATURES = ["last_value", "mean_3m", "mean_6m", "mean_12m", "spread_12m", "same_month_last_year", "months_known",
                    "steps_ahead", "target_quarter", "season_sine", "season_cosine"]
#: Labels are multiples of 1 / STEPS, so that sums over many rows are exact in any order and reruns agree.
STEPS = 1024
#: Labels beyond these multiples of a series' level count as these.
LOWEST, HIGHEST = -2, 8
SEED = 42
#: Rows that make a task of a boosted fit worth its start.
TASK_ROWS = 250_000
#: Families that draw rows for each partition, so that other partitions would change their forecasts.
DRAWING = {"forest"}


def estimators() -> dict:
    """A fresh Spark ML regressor for each family."""
    common = {"featuresCol": "features", "labelCol": "label", "predictionCol": "ratio"}
    return {
        "forest": RandomForestRegressor(numTrees=30, maxDepth=7, minInstancesPerNode=5, seed=SEED, **common),
        "squared_boost": GBTRegressor(maxIter=12, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=SEED, lossType="squared", **common),
        "absolute_boost": GBTRegressor(maxIter=12, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=SEED, lossType="absolute", **common),
        "linear": LinearRegression(regParam=0.01, solver="normal", **common),
    }


def feature_rows(panel: DataFrame, window: RunWindow, exog: DataFrame | None = None, value: str = "y") -> tuple[DataFrame, list[str]]:
    """(key, base, h, date, scale, label, features...) for every month ``base`` of every series from its first
    month to the last origin, and the names of the features. ``label`` is NULL where ``date`` has no value."""
    last, reach = window.forecast_cutoff, max(steps for _, _, steps in periods(window))
    by_month = Window.partitionBy("key").orderBy("date")
    seen = panel.where(F.col("date") <= F.lit(last)).select("key", "date", F.col(value).cast("double").alias("y"))
    gap_end = F.coalesce(F.add_months(F.lead("date").over(by_month), -1), F.lit(last))
    grid = seen.withColumn("gap_end", gap_end).select("key", "date", "y", F.explode(month_seq("date", "gap_end")).alias("base")).select(
        "key", F.col("base").alias("date"), F.when(F.col("base") == F.col("date"), F.col("y")).alias("y"))
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    back = lambda f, months: f.over(by_month.rowsBetween(1 - months, 0))
    level = lambda w: F.nullif(F.avg(F.abs("y")).over(w), F.lit(0.0))
    ahead = F.array(*[F.struct(F.lit(h).alias("h"), F.lead("y", h).over(by_month).alias("target"),
                               F.lag("y", 12 * math.ceil(h / 12) - h).over(by_month).alias("year_before")) for h in range(1, reach + 1)])
    rows = grid.select(
        "key", F.col("date").alias("base"), F.last("y", True).over(so_far).alias("last_value"),
        *[back(F.avg("y"), n).alias(f"mean_{n}m") for n in (3, 6, 12)], back(F.stddev_pop("y"), 12).alias("spread_12m"),
        F.log1p(F.count("y").over(so_far).cast("double")).alias("months_known"),
        F.coalesce(level(by_month.rowsBetween(-11, 0)), level(so_far), F.lit(1.0)).alias("scale"), ahead.alias("ahead")).withColumn("a", F.explode("ahead"))
    date = F.add_months("base", F.col("a.h"))
    share = lambda c: F.coalesce(F.col(c) / F.col("scale"), F.col("last_value") / F.col("scale"))
    turn = 2 * math.pi / 12 * F.month(date)
    label = F.round(F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.col("a.target") / F.col("scale"))) * STEPS) / STEPS
    rows = rows.select(
        "key", "base", F.col("a.h").alias("h"), date.alias("date"), "scale", label.alias("label"),
        *[share(c).alias(c) for c in ("last_value", "mean_3m", "mean_6m", "mean_12m")], F.coalesce(F.col("spread_12m") / F.col("scale"), F.lit(0.0)).alias("spread_12m"),
        F.coalesce(F.col("a.year_before") / F.col("scale"), share("mean_12m")).alias("same_month_last_year"), "months_known",
        F.col("a.h").cast("double").alias("steps_ahead"), F.quarter(date).cast("double").alias("target_quarter"),
        F.sin(turn).alias("season_sine"), F.cos(turn).alias("season_cosine"))
    if exog is None:
        return rows, HISTORY_FEATURES
    # one row for each calendar month; signals are read at the base month, which every origin knows
    signals = exog_monthly_means(exog).select(F.col("date").alias("base"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in EXOG_SIGNALS])
    return rows.join(F.broadcast(signals), "base", "left").fillna(0.0, EXOG_SIGNALS), [*HISTORY_FEATURES, *EXOG_SIGNALS]


def periods(window: RunWindow) -> list[tuple[str, object, int]]:
    """Name, origin and number of months ahead of the three periods."""
    months = lambda a, b: 12 * (b.year - a.year) + b.month - a.month
    steps = [months(window.validation_cutoff, window.test_cutoff), months(window.test_cutoff, window.forecast_cutoff), window.horizon]
    return [(period, origin, n) for (period, origin), n in zip(window.origins, steps)]


def learn(rows: DataFrame, features: list[str], family: str) -> PipelineModel | None:
    """A model of one family from the rows that have a label; None without any."""
    known = rows.where("label IS NOT NULL")
    if not known.take(1):
        return None
    gather = VectorAssembler(inputCols=features, outputCol="features")
    return PipelineModel([gather, estimators()[family].fit(gather.transform(known))])


def in_long_tasks(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` in no more partitions than keep all cores busy, and how many fits to run at a time.

    Boosting runs a short job for each level of each tree, which takes longer
    to start than to run if little data lie in many partitions. Fits that fill
    all cores on their own take turns, as each keeps its rows in memory.
    """
    cores, wanted = rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS
    return rows.coalesce(max(cores, wanted)), 4 if wanted < 4 * cores else 1


def importances(model: PipelineModel, features: list[str]) -> list[float]:
    """Weight of each feature: its share of the trees' gain, or of a linear model's coefficients."""
    fitted = model.stages[-1]
    weights = fitted.featureImportances if hasattr(fitted, "featureImportances") else fitted.coefficients
    total = sum(abs(w) for w in weights.toArray()) or 1.0
    return [float(abs(w) / total) for w in weights.toArray()]


def forecasts(panel: DataFrame, window: RunWindow, families: list[str], exog: DataFrame | None = None,
              value: str = "y") -> tuple[DataFrame, DataFrame]:
    """Forecasts (family, key, period, origin, h, date, pred) of every series with a month up to the origin, never
    NULL and never below 0, and the importance of each feature (family, period, feature, importance)."""
    spark = panel.sparkSession
    rows, features = feature_rows(panel, window, exog, value)
    # a fixed partitioning and order, computed once: every fit reads the same rows in the same way
    every = cut_lineage(spread_by_key(rows, "key").sortWithinPartitions("key", "base", "h"))
    packed, at_once = in_long_tasks(every)

    def one(family: str, period: str, origin, steps: int) -> tuple[DataFrame, list[tuple]]:
        rows = every if family in DRAWING else packed
        model = learn(rows.where(F.col("date") <= F.lit(origin)), features, family)
        asked = rows.where((F.col("base") == F.lit(origin)) & (F.col("h") <= steps))
        scored = asked.withColumn("ratio", F.col("last_value")) if model is None else model.transform(asked)
        pred = F.greatest(F.col("ratio") * F.col("scale"), F.lit(0.0))
        weights = [] if model is None else [(family, period, f, w) for f, w in zip(features, importances(model, features))]
        return scored.select(F.lit(family).alias("family"), "key", F.lit(period).alias("period"), F.lit(origin).alias("origin"), "h", "date", pred.alias("pred")), weights

    # the fits wait for each other's small jobs less when they run side by side
    with ThreadPoolExecutor(at_once) as pool:
        done = list(pool.map(lambda job: one(*job), [(f, *p) for f in families for p in periods(window)]))
    weights = spark.createDataFrame([w for _, own in done for w in own], "family string, period string, feature string, importance double")
    return reduce(DataFrame.union, [scored for scored, _ in done]), weights
