"""Series keys whose parts are spelled differently or missing.

All work is done on the distinct sets of key parts, which are as few as the
series, and not on the lines themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spelled(sets: DataFrame, parts: list[str]) -> DataFrame:
    """Each part as most lines write it; texts count as one without outer spaces and in lower case."""
    plain = lambda c: F.lower(F.trim(c))
    texts = sets.select("lines", F.posexplode(F.array(*parts)).alias("part", "text")).where("text IS NOT NULL")
    chosen = (texts.groupBy("part", plain(F.col("text")).alias("plain"), "text").agg(F.sum("lines").alias("lines"))
              .groupBy("part", "plain").agg(F.min_by("text", F.struct(-F.col("lines"), "text")).alias("text")))
    for k, part in enumerate(parts):
        own = chosen.where(F.col("part") == k).select(F.col("plain").alias("_plain"), F.col("text").alias("_text"))
        sets = sets.join(own, plain(F.col(part)) == F.col("_plain"), "left").withColumn(part, F.col("_text")).drop("_plain", "_text")
    return sets


def _completed(sets: DataFrame, parts: list[str]) -> DataFrame:
    """A single missing part filled in where all sets with the same other parts agree on it."""
    missing = reduce(Column.__add__, [F.col(p).isNull().cast("int") for p in parts])
    without = lambda k: F.array(*[F.lit("") if j == k else F.col(p) for j, p in enumerate(parts)])
    known = sets.where(missing == 0).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), without(k).alias("others"), F.col(p).alias("text")) for k, p in enumerate(parts)])).alias("x")).select("x.*")
    agreed = known.groupBy("part", "others").agg(F.min("text").alias("text"), F.max("text").alias("other")).where("text = other").drop("other")
    gap = F.coalesce(*[F.when(F.col(p).isNull() & (missing == 1), F.lit(k)) for k, p in enumerate(parts)])
    asked = sets.withColumn("part", gap).withColumn("others", F.array(*[F.coalesce(p, F.lit("")) for p in parts]))
    found = asked.join(agreed, ["part", "others"], "left")
    return found.select([F.coalesce(p, F.when(F.col("part") == k, F.col("text"))).alias(p) if p in parts else F.col(p)
                         for p in sets.columns for k in [parts.index(p) if p in parts else -1]])


def repaired_keys(sets: DataFrame, parts: list[str]) -> DataFrame:
    """``sets`` with repaired ``parts``; ``lines`` tells how many lines have each set. Other columns stay."""
    return _completed(_spelled(sets, parts), parts)
