"""Fits of single series, many at a time.

Each series becomes one row with its days and values in order, and Spark hands
these rows to a NumPy function in batches. Starting Python and pandas for every
single series would cost more than most fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.session import spread_by_key


def fit_series_batches(panel: DataFrame, fit: Callable[[pd.DataFrame], pd.DataFrame], schema: str, value: str = "y",
                       per_key: list[Column] | None = None) -> DataFrame:
    """Rows that ``fit`` returns for batches of series: (key, days, y, ...).

    ``days`` counts from 1970-01-01 and ascends. ``per_key`` adds aggregates
    over the rows of a key. Batches say nothing about each other.
    """
    rows = spread_by_key(panel, "key").groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col(value).cast("double").alias("y")))).alias("_s"), *(per_key or []))
    rows = rows.withColumn("days", F.col("_s.day")).withColumn("y", F.col("_s.y")).drop("_s")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["y"] = [np.asarray(y, dtype=float) for y in batch["y"]]
                yield fit(batch)
    return rows.mapInPandas(run, schema)


def months_of(days: np.ndarray) -> np.ndarray:
    """Running month numbers (12 x year + month - 1) of days since 1970-01-01."""
    return np.asarray(days).astype("datetime64[D]").astype("datetime64[M]").astype(np.int64) + 1970 * 12


def month_date(number: Column) -> Column:
    """First day of the month with a running number."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
