"""Forecasts from a file that a user uploads, with column names of their own."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions import composite_key, normalise_flag, parse_day, parse_decimal, split_key_spec
from monthwise.operators.prepare import monthly_panel
from monthwise.plans.common import run_label, store, table_path
from monthwise.plans.supplied import SimpleRun
from monthwise.sources import bind_columns, read_sales_csv, write_csv


@dataclass(frozen=True)
class Roles:
    """Which columns of an upload mean what; names match ignoring case.

    ``keys`` lists the key columns as typed, for example 'Region x Brand'.
    Without a ``flag`` column no series counts as seasonal.
    """

    date: str
    target: str
    keys: str
    flag: str | None = None


def upload_panel(rows: DataFrame, roles: Roles) -> DataFrame:
    """Monthly panel of an upload. Rows without a readable date are left out, unreadable numbers count as missing.

    Raises a ValueError that names the missing columns before any row is read.
    """
    keys = rows.sparkSession.range(1).select(split_key_spec(F.lit(roles.keys))).first()[0]
    if not keys:
        raise ValueError("no key column is named")
    named = [roles.date, roles.target, *keys, *([roles.flag] if roles.flag else [])]
    bound = bind_columns(rows, list(dict.fromkeys(named)))
    column = lambda name: F.col(f"`{name}`")
    flag = normalise_flag(column(roles.flag)) if roles.flag else None
    return monthly_panel(bound, composite_key(*map(column, keys)), parse_day(column(roles.date)), parse_decimal(column(roles.target)), flag)


def forecast_upload(spark: SparkSession, path: str, roles: Roles) -> DataFrame:
    """Forecast the series of an uploaded CSV with the simple models; the
    summary is also written as CSV with a header, for the user to download."""
    summary = SimpleRun(upload_panel(read_sales_csv(spark, path), roles)).summary()
    label = run_label("upload", path, roles)
    kept = store(spark, summary, "upload_summary", label)
    write_csv(kept, f"{table_path(spark, 'upload_downloads')}/{label}")
    return kept
