"""Month arithmetic on DATE columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (dt.date, dt.datetime)):
        return F.lit(c)
    return F.col(c)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def month_index(c) -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def add_months_col(c, n) -> Column:
    return F.add_months(_col(c), n if isinstance(n, Column) else F.lit(int(n)))


def month_seq(start, stop) -> Column:
    """Array of month starts from ``start`` to ``stop`` inclusive (empty when
    ``stop`` is before ``start``)."""
    s, e = _col(start), _col(stop)
    return F.when(
        e >= s, F.sequence(s, e, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))
