"""History-range labels and routing buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.months import _col

# History range labels by number of months (en dash, U+2013).
RANGE_36_PLUS = "36+"
RANGE_25_36 = "25–36"
RANGE_13_24 = "13–24"
RANGE_7_12 = "7–12"
RANGE_UNDER_6 = "<6"
BUCKET_24_PLUS = "24+"


def hist_range_label(n) -> Column:
    """Month count -> history range: >=36 '36+', 25-35 '25–36', 13-24 '13–24',
    7-12 '7–12', else '<6' (so 6 months give '<6')."""
    n = _col(n)
    return (
        F.when(n >= 36, F.lit(RANGE_36_PLUS))
        .when(n >= 25, F.lit(RANGE_25_36))
        .when(n >= 13, F.lit(RANGE_13_24))
        .when(n >= 7, F.lit(RANGE_7_12))
        .otherwise(F.lit(RANGE_UNDER_6))
    )


def routing_bucket(label) -> Column:
    """History range -> routing bucket: the two longest ranges share '24+'."""
    label = _col(label)
    return F.when(label.isin(RANGE_36_PLUS, RANGE_25_36), F.lit(BUCKET_24_PLUS)).otherwise(label)
