"""Column expressions: parsing of typed-in text, flags, labels and months.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so it stays inside whole-stage code generation.
"""

from monthwise.functions.parsing import (
    parse_day, parse_iso_day, parse_decimal, least_flag, normalise_flag, seeded_flag,
    split_key_spec, composite_key, strip_text,
)
from monthwise.functions.labels import hist_range_label, routing_bucket
from monthwise.functions.months import month_start, month_index, add_months_col, month_seq

__all__ = [
    "parse_day", "parse_iso_day", "parse_decimal", "least_flag", "normalise_flag", "seeded_flag",
    "split_key_spec", "composite_key", "strip_text",
    "hist_range_label", "routing_bucket",
    "month_start", "month_index", "add_months_col", "month_seq",
]
