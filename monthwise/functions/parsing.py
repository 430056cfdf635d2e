"""Reading the text that users type or export: dates, numbers, flags, key lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.months import _col

# Accepted day layouts: ISO year-month-day, and day-first with one- or
# two-digit day and month and a four-digit year, separated by '/' or '-'.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_SLASH_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
DAY_FIRST_DASH_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}$"

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Separators of a typed key column list: ',', '+', '|', ';', or a lone x/X
# with white space on both sides.
KEY_SPEC_SEPARATOR = r"[,+|;]|(?<=\s)[xX](?=\s)"


def strip_text(c) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_iso_day(c) -> Column:
    """Trimmed ISO ``yyyy-mm-dd`` text as a date; anything else, or a day
    that does not exist, is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_day(c) -> Column:
    """Trimmed text as a calendar day: ISO first, then day-first
    ``d/m/yyyy`` or ``d-m-yyyy``. Impossible days and junk give NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(DAY_FIRST_SLASH_PATTERN), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(DAY_FIRST_DASH_PATTERN), F.try_to_date(t, "d-M-yyyy"))
    )


def parse_decimal(c) -> Column:
    """Trimmed text as a finite double, else NULL ('NaN', '', 'abc', '-')."""
    t = F.trim(_col(c))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def clean_measure(c) -> Column:
    """A numeric measure with NaN read as missing."""
    v = _col(c).try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def normalise_flag(c, default: str = "NA") -> Column:
    """Seasonal flag as typed -> 'Y' or 'N'.

    NULL reads as ``default``; the text is upper-cased and trimmed and is 'Y'
    only when it then starts with the ASCII letter Y.
    """
    t = F.trim(F.upper(F.coalesce(_col(c), F.lit(default))))
    return F.when(t.startswith("Y"), F.lit("Y")).otherwise(F.lit("N"))


def least_flag(c) -> Column:
    """Smallest of the one-letter flags of a group. Taken over their codes, as
    Spark sorts all rows for a minimum of texts but not for one of numbers."""
    return F.char(F.min(F.ascii(_col(c))))


def seeded_flag(key, seed: int = 42) -> Column:
    """A reproducible fair 'Y'/'N' draw from the seed and the key text alone,
    independent of partitioning and of the other keys: 'Y' when the MD5 of
    '<seed>:<key>' ends in an even hex digit."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), _col(key)))
    return F.when(F.substring(digest, 32, 1).isin(*"02468ace"), F.lit("Y")).otherwise(F.lit("N"))


def split_key_spec(c) -> Column:
    """Typed key column list -> ordered array of trimmed, non-empty names.

    'Channel x Chain x Depot' and 'Channel, Chain + Depot' both give
    [Channel, Chain, Depot]; an x inside a word ('Tax') never splits.
    """
    parts = F.split(_col(c), KEY_SPEC_SEPARATOR)
    trimmed = F.transform(parts, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def composite_key(*parts) -> Column:
    """Join key parts with '_' in order; a NULL part is written 'nan'."""
    return F.concat_ws("_", *[F.coalesce(_col(p).cast("string"), F.lit("nan")) for p in parts])
