"""From raw sales rows to the monthly panel.

The raw rows are reduced to one row per (key, month) first: that aggregation
is partial (map-side combine), so even a key holding a third of all rows
leaves each map task as one row per month, and the shuffle is keyed by
(key, month), spreading a hot key's months over many reducers. Key-level
facts (the seasonal flag, the month count) are then windows over that
already-small monthly panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import (
    composite_key, hist_range_label, least_flag, month_start, normalise_flag, parse_day,
    parse_decimal, parse_iso_day, seeded_flag,
)
from monthwise.functions.parsing import clean_measure
from monthwise.sources.tables import DEPOT_COLUMNS, NODE_COLUMNS, bind_columns

PANEL_SCHEMA_COLUMNS = ["key", "date", "y", "seasonal", "hist_range"]
DEPOT_KEY_PARTS = ["Channel", "Chain", "Depot", "SubCat", "SKU"]
NODE_HIERARCHY = ["Platform", "business_unit", "small_c", "brand", "basepack"]


def monthly_panel(
    rows: DataFrame,
    key: Column,
    day: Column,
    value: Column,
    flag: Column | None = None,
    target: str = "y",
    scope: list[str] | None = None,
) -> DataFrame:
    """Aggregate rows to (key, month) and label each key.

    ``value`` NULL/NaN adds nothing; a month with no number is 0. ``flag`` is
    a per-row 'Y'/'N' column (default all 'N'); a key is 'N' if any row is.
    ``hist_range`` comes from the key's number of months. ``scope`` columns
    (e.g. a request id) are carried as extra grouping keys.
    """
    scope = list(scope or [])
    flag = F.lit("N") if flag is None else flag
    monthly = (
        rows.select(*scope, key.alias("key"), month_start(day).alias("date"),
                    clean_measure(value).alias("_v"), flag.alias("_flag"))
        .where(F.col("key").isNotNull() & F.col("date").isNotNull())
        .groupBy(*scope, "key", "date")
        .agg(F.coalesce(F.sum("_v"), F.lit(0.0)).alias(target), least_flag("_flag").alias("_flag"))
    )
    per_key = Window.partitionBy(*scope, "key")
    return monthly.select(
        *scope, "key", "date", target,
        F.min("_flag").over(per_key).alias("seasonal"),
        hist_range_label(F.count(F.lit(1)).over(per_key)).alias("hist_range"),
    )


def prepare_supplied_panel(panel: DataFrame) -> DataFrame:
    """Uploaded monthly panel -> one row per (key, month) with Y/N flag and
    history range. Keys compare exactly; the supplied ``hist_range`` is
    ignored and recomputed."""
    p = bind_columns(panel, ["key", "seasonal", "date", "y"], required=["key", "date", "y"])
    flag = normalise_flag(p["seasonal"]) if "seasonal" in p.columns else F.lit("N")
    return monthly_panel(p, F.col("key"), F.col("date"), F.col("y"), flag)


def combinations(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct combinations of some columns, found by hash. Spark sorts all
    rows for a minimum of texts, and drops a plain ``distinct`` before one; it
    keeps this one for its count."""
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0").drop("_n")


# ----------------------------------------------------------------- depot lines

def depot_lines(raw: DataFrame) -> DataFrame:
    """Bind the depot export's columns (names match ignoring case; all are
    required) and add the parsed day, number and series key."""
    d = bind_columns(raw, DEPOT_COLUMNS)
    return d.select(
        *DEPOT_COLUMNS,
        parse_day("Date").alias("sale_date"),
        parse_decimal("UnitsSold").alias("units"),
        composite_key(*DEPOT_KEY_PARTS).alias("key"),
    )


def depot_row_quarantine(raw: DataFrame) -> DataFrame:
    """Depot lines that cannot be read, unchanged, with the reason:
    'bad_date' (no readable day) before 'bad_units' (no finite number).
    Lines with a NULL key part are not quarantined."""
    lines = depot_lines(raw)
    reason = (
        F.when(F.col("sale_date").isNull(), F.lit("bad_date"))
        .when(F.col("units").isNull(), F.lit("bad_units"))
    )
    has_all_parts = F.lit(True)
    for p in DEPOT_KEY_PARTS:
        has_all_parts = has_all_parts & F.col(p).isNotNull()
    return (
        lines.where(has_all_parts)
        .select(*DEPOT_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def prepare_depot_panel(raw: DataFrame, seed: int = 42) -> DataFrame:
    """Depot lines -> monthly panel keyed by channel, chain, depot, category
    and SKU (column ``unitssold``), with seeded Y/N flags. Lines without a
    readable day are dropped; unreadable units count as missing."""
    lines = depot_lines(raw).where(F.col("sale_date").isNotNull())
    p = monthly_panel(lines, F.col("key"), F.col("sale_date"), F.col("units"), target="unitssold")
    return p.select("key", "date", "unitssold", seeded_flag("key", seed).alias("seasonal"), "hist_range")


def depot_hierarchy_map(raw: DataFrame) -> DataFrame:
    """One row per depot series key (of lines with a readable day) with its
    raw key parts; a NULL part stays NULL here though the key reads 'nan'."""
    lines = depot_lines(raw).where(F.col("sale_date").isNotNull())
    # The key is injective in the parts except where a part is literally
    # 'nan'; keep one deterministic combination per key.
    return (
        combinations(lines, "key", *DEPOT_KEY_PARTS).groupBy("key")
        .agg(F.min(F.struct(*DEPOT_KEY_PARTS)).alias("_p"))
        .select("key", *[F.col(f"_p.{p}").alias(p) for p in DEPOT_KEY_PARTS])
    )


def composite_series_keys(raw: DataFrame) -> DataFrame:
    """Every distinct combination of the five key parts with its key;
    NULL is a value of its own and parts are compared exactly."""
    d = bind_columns(raw, DEPOT_KEY_PARTS)
    return d.distinct().select(*DEPOT_KEY_PARTS, composite_key(*DEPOT_KEY_PARTS).alias("key"))


def seeded_seasonal_flags(raw: DataFrame, seed: int = 42) -> DataFrame:
    """A reproducible Y/N flag per depot series key."""
    keys = depot_lines(raw).where(F.col("sale_date").isNotNull()).select("key").distinct()
    return keys.select("key", seeded_flag("key", seed).alias("seasonal"))


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text with the day it names and its month."""
    d = bind_columns(raw, ["Date"])
    return (
        d.where(F.col("Date").isNotNull()).select(F.col("Date").alias("raw_date")).distinct()
        .select("raw_date", parse_day("raw_date").alias("sale_date"))
        .select("raw_date", "sale_date", month_start("sale_date").alias("month"))
    )


def coerce_units_sold(raw: DataFrame) -> DataFrame:
    """Each distinct units text (one row for NULL) with its number or NULL."""
    d = bind_columns(raw, ["UnitsSold"])
    return (
        d.select(F.col("UnitsSold").alias("raw_units")).distinct()
        .select("raw_units", parse_decimal("raw_units").alias("units"))
    )


# ------------------------------------------------------------------ node sales

def node_rows(raw: DataFrame) -> DataFrame:
    """Bind node sales columns and parse the ISO day."""
    d = bind_columns(raw, NODE_COLUMNS, required=["date", "sales_actual", "Node"])
    return d.withColumn("day", parse_iso_day("date"))


def prepare_node_panel(raw: DataFrame, seasonal_default: str = "NA") -> DataFrame:
    """Node sales, restatements and repeats included, -> monthly panel keyed
    by ``Node`` as written, with the default flag for every key."""
    d = node_rows(raw)
    p = monthly_panel(d, F.col("Node"), F.col("day"), F.col("sales_actual"),
                      normalise_flag(F.lit(seasonal_default)), target="sales_actual")
    return p


def node_hierarchy(raw: DataFrame) -> DataFrame:
    """Hierarchy columns per node key (one deterministic set per key)."""
    d = node_rows(raw).where(F.col("Node").isNotNull() & F.col("day").isNotNull())
    cols = [c for c in NODE_HIERARCHY if c in d.columns]
    return (
        combinations(d, "Node", *cols).groupBy(F.col("Node").alias("key"))
        .agg(F.min(F.struct(*cols)).alias("_h"))
        .select("key", *[F.col(f"_h.{c}").alias(c) for c in cols])
    )
