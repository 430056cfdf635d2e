"""Input tables: Parquet folders, CSV uploads, and role binding by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared text columns of the depot export, in file order.
DEPOT_COLUMNS = ["Date", "Channel", "Chain", "Depot", "SubCat", "SKU", "UnitsSold"]
# Columns of the node sales feed.
NODE_COLUMNS = ["date", "Platform", "business_unit", "small_c", "brand", "basepack",
                "sales_actual", "Node", "loaded_at"]
# Columns of an uploaded monthly panel.
PANEL_COLUMNS = ["key", "seasonal", "date", "y", "hist_range"]

#: Columns of each source a forecast request may name.
SOURCE_COLUMNS = {
    "depot_sales": DEPOT_COLUMNS,
    "node_sales": NODE_COLUMNS,
    "monthly_panel": PANEL_COLUMNS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an uploaded sales CSV with a header, every column as text.

    Values in quotes may hold commas, line breaks and doubled quotes; white
    space stays. An empty field is NULL.
    """
    rows = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"', encoding="UTF-8",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def bind_columns(df: DataFrame, wanted: Sequence[str], required: Sequence[str] | None = None) -> DataFrame:
    """Rename columns to the ``wanted`` spelling, matching names ignoring case.

    Columns in ``required`` (default: all of ``wanted``) must exist, else a
    ValueError names the missing ones before any data is read. Missing
    optional columns are left out. Other columns are dropped.
    """
    required = list(wanted if required is None else required)
    by_lower = {c.lower(): c for c in df.columns}
    missing = [w for w in required if w.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = [df[f"`{by_lower[w.lower()]}`"].alias(w) for w in wanted if w.lower() in by_lower]
    return df.select(*cols)
