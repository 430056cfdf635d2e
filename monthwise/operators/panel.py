"""Panel-level operators: history labels, series selection, profile, calendar.

Inputs are prepared panels (``key``, ``date``, ``y``, ``seasonal``,
``hist_range``). Per-key facts use windows partitioned by key, which reuse
the key partitioning the panel already has instead of joining back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.config import RunWindow
from monthwise.functions import (
    hist_range_label, month_seq, normalise_flag, routing_bucket,
)
from monthwise.functions.months import _col


def history_range_labels(panel: DataFrame) -> DataFrame:
    """One row per key: its month count, history range and routing bucket."""
    return (
        panel.groupBy("key").agg(F.count(F.lit(1)).alias("n_months"))
        .select("key", "n_months", hist_range_label("n_months").alias("hist_range"))
        .withColumn("bucket", routing_bucket("hist_range"))
    )


def select_series_by_range(panel: DataFrame, label: str) -> DataFrame:
    """All rows of the keys whose history range equals ``label`` exactly."""
    return panel.where(F.col("hist_range") == F.lit(label))


def select_series_by_keys(panel: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of the keys listed in the one-column DataFrame ``keys``
    (semi join: the key list is never collected)."""
    return panel.join(keys.select(F.col(keys.columns[0]).alias("key")).distinct(), "key", "left_semi")


def sample_series(panel: DataFrame, n_rows: int = 5, seed: int = 42) -> DataFrame:
    """Whole series of ``n_rows`` panel rows drawn with a fixed seed.

    Each row gets a hash of (seed, key, date), a uniform draw that does not
    depend on partitioning; the ``n_rows`` smallest pick the keys (a top-k,
    so only k rows per partition reach the final step), and a semi join
    brings back every row of those keys. Longer series are likelier.
    """
    draw = F.xxhash64(F.lit(int(seed)), F.col("key"), F.col("date"))
    picked = (
        panel.select("key", "date", draw.alias("_draw"))
        .orderBy("_draw", "key", "date").limit(n_rows)
        .select("key").distinct()
    )
    return panel.join(picked, "key", "left_semi")


def panel_profile(panel: DataFrame) -> DataFrame:
    """Rows, distinct keys, distinct months and the month range."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("key").alias("n_keys"),
        F.countDistinct("date").alias("n_months"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )


def history_range_mix(panel: DataFrame) -> DataFrame:
    """Keys and rows per (seasonal, hist_range), with the routing bucket."""
    per_key = panel.groupBy("key", "seasonal", "hist_range").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("seasonal", "hist_range")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_rows"))
        .select("seasonal", "hist_range", routing_bucket("hist_range").alias("bucket"), "n_keys", "n_rows")
    )


def stale_hist_range_check(raw_panel: DataFrame, panel: DataFrame) -> DataFrame:
    """Distinct supplied (key, hist_range) labels that differ from the label
    computed from the data, compared as exact text."""
    supplied = (
        raw_panel.where(F.col("key").isNotNull() & F.col("date").isNotNull() & F.col("hist_range").isNotNull())
        .select("key", F.col("hist_range").alias("supplied")).distinct()
    )
    computed = panel.select("key", F.col("hist_range").alias("computed")).distinct()
    return supplied.join(computed, "key").where(F.col("supplied") != F.col("computed"))


def asof_zero_fill(raw_panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Existing rows only: a NULL/NaN ``y`` on or before ``cutoff`` becomes 0;
    later rows keep ``y`` as is."""
    y = F.col("y")
    missing = y.isNull() | F.isnan(y)
    return (
        raw_panel.where(F.col("key").isNotNull() & F.col("date").isNotNull())
        .select("key", "date", "y",
                F.when((F.col("date") <= F.lit(cutoff)) & missing, F.lit(0.0)).otherwise(y).alias("y_filled"))
    )


def _gap_months(panel: DataFrame, stop_fn, emit_gaps) -> DataFrame:
    """Expand each panel row into itself plus the missing months that follow
    it (up to the next row, or ``stop_fn(date)`` for the last row), using a
    window over the key instead of a join against a calendar."""
    w = Window.partitionBy("key").orderBy("date")
    nxt = F.lead("date").over(w)
    return panel.withColumn("_next", nxt).withColumn(
        "_stop",
        F.when(emit_gaps, F.least(F.coalesce(F.add_months("_next", -1), stop_fn), stop_fn)).otherwise(F.col("date")),
    )


def gap_fill_months(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Every month from a key's first month to ``cutoff``: panel months keep
    ``y`` (filled false), missing months get 0 (filled true); months after
    the cutoff are the panel rows unchanged."""
    c = F.lit(cutoff)
    g = _gap_months(panel, c, F.col("date") <= c)
    return g.select(
        "key", F.explode(month_seq(F.col("date"), F.col("_stop"))).alias("m"), "date", "y"
    ).select(
        "key", F.col("m").alias("date"),
        F.when(F.col("m") == F.col("date"), F.col("y")).otherwise(F.lit(0.0)).alias("y"),
        (F.col("m") != F.col("date")).alias("filled"),
    )


def output_calendar(panel: DataFrame, last_month: dt.date) -> DataFrame:
    """Every month of each key from its first month to ``last_month``, with
    the panel ``y`` as ``actual_value`` (NULL where missing)."""
    end = F.lit(last_month)
    g = _gap_months(panel.where(F.col("date") <= end), end, F.lit(True))
    return g.select(
        "key", F.explode(month_seq(F.col("date"), F.col("_stop"))).alias("m"), "date", "y"
    ).select(
        "key", F.col("m").alias("date"),
        F.when(F.col("m") == F.col("date"), F.col("y")).alias("actual_value"),
    )


def period_column(date_col, window: RunWindow):
    """'train' / 'validation' / 'testing' / 'forecasting' for a month, NULL
    after the last forecast month."""
    d = _col(date_col)
    return (
        F.when(d <= F.lit(window.validation_cutoff), F.lit("train"))
        .when(d <= F.lit(window.test_cutoff), F.lit("validation"))
        .when(d <= F.lit(window.forecast_cutoff), F.lit("testing"))
        .when(d <= F.lit(window.last_month), F.lit("forecasting"))
    )


def origin_column(date_col, window: RunWindow):
    d = _col(date_col)
    return (
        F.when(d <= F.lit(window.validation_cutoff), F.lit(None).cast("date"))
        .when(d <= F.lit(window.test_cutoff), F.lit(window.validation_cutoff))
        .when(d <= F.lit(window.forecast_cutoff), F.lit(window.test_cutoff))
        .when(d <= F.lit(window.last_month), F.lit(window.forecast_cutoff))
    )


def period_labels(panel: DataFrame, window: RunWindow) -> DataFrame:
    """Each panel month up to the last forecast month with its period and the
    last month a model predicting it may see (NULL in train)."""
    return panel.where(F.col("date") <= F.lit(window.last_month)).select(
        "key", "date", period_column("date", window).alias("period"),
        origin_column("date", window).alias("origin"),
    )


def model_routing(panel: DataFrame, rules: DataFrame) -> DataFrame:
    """Ordered candidate models per key from the (seasonal, bucket) rules.

    The rules table is tiny and fixed-size (flags x buckets x models), so it
    is broadcast; keys without a rule get no rows.
    """
    keys = panel.select("key", "seasonal", "hist_range").distinct().select(
        "key", "seasonal", routing_bucket("hist_range").alias("bucket"))
    r = rules.select("seasonal", "bucket", "model", F.col("priority").cast("int").alias("priority")).distinct()
    return keys.join(F.broadcast(r), ["seasonal", "bucket"]).select("key", "seasonal", "bucket", "model", "priority")


# ---------------------------------------------------------------- flag notes

def series_seasonal_flags(notes: DataFrame) -> DataFrame:
    """One flag per noted series: 'N' if any note means 'N', else 'Y'."""
    return notes.groupBy("series_key").agg(
        F.min(normalise_flag("flag")).alias("seasonal"), F.count(F.lit(1)).alias("n_notes"))


def latest_seasonal_flags(notes: DataFrame) -> DataFrame:
    """Most recent flag per series; ties at the latest time resolve to 'N'
    if any tied note means 'N'. Order-independent, so merging notes in any
    order or batch gives the same table (see ``merge_flag_notes``)."""
    return (
        notes.select("series_key", normalise_flag("flag").alias("seasonal"), "noted_at")
        .groupBy("series_key")
        # max over (noted_at, NOT N) picks the latest time and, within it, 'N' first
        .agg(F.max(F.struct("noted_at", (F.col("seasonal") == "N").alias("is_n"))).alias("_m"))
        .select("series_key",
                F.when(F.col("_m.is_n"), F.lit("N")).otherwise(F.lit("Y")).alias("seasonal"),
                F.col("_m.noted_at").alias("noted_at"))
    )


def merge_flag_notes(current: DataFrame | None, notes: DataFrame) -> DataFrame:
    """Upsert new notes into a flag table (series_key, seasonal, noted_at):
    newer notes replace older ones, equal times resolve to 'N', and replaying
    notes already merged changes nothing."""
    fresh = latest_seasonal_flags(notes)
    if current is None:
        return fresh
    both = current.select("series_key", "seasonal", "noted_at").unionByName(fresh)
    return (
        both.groupBy("series_key")
        .agg(F.max(F.struct("noted_at", (F.col("seasonal") == "N").alias("is_n"))).alias("_m"))
        .select("series_key",
                F.when(F.col("_m.is_n"), F.lit("N")).otherwise(F.lit("Y")).alias("seasonal"),
                F.col("_m.noted_at").alias("noted_at"))
    )


def panel_with_latest_flags(panel: DataFrame, flags: DataFrame) -> DataFrame:
    """Replace each key's flag by its latest planner note where one exists."""
    f = flags.select(F.col("series_key").alias("key"), F.col("seasonal").alias("_note"))
    return panel.join(f, "key", "left").select(
        "key", "date", "y",
        F.coalesce("_note", "seasonal").alias("seasonal"), "hist_range",
        F.when(F.col("_note").isNotNull(), F.lit("note")).otherwise(F.lit("panel")).alias("flag_source"),
    )
