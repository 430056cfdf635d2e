"""Jobs over raw depot delivery lines (``depot_sales``, all text).

The depot export is keyed by channel, chain, depot, category and SKU; its
dates and units are typed in by hand, so unreadable lines are set aside in
a quarantine table instead of disappearing silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW, SIMPLE_MODELS
from monthwise.functions import composite_key, month_start
from monthwise.operators import backtest as bt
from monthwise.operators import prepare as pr
from monthwise.operators.repair_keys import repaired_keys
from monthwise.plans.common import run_label, store, table_path
from monthwise.plans.supplied import SimpleRun
from monthwise.session import cut_lineage
from monthwise.sources import read_run, read_table, write_run


def depot_raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "depot_sales")


def parse_sale_dates(spark, root):
    return pr.parse_sale_dates(depot_raw(spark, root))


def coerce_units_sold(spark, root):
    return pr.coerce_units_sold(depot_raw(spark, root))


def composite_series_key(spark, root):
    return pr.composite_series_keys(depot_raw(spark, root))


def hierarchy_map(spark, root):
    return pr.depot_hierarchy_map(depot_raw(spark, root))


def seeded_seasonal_flags(spark, root):
    return pr.seeded_seasonal_flags(depot_raw(spark, root))


def depot_row_quarantine(spark, root):
    """Unreadable lines with their reason, written to the quarantine table;
    the panel is built from the remaining lines."""
    raw, label = depot_raw(spark, root), run_label("depot", root)
    write_run(pr.prepare_depot_panel(raw), table_path(spark, "depot_panel"), label)
    return store(spark, pr.depot_row_quarantine(raw), "depot_quarantine", label)


def prepare_depot_panel(spark, root):
    """Depot lines -> monthly panel; writes the panel and the key-to-hierarchy
    map. A missing required column rejects the run before any data is read."""
    raw = depot_raw(spark, root)
    label = run_label("depot", root)
    store(spark, pr.depot_hierarchy_map(raw), "depot_hierarchy", label)
    return store(spark, pr.prepare_depot_panel(raw), "depot_panel", label)


def depot_simple_forecast(spark, root):
    """Raw depot lines to written results: quarantine unreadable lines,
    prepare and store the panel and hierarchy, backtest L3M, L6M and Naive,
    and write the summary and detail tables under this run's label."""
    raw = depot_raw(spark, root)
    label = run_label("depot-simple", root)
    write_run(pr.depot_row_quarantine(raw), f"{_root(spark)}/depot_quarantine", label)
    store(spark, pr.depot_hierarchy_map(raw), "depot_hierarchy", label)
    panel = store(spark, pr.prepare_depot_panel(raw), "depot_panel", label)
    run = SimpleRun(panel, DEFAULT_WINDOW, value="unitssold")
    write_run(bt.detail_rows(run.results, SIMPLE_MODELS), f"{_root(spark)}/depot_detail", label)
    return store(spark, run.summary(), "depot_summary", label)


def hierarchy_totals(summary: DataFrame, hierarchy: DataFrame, levels: list[str]) -> DataFrame:
    """Monthly totals of summary rows at every level of a hierarchy.

    Level 0 is everything, level n groups by the first n of ``levels``. A NULL
    part is a value of its own: ``level``, taken from the grouping itself,
    tells it from a column that a level doesn't use. Months without any value
    stay NULL.
    """
    values = ["actual_value", "fcst_best_raw_model_unadjusted", "fcst_best_raw_model_adjusted", "fcst_best_adj_model_adjusted"]
    # summed to the lowest level first, so that the levels above expand few rows
    lowest = summary.join(hierarchy.select("key", *levels), "key").groupBy("date", *levels).agg(*[F.sum(v).alias(v) for v in values], F.count(F.lit(1)).alias("n_keys"))
    sets = [["date", *levels[:n]] for n in range(len(levels) + 1)]
    return lowest.groupingSets(sets, "date", *levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).cast("int").alias("level"), *[F.sum(v).alias(v) for v in [*values, "n_keys"]]
    ).select("level", *levels, "date", *values, "n_keys")


def depot_hierarchy_totals(spark, root):
    """Actuals and champion forecasts from the whole business down to depot and category."""
    summary = depot_simple_forecast(spark, root)
    hierarchy = read_run(spark, table_path(spark, "depot_hierarchy"), run_label("depot-simple", root))
    return hierarchy_totals(summary, hierarchy, pr.DEPOT_KEY_PARTS[:-1])


def share_out(own: DataFrame, groups: DataFrame) -> DataFrame:
    """Split each group's forecast among its keys in proportion to their own.

    ``own`` has (key, grouping, date, own_forecast), ``groups`` (grouping, date,
    group_forecast). Missing and negative own forecasts count 0; where all do,
    the parts are equal.
    """
    weighed = own.withColumn("weight", F.greatest(F.coalesce("own_forecast", F.lit(0.0)), F.lit(0.0)))
    totals = weighed.groupBy("grouping", "date").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("keys")).join(groups, ["grouping", "date"], "left")
    part = F.when(F.col("total") > 0, F.col("weight") / F.col("total")).otherwise(1 / F.col("keys"))
    return weighed.join(totals, ["grouping", "date"]).select("key", "date", "own_forecast", "group_forecast", (F.col("group_forecast") * part).alias("forecast"))


def depot_top_down_forecast(spark, root):
    """Forecast sales by channel, chain and category, and share them out to the single series."""
    own = depot_simple_forecast(spark, root).where("period = 'forecasting'").select("key", "date", F.col("fcst_best_adj_model_adjusted").alias("own_forecast"))
    label = run_label("depot-simple", root)
    panel, hierarchy = (read_run(spark, table_path(spark, f"depot_{t}"), label) for t in ("panel", "hierarchy"))
    # JSON keeps a missing part apart from any text
    grouping = hierarchy.select("key", F.to_json(F.array("Channel", "Chain", "SubCat")).alias("grouping"))
    grouped = pr.monthly_panel(panel.join(grouping, "key"), F.col("grouping"), F.col("date"), F.col("unitssold"))
    planned = SimpleRun(grouped).summary().where("period = 'forecasting'").select(
        F.col("key").alias("grouping"), "date", F.col("fcst_best_adj_model_adjusted").alias("group_forecast"))
    return share_out(own.join(grouping, "key"), planned)


def repaired_depot_panel(spark, root):
    """Monthly panel of the depot lines after differently spelled and missing
    key parts are mended; writes which key became which."""
    parts = pr.DEPOT_KEY_PARTS
    lines = pr.depot_lines(depot_raw(spark, root)).where(F.col("sale_date").isNotNull())
    monthly = cut_lineage(lines.groupBy(*parts, month_start("sale_date").alias("date")).agg(F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines"))
                          .withColumn("set", F.to_json(F.array(*parts))))
    sets = monthly.groupBy("set", *parts).agg(F.sum("lines").alias("lines"), F.min(composite_key(*parts)).alias("raw_key"))
    keys = repaired_keys(sets, parts).select("set", "raw_key", composite_key(*parts).alias("key"))
    keys = store(spark, keys, "depot_repaired_keys", run_label("depot", root))
    merged = keys.groupBy("key").agg(F.countDistinct("raw_key").alias("raw_keys"))
    panel = pr.monthly_panel(monthly.join(keys, "set"), F.col("key"), F.col("date"), F.col("units"), target="unitssold")
    return panel.join(merged, "key").select("key", "date", "unitssold", "hist_range", "raw_keys")


def _root(spark):
    from monthwise.session import output_root
    return output_root(spark)
