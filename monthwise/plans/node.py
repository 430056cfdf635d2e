"""Jobs over the node sales feed (``node_sales``): monthly sums per node,
late restatements included, in batch and as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_WINDOW
from monthwise.functions import parse_iso_day
from monthwise.operators import prepare as pr
from monthwise.operators.backtest import SUMMARY_COLUMNS
from monthwise.operators.season_test import detected_seasons
from monthwise.plans.common import run_label, store, table_path
from monthwise.plans.supplied import SimpleRun
from monthwise.session import cut_lineage
from monthwise.sources import KeyedTable, read_table


def node_raw(spark, root):
    return read_table(spark, root, "node_sales")


def prepare_node_panel(spark, root):
    """Node rows -> monthly panel keyed by node; writes the panel and keeps
    each node's hierarchy columns in a side table."""
    raw = node_raw(spark, root)
    label = run_label("node", root)
    store(spark, pr.node_hierarchy(raw), "node_hierarchy", label)
    return store(spark, pr.prepare_node_panel(raw), "node_panel", label)


def detected_node_seasonality(spark, root):
    """Yearly seasons found in the sales themselves, as the feed has no flags."""
    return detected_seasons(pr.prepare_node_panel(node_raw(spark, root)), DEFAULT_WINDOW.validation_cutoff, "sales_actual")


def streaming_node_monthly(spark, root):
    """Run the node-monthly stream over the node sales table until every
    row that has arrived is processed, and return the current totals."""
    from monthwise.session import checkpoint_dir
    from monthwise.streaming.node_monthly import current_node_monthly, read_node_stream, start_node_monthly

    label = run_label("node-stream", root)
    changes = table_path(spark, f"node_monthly/{label}")
    ckpt_root = checkpoint_dir(spark) or table_path(spark, "_checkpoints")
    q = start_node_monthly(read_node_stream(spark, f"{root}/{{node_sales.parquet}}"), changes,
                           f"{ckpt_root}/node_monthly/{label}")
    q.awaitTermination()
    return current_node_monthly(spark, changes)


def _node_summary(rows: DataFrame) -> DataFrame:
    return SimpleRun(pr.prepare_node_panel(rows), value="sales_actual").summary()


def refresh_forecasts(rows: DataFrame, loaded_since: str, stored: KeyedTable) -> DataFrame:
    """Forecast only the nodes again that have rows loaded since then, and replace them in ``stored``.

    ``rows`` are all node sales. Rows without a node or a readable date change
    nothing. Returns the nodes forecast again.
    """
    new = F.col("loaded_at") >= F.lit(loaded_since).cast("timestamp_ntz")
    changed = cut_lineage(rows.where(new & F.col("Node").isNotNull() & parse_iso_day("date").isNotNull()).select("Node").distinct())
    stored.put(stored.next_version(), _node_summary(rows.join(changed, "Node", "left_semi")))
    return changed.withColumnRenamed("Node", "key")


def node_forecast_refresh(spark, root, loaded_since: str = "2025-02-15 00:00:00"):
    """Forecast all nodes from the rows loaded before a time, then refresh
    those that later rows restate, and show how their forecasts moved."""
    rows = node_raw(spark, root)
    version = f"{run_label('node-refresh', root, loaded_since)}/{uuid.uuid4().hex}"  # a table of its own for each run
    stored = KeyedTable(spark, table_path(spark, f"node_forecasts/{version}"), ["key"])
    stored.put(0, _node_summary(rows.where(F.col("loaded_at") < F.lit(loaded_since).cast("timestamp_ntz"))))
    changed = refresh_forecasts(rows, loaded_since, stored)
    before = stored.changes(0).select("key", "date", F.col("fcst_best_adj_model_adjusted").alias("previous_forecast"))
    return (stored.read().join(before, ["key", "date"], "left").join(changed.withColumn("refreshed", F.lit(True)), "key", "left")
            .select(*SUMMARY_COLUMNS, "previous_forecast", F.coalesce("refreshed", F.lit(False)).alias("refreshed")))
