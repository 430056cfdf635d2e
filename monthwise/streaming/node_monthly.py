"""Monthly node totals kept current while node sales rows stream in.

The stream groups rows by (node, month) with no watermark: a restatement
that lands months late still updates its month, and the state holds one
row per node and month, the size of the result table itself. Each
micro-batch emits only the months it changed (update mode), which replace
those months in the output table. A batch that is replayed after a restart
replaces its own version, so the checkpoint gives exactly-once totals. After
some batches the table is compacted, so reading it never scans a long log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthwise.functions import month_start, parse_iso_day
from monthwise.functions.parsing import clean_measure
from monthwise.sources import KeyedTable

NODE_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("Platform", T.StringType()),
    T.StructField("business_unit", T.StringType()),
    T.StructField("small_c", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("basepack", T.LongType()),
    T.StructField("sales_actual", T.DoubleType()),
    T.StructField("Node", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def monthly_node_totals(rows: DataFrame) -> DataFrame:
    """(key, date, sales_actual, n_rows, last_loaded_at) from node rows;
    works on batch and streaming DataFrames alike."""
    d = rows.select(F.col("Node").alias("key"), month_start(parse_iso_day("date")).alias("date"),
                    clean_measure("sales_actual").alias("_v"), "loaded_at")
    return (
        d.where(F.col("key").isNotNull() & F.col("date").isNotNull())
        .groupBy("key", "date")
        .agg(F.coalesce(F.sum("_v"), F.lit(0.0)).alias("sales_actual"),
             F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("last_loaded_at"))
    )


def read_node_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Node sales files at ``path`` as a stream, in the order in which they
    were written. ``path`` is a folder in which files land, or a glob pattern
    for a table that may be one file or a folder of part files."""
    r = spark.readStream.schema(NODE_SALES_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(files_per_trigger))
    return r.parquet(path)


#: Batches whose changes lie beside the snapshot before they are compacted into it.
COMPACT_AFTER = 20


def node_monthly_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["key", "date"])


def start_node_monthly(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       compact_after: int = COMPACT_AFTER):
    """Start the stream into the table at ``path``; returns the StreamingQuery."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table = node_monthly_table(batch.sparkSession, path)
        table.put(int(batch_id), batch)
        if len(table.tail()) >= compact_after:
            table.compact()

    w = (monthly_node_totals(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_node_monthly(spark: SparkSession, path: str) -> DataFrame:
    """The output table: one row for each key and month."""
    return node_monthly_table(spark, path).read().select("key", "date", "sales_actual", "n_rows", "last_loaded_at")
