"""Where jobs put their tables and checkpoints.

Both come from the session so a cluster can point them at shared storage:
``spark.checkpoint.dir`` for lineage cuts and ``monthwise.output.dir`` (else
the SQL warehouse directory) for written result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        # the conf only names the folder; make sure the context uses it
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("monthwise.output.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an expensive intermediate (e.g. grouped-fit output) once.

    With a shared checkpoint folder configured this is a reliable
    checkpoint, which also survives the loss of the executors that computed
    it; without one the DataFrame is persisted to memory and disk and lost
    blocks are recomputed from lineage. Never a node-local checkpoint.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fit_partitions(spark: SparkSession) -> int:
    """Partitions for grouped fits: enough tasks to keep every core busy.

    Grouped fits are CPU-bound per key while their input is small, so the
    adaptive planner would coalesce their shuffle into a few tasks; an
    explicit key repartition to this count keeps them spread.
    ``monthwise.fit.partitions`` overrides it.
    """
    value = spark.conf.get("monthwise.fit.partitions", None)
    if value:
        return int(value)
    return max(spark.sparkContext.defaultParallelism * 4,
               int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition by the grouping keys into ``fit_partitions`` tasks;
    the grouped fit that follows reuses this partitioning."""
    return df.repartition(fit_partitions(df.sparkSession), *keys)
