"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; where none is set, a new folder if all runs on one machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and go on from the written rows, which outlive lost executors."""
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    written.stored_in = folder
    return written


def free_exchanges(spark: SparkSession) -> None:
    """Let executors delete the exchanged rows of finished jobs.

    They keep them until the driver has forgotten the jobs, so it is told to
    look for what it no longer needs. Listeners hold the plan of the last query
    until they hear of another one, so a tiny one is run first.
    """
    spark.range(1).collect()
    gc.collect()
    spark._jvm.System.gc()


def discard(written: DataFrame) -> None:
    """Delete a table from ``stored`` that nothing reads any more, and free finished exchanges."""
    spark = written.sparkSession
    free_exchanges(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(written.stored_in)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach, as columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Every step maps each id to the
    smallest of its neighbours, follows that map a few times and contracts the
    links by it, until no link is left between different ids.
    """
    found = None
    links = stored(links.where("a <> b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct())
    while links.take(1):
        step = stored(links.select("a", "b").union(links.select("b", "a")).groupBy(F.col("a").alias("id"))
                      .agg(F.least(F.col("id"), F.min("b")).alias("component")))
        for _ in range(2):
            onward = step.select(F.col("id").alias("component"), F.col("component").alias("next"))
            step = step.join(onward, "component", "left").select("id", F.coalesce("next", "component").alias("component"))
        step = stored(step)
        found = step if found is None else stored(
            found.join(step.select(F.col("id").alias("component"), F.col("component").alias("next")), "component", "left")
            .select("id", F.coalesce("next", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(step.select(F.col("id").alias(end), F.col("component").alias(f"new_{end}")), end)
        links = stored(links.where("new_a <> new_b")
                       .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b").distinct())
    return links.selectExpr("a AS id", "b AS component") if found is None else found
