"""Helpers shared by the jobs: run labels and result locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from monthwise.session import output_root
from monthwise.sources import read_run, run_path, write_run


def run_label(job: str, root: str, *parts) -> str:
    """A stable label for one job over one input folder (and parameters):
    rerunning the same job replaces exactly this label."""
    h = hashlib.sha1("|".join([root.rstrip("/"), *map(str, parts)]).encode()).hexdigest()[:10]
    return f"{job}-{h}"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def store(spark: SparkSession, df: DataFrame, name: str, label: str) -> DataFrame:
    """Write ``df`` under ``label`` in table ``name`` and return the stored
    rows (reading back cuts the lineage of everything upstream)."""
    path = table_path(spark, name)
    write_run(df, path, label)
    return read_run(spark, path, label, schema=df.schema)


def input_version(spark: SparkSession, root: str, *names: str) -> str:
    """Changes whenever a file of the input tables does: a digest of their names, sizes and times."""
    seen = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:10]


def is_stored(spark: SparkSession, name: str, label: str) -> bool:
    """Whether table ``name`` holds a completely written ``label``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{run_path(table_path(spark, name), label)}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
