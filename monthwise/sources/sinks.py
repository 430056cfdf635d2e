"""Result sinks. Each run writes under its own ``run`` partition, so a rerun
(after a stop, or a changed input) replaces exactly its own label and leaves
other runs alone."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_run(df: DataFrame, path: str, run_label: str, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``run=<run_label>`` of the table at ``path``,
    replacing only that partition, also when ``df`` is empty."""
    df.write.mode("overwrite").option("header", True).format(fmt).save(run_path(path, run_label))


def run_path(path: str, run_label: str) -> str:
    """Folder of one run label in the table at ``path``."""
    return f"{path}/run={quote(run_label, safe=' ')}"


def read_run(spark: SparkSession, path: str, run_label: str, fmt: str = "parquet",
             schema: StructType | None = None) -> DataFrame:
    """Read back one run label of a table written by ``write_run``. With
    the written rows' ``schema`` an empty run reads back as a typed empty
    DataFrame."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields) + [StructField("run", StringType())]))
    return reader.load(path).where(F.col("run") == run_label).drop("run")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, so that ``read_sales_csv`` gives the same texts back."""
    df.write.mode("overwrite").csv(path, header=True, escape='"', nullValue="", emptyValue="", encoding="UTF-8",
                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
