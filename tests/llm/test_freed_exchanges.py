"""Exchanged rows of finished queries leave the disk before the next large step."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from monthwise.llm.stored import free_exchanges, stored


def exchanged(spark) -> set[Path]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in blocks for f in Path(folder).glob("*/shuffle_*.data")}


def test_the_last_query_leaves_no_exchanged_rows(spark):
    before = exchanged(spark)
    stored(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count())
    assert exchanged(spark) - before
    free_exchanges(spark)
    end = time.time() + 5
    while exchanged(spark) - before and time.time() < end:
        time.sleep(0.05)
    assert not exchanged(spark) - before
