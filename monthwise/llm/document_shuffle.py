"""Random shards of a corpus by an external shuffle in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit into
memory, however large the corpus is. The second shuffles each bucket by itself
(Fisher-Yates) and writes it. A bucket's place among all rows is the number of
rows in the buckets before it, so dealing the rows out in that order fills all
shards alike.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from monthwise.llm.stored import stored

#: Bytes of text in a bucket on average, and what a row counts besides its text.
BUCKET_BYTES = 32 << 20
ROW_BYTES = 100
#: So many buckets, 16 bytes each, are sent to every task to place their rows; more are joined.
SENT_BUCKETS = 1_000_000


def shuffle(docs: DataFrame, shards: int = 8, seed: int = 0, text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every input row as ``row`` with its ``shard`` and its ``slot`` there, both counted from 0.

    All orders of the rows are equally likely, shards differ by one row at
    most, and the slots of a shard have no gaps. Rows are told apart by where
    they are read, so repeated rows and rows of nulls spread like any others;
    the same files read in the same splits with the same ``seed`` give the same
    order. An empty table gives no rows.
    """
    length = F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_BYTES
    total = docs.agg(F.sum(length.cast("long"))).first()[0] or 0
    buckets = math.ceil(total / bucket_bytes) or 1
    lot = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), lot.alias("lot")) \
        .withColumn("bucket", F.pmod("lot", F.lit(buckets)).cast("long"))
    schema = StructType([dealt.schema["row"], StructField("bucket", LongType()), StructField("place", LongType())])

    def mixed(bucket: pa.Table) -> pa.Table:
        # rows arrive in any order; from one fixed order the same seed gives the same result after a lost task
        fixed = pc.sort_indices(bucket["lot"]).to_numpy()
        number = bucket["bucket"][0].as_py()
        order = fixed[np.random.default_rng([abs(seed), number]).permutation(len(fixed))]
        return pa.table([bucket["row"].take(pa.array(order)), pa.array(np.full(len(order), number)), pa.array(np.arange(len(order)))], schema.names)

    written = stored(dealt.groupBy("bucket").applyInArrow(mixed, schema))
    # one row for each bucket, so their running sum is small work
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    offsets = F.broadcast(offsets) if buckets <= SENT_BUCKETS else offsets
    at = F.col("offset") + F.col("place")
    return written.join(offsets, "bucket").select("row", (at % shards).cast("int").alias("shard"), F.floor(at / shards).cast("long").alias("slot"))


def write(shuffled: DataFrame, folder: str) -> None:
    """Write each shard to its own folder ``shard=N``, each file in the order of its slots."""
    shuffled.select("row.*", "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
