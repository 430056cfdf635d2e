"""Language-model scores by logistic mixing of bit predictors.

Each predictor looks at the bytes before (one, two or three of them, or the
word so far), hashes them to a row of counts and predicts the next byte bit by
bit. The predictions are combined in the logistic domain by weights that the
bit's place in the byte selects. Weights start from common values and are
refined by gradient steps while a document is read. The cost of all bits is the
document's total, from which its log10 probability and bits per byte follow.

The counts come from the documents that are learned from. Token frequencies of
the same documents give a plain unigram score beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.stored import stored

#: Rows of counts of each predictor.
ROWS = 1 << 12
PREDICTORS = ("one byte", "two bytes", "three bytes", "word so far")
#: Bytes after which the weights of a document are refined.
STEP = 64
RATE = 0.02
#: At most so many token frequencies are sent to every task; the others are joined.
FREQUENT = 1_000_000
#: Stands for the end of a text among token hashes.
END = np.uint64(0x0E4D)
HELD_OUT = "crc32(cast(id AS string)) % 7 = 2"
_SLICES = 16


def contexts(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Row of counts for every byte and predictor; bytes before a text's start count as 0."""
    n = len(data)
    place = np.arange(n) - np.repeat(borders[:-1], np.diff(borders))
    before, seen = [], data.astype(np.uint32)
    for back in (1, 2, 3):
        old = np.zeros(n, np.uint32)
        old[back:] = seen[:-back]
        old[place < back] = 0
        before.append(old)
    one, two, three = before
    gap = texts.IS_GAP[data]
    start = np.maximum.accumulate(np.where(np.concatenate([[True], gap[:-1]]) | (place == 0), np.arange(n), 0))
    since = np.minimum(np.arange(n) - start, 5)
    word = np.uint32(1) + since.astype(np.uint32)
    more = np.zeros(n, np.uint32)
    more[4:] = seen[:-4]
    for back, old in enumerate((one, two, three, more), 1):
        word = np.where(since >= back, word * np.uint32(0x01000193) ^ old, word)
    spread = lambda h: (h * np.uint32(0x9E3779B1)) >> np.uint32(20)
    return np.stack([one, spread(one | two << np.uint32(8)), spread((one | two << np.uint32(8) | three << np.uint32(16)) * np.uint32(3)), spread(word)]).astype(np.int64)


def byte_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte followed each row, over all of ``docs``: predictors x rows x 256.

    Every task sums up its own texts, and slices of the tables are then added up
    in parallel. The result has a fixed size.
    """
    schema = StructType([StructField("slice", LongType()), StructField("counts", BinaryType())])
    width = len(PREDICTORS) * ROWS * 256 // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(PREDICTORS) * ROWS * 256, np.int64)
        for _, data, borders in texts.chunks(batches):
            for k, row in enumerate(contexts(data, borders)):
                held[k * ROWS * 256:(k + 1) * ROWS * 256] += np.bincount(row * 256 + data, minlength=ROWS * 256)
        if held.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int64()), pa.array([x.tobytes() for x in held.reshape(_SLICES, width)], pa.binary())], schema.names)

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in parts:
            for x in batch.column(1):
                total += np.frombuffer(x.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([total.tobytes()], pa.binary())], schema.names)

    slices = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema)
    found = np.zeros((_SLICES, width), np.float32)
    for row in slices.toLocalIterator():
        found[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return found.reshape(len(PREDICTORS), ROWS, 256)


def bit_predictions(counts: np.ndarray) -> np.ndarray:
    """For each predictor, row and byte, the log odds of the byte's eight bits as they are.

    Bits come from the most significant on, each given those before it. Rarely
    seen beginnings of a byte stay near even odds.
    """
    paths, level = np.empty((*counts.shape, 8), np.float32), counts
    for bit in range(7, -1, -1):
        zero, one = level[..., 0::2], level[..., 1::2]
        odds = np.log((one + 0.1) / (zero + 0.1)) * np.minimum((one + zero) / 2, 1)
        signed = np.stack([-odds, odds], axis=-1).reshape(*odds.shape[:-1], -1)
        paths[..., bit] = np.repeat(signed, 1 << (7 - bit), axis=-1)
        level = zero + one
    return paths


class Predictions:
    """Counts that are sent out as they are; each Python process works out the predictions once."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def paths(self) -> np.ndarray:
        return bit_predictions(self.counts)


def total_bits(data: np.ndarray, borders: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Bits that each text takes. Texts are read side by side, ``STEP`` bytes at a time."""
    size = np.diff(borders)
    order = np.argsort(-size, kind="stable")
    at_path = contexts(data, borders) * 256 + data
    odds = paths.reshape(len(PREDICTORS), -1, 8)
    weights = np.full((len(PREDICTORS), len(size), 1, 8), 0.4, np.float32)
    nats = np.zeros(len(size))
    for at in range(0, int(size.max(initial=0)), STEP):
        live = order[:np.searchsorted(-size[order], -at)]
        where = borders[live][:, None] + at + np.arange(STEP)
        beyond = at + np.arange(STEP) >= size[live][:, None]
        where[beyond] = 0
        x = [odds[k].take(at_path[k][where], axis=0) for k in range(len(PREDICTORS))]
        own = weights[:, live]
        z = x[0] * own[0]
        for k in range(1, len(PREDICTORS)):
            z += x[k] * own[k]
        np.clip(z, -12, 12, out=z)
        z[beyond] = np.inf
        miss = np.exp(np.negative(z, out=z), out=z)
        all_ = miss + 1
        miss /= all_
        nats[live] += np.log(all_, out=all_).sum(axis=(1, 2))
        rate = RATE / 8 / np.sqrt(1 + at / STEP)
        for k in range(len(PREDICTORS)):
            weights[k, live] = own[k] + np.float32(rate) * np.einsum("abc,abc->ac", miss, x[k])[:, None]
    return nats / np.log(2)


def tokens(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of all lower-cased words, then one end for every text."""
    data, n = texts.LOWER[data], len(borders) - 1
    begin, end, owner = texts.words(data, borders)
    return np.concatenate([texts.hashes(data, begin, end), np.full(n, END)]), np.concatenate([owner, np.arange(n)])


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs, summed up by each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, borders in texts.chunks(batches, limit=4 * texts.CHUNK_BYTES):
            token, n = np.unique(tokens(data, borders)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(texts.signed(token)), pa.array(n)], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", held_out: str = HELD_OUT) -> DataFrame:
    """Score each row of ``docs`` by a model learned from those that are not held out.

    ``held_out`` is a condition on ``id``; where it is null, the row is learned
    from. ``base_score`` is the log10 probability of the words and the end by
    their add-one smoothed frequencies, ``score`` that of the bytes by the mixed
    predictors, and ``bits_per_byte`` its cost. A null or empty text has one
    token, its end. Rows that repeat are scored one by one.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    train = docs.where("NOT held_out")
    counts = stored(token_counts(train))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    cut = 0
    if distinct > FREQUENT:
        above = 0
        for row in counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect():
            above += row["count"]
            if above > FREQUENT:
                cut = 2 ** (row["power"] + 1) - 1
                break
    known = counts.where(F.col("n") > cut).toArrow()
    order = np.argsort(known["token"].to_numpy())
    frequent, logs = known["token"].to_numpy()[order], np.log10(known["n"].to_numpy()[order] + 1.0)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((frequent, logs, Predictions(byte_counts(train))))
    schema = StructType([docs.schema["id"], StructField("held_out", BooleanType()), StructField("n_tokens", LongType()), StructField("known", LongType()),
                         StructField("logs", DoubleType()), StructField("bits", DoubleType()), StructField("n_bytes", LongType()), StructField("rare", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs, odds = shared.value
        for rows, data, borders in texts.chunks(batches, limit=texts.CHUNK_BYTES // 2):
            n = len(borders) - 1
            token, owner = tokens(data, borders)
            token = texts.signed(token)
            at = np.minimum(np.searchsorted(frequent, token), max(len(frequent) - 1, 0))
            found = frequent[at] == token if len(frequent) else np.zeros(len(token), bool)
            rest = np.flatnonzero(~found) if cut else np.zeros(0, np.int64)
            rest = rest[np.argsort(owner[rest], kind="stable")]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(2), pa.array(np.bincount(owner, minlength=n)), pa.array(np.bincount(owner[found], minlength=n)),
                pa.array(np.bincount(owner[found], logs[at[found]], minlength=n)), pa.array(total_bits(data, borders, odds.paths)), pa.array(np.diff(borders)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[rest], np.arange(n + 1)).astype(np.int32)), pa.array(token[rest]))], schema.names)

    scored = docs.mapInArrow(run, schema)
    if cut:
        scored = stored(scored.withColumn("row", F.monotonically_increasing_id()))
        rare = (scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") <= cut), "token")
                .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
        scored = (scored.drop("rare").join(rare, "row", "left").withColumn("known", F.col("known") + F.coalesce("more_known", F.lit(0)))
                  .withColumn("logs", F.col("logs") + F.coalesce("more_logs", F.lit(0.0))))
    size = float(np.log10(total + distinct + 1))
    return scored.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * size).alias("base_score"), (-F.col("bits") * float(np.log10(2))).alias("score"),
        F.when(F.col("n_bytes") > 0, F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))
