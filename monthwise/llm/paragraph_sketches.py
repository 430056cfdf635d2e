"""Document fingerprints that tell which paragraphs of two versions differ.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is
added to three cells, which keep the number of their digests and the sums of
these and of a check value of each. The
cells of two versions are subtracted, so that shared paragraphs cancel out.
Peeling then takes digests from cells that hold a single one, until the table
is empty. If it is not, the comparison is repeated with larger tables.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from monthwise.llm import texts

#: Long paragraphs are cut after about so many words, at words that the text itself picks.
WORDS_A_PIECE = 16
_CELL = [("count", "<i4"), ("total", "<u8"), ("check", "<u4")]


def digests(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit digest and text number of every paragraph.

    A paragraph that a text repeats gets another digest each time.
    """
    begin, end, owner = texts.words(data, borders)
    if not len(begin):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    picked = texts.hashes(data, begin, end) % np.uint64(WORDS_A_PIECE) == 0
    last = np.ones(len(begin), bool)
    last[:-1] = picked[:-1] | (lines[begin[1:]] != lines[end[:-1]]) | (owner[1:] != owner[:-1])
    first = np.concatenate([[True], last[:-1]])
    h, of = texts.hashes(data, begin[first], end[last]), owner[first]
    order = np.lexsort((h, of))
    new = np.ones(len(h), bool)
    new[1:] = (h[order][1:] != h[order][:-1]) | (of[order][1:] != of[order][:-1])
    at = np.arange(len(h))
    nth = np.empty(len(h), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return texts.mix(h + nth), of


def checks(keys: np.ndarray) -> np.ndarray:
    """The check value of every digest."""
    return texts.mix(keys + np.uint64(3)).astype(np.uint32)


def table_sizes(n: np.ndarray) -> np.ndarray:
    """Cells in each third of a table for n digests, a power of two."""
    return 1 << np.ceil(np.log2(np.maximum(n / 1.5 + 2, 4))).astype(np.int64)


class Tables:
    """Cells of many tables one after another; each table has three parts of ``size`` cells."""

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.start = sizes, np.concatenate([[0], np.cumsum(3 * sizes)])
        self.count, self.total, self.check = (np.zeros(self.start[-1], kind) for kind in (np.int64, np.uint64, np.uint32))

    def cells(self, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The three cells of every digest."""
        size = self.sizes[owner]
        return np.stack([self.start[owner] + part * size + (texts.mix(keys + np.uint64(part)).astype(np.int64) & (size - 1)) for part in range(3)])

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), keys.shape)
        signed, check = keys * sign.astype(np.uint64), checks(keys) * sign.astype(np.uint32)
        for cell in self.cells(keys, owner):
            np.add.at(self.count, cell, sign)
            np.add.at(self.total, cell, signed)
            np.add.at(self.check, cell, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be read: digests, table numbers, signs, and which tables are now empty.

        Each step empties a cell for good, unless a sum of several digests has
        passed for one. Such a table would go on for ever, so the number of
        steps is bounded; it is not empty then and counts as unread.
        """
        of = np.repeat(np.arange(len(self.sizes)), 3 * self.sizes)
        found = []
        for _ in range(3 * int(self.sizes.max(initial=0))):
            one = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[one]
            keys = self.total[one] * sign.astype(np.uint64)
            good = checks(keys) * sign.astype(np.uint32) == self.check[one]
            one, sign, keys = one[good], sign[good], keys[good]
            good = (self.cells(keys, of[one]) == one).any(axis=0)
            keys, owner, sign = keys[good], of[one[good]], sign[good]
            if not len(keys):
                break
            first = np.unique(keys ^ texts.mix(owner.astype(np.uint64)), return_index=True)[1]
            keys, owner, sign = keys[first], owner[first], sign[first]
            self.add(keys, owner, -sign)
            found.append((keys, owner, sign))
        left = np.bincount(of[(self.count != 0) | (self.total != 0) | (self.check != 0)], minlength=len(self.sizes))
        parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        return *parts, left == 0


def fingerprints(keys: np.ndarray, owner: np.ndarray, n: int) -> list[str]:
    """Each text's table as text: the digest counts and both sums of its cells."""
    tables = Tables(table_sizes(np.bincount(owner, minlength=n)))
    tables.add(keys, owner)
    cells = np.rec.fromarrays([tables.count, tables.total, tables.check], dtype=_CELL)
    return [base64.b64encode(cells[a:b].tobytes()).decode() for a, b in zip(tables.start[:-1], tables.start[1:], strict=True)]


def paragraphs(fingerprint: str) -> np.ndarray:
    """The digests that a fingerprint holds."""
    cells = np.frombuffer(base64.b64decode(fingerprint), _CELL)
    tables = Tables(np.array([len(cells) // 3]))
    tables.count[:], tables.total[:], tables.check[:] = (cells[name] for name, _ in _CELL)
    return tables.peel()[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Shared share of all distinct paragraphs of n pairs of versions, from the digests that peeling recovers.

    Tables start at a quarter of the size that is sure to do and double until
    every difference is read. Two versions without paragraphs are alike.
    """
    held = [np.bincount(owner, minlength=n) for _, owner in (a, b)]
    both = held[0] + held[1]
    sizes, apart, open_ = np.maximum(table_sizes(both) // 4, 4), np.zeros(n), np.ones(n, bool)
    while open_.any():
        number = np.cumsum(open_) - 1
        tables = Tables(sizes[open_])
        for (keys, owner), sign in ((a, 1), (b, -1)):
            own = open_[owner]
            tables.add(keys[own], number[owner[own]], sign)
        _, owner, _, read = tables.peel()
        which = np.flatnonzero(open_)
        apart[which] = np.bincount(owner, minlength=len(which))
        open_[which[read]] = False
        sizes = 2 * sizes
    return np.where(both + apart > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def beside_next(docs: DataFrame, rows_a_task: int = 2_000) -> tuple[DataFrame, int]:
    """Rows with columns ``id`` and ``text`` dealt to buckets of neighbouring ids.

    Every bucket also gets the first row of the bucket that follows it in
    descending order (``edge``), so each task knows the next document of all its
    rows. Rows without id are spread over the buckets.
    """
    n, top = docs.agg(F.count("id"), F.max("id")).first()
    buckets = max(1, -(-n // rows_a_task))
    cuts = [k / buckets for k in range(1, buckets)]
    tops = docs.select(F.percentile_approx("id", cuts, max(10_000, 10 * buckets))).first()[0] if cuts else []
    tops = sorted({*tops, top} - {None})
    last = max(len(tops), 1)
    bucket = F.when(F.col("id").isNull(), F.pmod(F.xxhash64("text"), F.lit(last)).cast("int"))

    def deal(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(tops), ids.to_numpy()).astype(np.int32))

    ranked = F.pandas_udf(deal, "int")(F.coalesce("id", F.lit(top)))
    own = docs.withColumn("rank", ranked).withColumn("bucket", F.coalesce(bucket, "rank"))
    is_top = F.col("id").isin(tops) if last <= 100 else F.pandas_udf(lambda ids: ids.isin(tops), "boolean")("id")
    places = F.array(F.struct("bucket", F.lit(False).alias("edge")))
    edge = F.array(F.struct(F.pmod(F.col("bucket") + 1, F.lit(last)).alias("bucket"), F.lit(True).alias("edge")))
    return own.withColumn("place", F.explode(F.when(is_top & F.col("id").isNotNull(), F.concat(places, edge)).otherwise(places))).select("id", "text", "place.*"), last


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each document and an edited version of it, and compare.

    The edited version keeps the first half of the text and goes on with the
    beginning of the next document by descending id; after the last comes the
    first. Among rows with equal ids, texts are in order. A row without id is
    followed by an empty text. A null text counts as empty.
    """
    dealt, _ = beside_next(docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")))
    schema = StructType([StructField("id", docs.schema[id_column].dataType), StructField("n_chars", LongType()), StructField("edited", StringType()),
                         StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
                         StructField("near_edited", DoubleType()), StructField("near_next", DoubleType())])

    def run(group: pa.Table) -> pa.Table:
        frame = pd.DataFrame({c: group.column(c).to_pylist() for c in ("id", "text", "edge")}, dtype=object)
        lone = frame[frame["id"].isna()]
        frame = frame[frame["id"].notna()].sort_values(["edge", "id", "text"], ascending=[True, False, True])
        own = frame[~frame["edge"].astype(bool)]
        following = frame["text"].tolist()[1:len(own) + 1]
        rows = list(zip([*own["id"], *lone["id"]], [*own["text"], *lone["text"]], [*following, *[""] * len(lone)], strict=True))
        made, at = [], 0
        while at < len(rows):
            to, size = at, 0
            while to < len(rows) and (to == at or size < texts.CHUNK_BYTES // 2):
                size += len(rows[to][1]) + len(rows[to][2])
                to += 1
            made.append(_compare(rows[at:to], schema))
            at = to
        return pa.concat_tables(made) if made else _compare([], schema)

    return dealt.groupBy("bucket").applyInArrow(run, schema).withColumnRenamed("id", id_column)


def _compare(rows: list[tuple], schema: StructType) -> pa.Table:
    n = len(rows)
    edited = [t[:len(t) - len(t) // 2] + u[:len(t) // 2] for _, t, u in rows]
    own, new, following = (digests(*texts.flat(pa.array(x, pa.string()))) for x in ([r[1] for r in rows], edited, [r[2] for r in rows]))
    return pa.table([
        pa.array([None if r[0] is None else int(r[0]) for r in rows], pa.int64()), pa.array([len(r[1]) for r in rows], pa.int64()), pa.array(edited, pa.string()),
        pa.array(fingerprints(*own, n), pa.string()), pa.array(fingerprints(*new, n), pa.string()),
        pa.array(likeness(own, new, n), pa.float64()), pa.array(likeness(own, following, n), pa.float64())], names=schema.names)
