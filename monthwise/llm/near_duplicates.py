"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join treats sets by their size. A small set is matched through its subsets
of the size that a partner must share, which are few. A large set is matched
through the inverted lists of its rarest shingles. The size at which lists
become cheaper than subsets follows from the counted list lengths.

All sets order their shingles alike, frequent ones last. A shared shingle late
in that order leaves little room for others, which rules out most members of
the lists of common passages.

Equal sets count once. The members of a list are first compared with the one
that holds the fewest rare shingles, which is the nearest to all others, and
again with another one while many of them are in different groups.
Only what is then still apart is compared member by member. So a group of many
near copies takes a few comparisons for each copy. Before whole sets are
compared, the counts of their shingles by cell give an upper bound of what they
share, which rules out most pairs. Larger sets have more cells, so that the
bound stays close.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.stored import components, discard, free_exchanges, stored

#: Sets from this size on never go through subsets.
LARGEST_SMALL = 40
#: Fewest and most cells in which a set's shingles are counted; between them a cell holds one or two.
CELLS = 64, 4096
#: Members of lists are compared with each other when that takes at most so many comparisons for each.
FEW = 4
#: At most so many frequent shingles are sent to every task.
FREQUENT = 100_000
#: Bins in which the shingles of neighbouring documents are counted to find frequent ones.
BINS = 1 << 20


def least_shared(a: int, b: int, percent: int) -> int:
    """Shingles that sets of a and b shingles share at least when they link."""
    return -(-percent * (a + b) // (100 + percent))


def prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles of which linked sets share one, if each takes its first by a common order."""
    return n + percent * n // -100 + 1


def subset_sizes(n: int, percent: int, boundary: int) -> list[int]:
    """Subset sizes that a set of n shingles must offer to its partners below the boundary."""
    partners = [m for m in range(-(-percent * n // 100), 100 * n // percent + 1) if 0 < m < boundary]
    return sorted({c for m in partners if (c := least_shared(n, m, percent)) <= min(n, m)})


def shingle_sets(data: np.ndarray, borders: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the borders between texts."""
    data = texts.LOWER[data]
    begin, end, owner = texts.words(data, borders)
    word = texts.hashes(data, begin, end)
    h, first = texts.runs_hash(word, owner, size)
    of = owner[first]
    count = np.bincount(owner, minlength=len(borders) - 1)
    for n in range(1, size):  # shorter texts are one shingle as a whole
        own = count[owner] == n
        short, start = texts.runs_hash(word[own], owner[own], n)
        h, of = np.concatenate([h, texts.mix(short + np.uint64(n))]), np.concatenate([of, owner[own][start]])
    order = np.argsort(of, kind="stable")
    h, of = h[order], of[order]
    ends = np.searchsorted(of, np.arange(len(borders)))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    return h[new], np.concatenate([[0], np.cumsum(new)])[ends]


def ranks(h: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Place of each shingle in its set: in hash order, frequent ones last."""
    n = np.diff(ends)
    common = frequent[np.minimum(np.searchsorted(frequent, h), len(frequent) - 1)] == h if len(frequent) else np.zeros(len(h), bool)
    rare = np.concatenate([[0], np.cumsum(~common)])
    rare_before, held = np.repeat(rare[ends[:-1]], n), np.repeat(rare[ends[1:]] - rare[ends[:-1]], n)
    place = np.arange(len(h)) - np.repeat(ends[:-1], n)
    return np.where(common, held + place - (rare[:-1] - rare_before), rare[:-1] - rare_before)


def widespread(h: np.ndarray, n: int) -> np.ndarray:
    """Mask of the shingles that about a hundredth of n sets or more hold."""
    bins = (h % np.uint64(BINS)).astype(np.int64)
    return np.bincount(bins, minlength=BINS)[bins] >= max(4, n // 100)


def subset_keys(sets: np.ndarray, size: int) -> np.ndarray:
    """One key for every subset of ``size`` elements; sets: a row for each set of equal size."""
    whole = sets.sum(axis=1, dtype=np.uint64)
    keys = [whole - sets[:, list(gone)].sum(axis=1, dtype=np.uint64) for gone in combinations(range(sets.shape[1]), sets.shape[1] - size)]
    return texts.mix(np.column_stack(keys) + np.uint64(size))


def _long_lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(texts.signed(np.ascontiguousarray(values))))


def _each_chunk(docs: DataFrame, fields: list[StructField], make: Callable) -> DataFrame:
    schema = StructType([docs.schema["id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in texts.chunks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), *make(data, borders)], schema.names)

    return docs.select("id", "text").mapInArrow(run, schema)


def cell_counts(h: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Shingles of every set by cell, a byte each and at most 255. The number of cells is a power of two."""
    n = np.diff(ends)
    cells = np.clip(1 << np.ceil(np.log2(np.maximum(n, 2) / 2)).astype(np.int64), *CELLS)
    starts = np.concatenate([[0], np.cumsum(cells)])
    at = np.repeat(starts[:-1], n) + (h & np.repeat(cells - 1, n).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=starts[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(counts)])


def may_link(a: pa.Array, b: pa.Array, percent: int) -> np.ndarray:
    """Whether the cell counts of the sets a and b, row by row, leave it open that they link."""
    open_ = np.zeros(len(a), bool)
    sizes = np.column_stack([pc.binary_length(a), pc.binary_length(b)])
    for pair in np.unique(sizes, axis=0):
        own = np.flatnonzero((sizes == pair).all(axis=1))
        x, y = (np.frombuffer(b"".join(column.take(pa.array(own)).to_pylist()), np.uint8).reshape(len(own), -1, pair.min()) for column in (a, b))
        full = (x == 255).any(axis=(1, 2)) | (y == 255).any(axis=(1, 2))
        x, y = x.sum(axis=1, dtype=np.int64), y.sum(axis=1, dtype=np.int64)  # the finer counts by the coarser cells
        shared = np.minimum(x, y).sum(axis=1)
        open_[own] = full | (100 * shared >= percent * (x.sum(axis=1) + y.sum(axis=1) - shared))
    return open_


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, digest, cell counts, and the first shingles in hash order with the widespread ones, of every document."""
    def make(data: np.ndarray, borders: np.ndarray) -> list[pa.Array]:
        h, ends = shingle_sets(data, borders, size)
        n = np.diff(ends)
        first = ranks(h, ends, np.zeros(0, np.uint64)) < np.repeat(prefix_size(n, percent), n)
        first |= widespread(h, len(n))
        digests = [hashlib.blake2b(h[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [pa.array(n), pa.array(digests, pa.binary()), cell_counts(h, ends), _long_lists(h[first], np.concatenate([[0], np.cumsum(first)])[ends])]

    return _each_chunk(docs, [StructField("n_shingles", LongType()), StructField("digest", BinaryType()), StructField("cells", BinaryType()), StructField("keys", ArrayType(LongType()))], make)


def _boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """First set size for which inverted lists cost less than subsets.

    A subset costs a row. A listed shingle costs a row and its comparisons with
    others of the list, which are at most ``FEW`` however long the list is.
    """
    for n in range(1, LARGEST_SMALL):
        subsets = sum(comb(n, c) for c in subset_sizes(n, percent, LARGEST_SMALL))
        if subsets > int(prefix_size(np.array(n), percent)) * (1 + min(list_length, FEW)) and sizes.get(n):
            return n
    return LARGEST_SMALL


def _keys(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, boundary: int) -> DataFrame:
    """Keys of every document, one of which any two linked documents share.

    ``room`` bounds what a partner shares if this is the first shared key.
    """
    def make(data: np.ndarray, borders: np.ndarray) -> list[pa.Array]:
        h, ends = shingle_sets(data, borders, size)
        n = np.diff(ends)
        rank = ranks(h, ends, frequent)
        listed = np.repeat(n >= -(-percent * boundary // 100), n) & (rank < np.repeat(prefix_size(n, percent), n))
        values, owner, room = [h[listed]], [np.repeat(np.arange(len(n)), n)[listed]], [(np.repeat(n, n) - rank)[listed]]
        for m in np.unique(n[(n > 0) & (n < boundary)]):
            own = np.flatnonzero(n == m)
            sets = h[ends[own][:, None] + np.arange(m)]
            for c in subset_sizes(int(m), percent, boundary):
                keys = subset_keys(sets, c)
                values.append(keys.ravel())
                owner.append(np.repeat(own, keys.shape[1]))
                room.append(np.full(keys.size, m))
        owner, values, room = np.concatenate(owner), np.concatenate(values), np.concatenate(room)
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(borders)))
        return [pa.array(n), _long_lists(values[order], ends), _long_lists(room[order], ends)]

    lists = ArrayType(LongType())
    return _each_chunk(docs, [StructField("n", LongType()), StructField("key", lists), StructField("room", lists)], make)


def _linked(pairs: DataFrame, docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    def both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(of.select(F.col("id").alias(end), F.col(column).alias(f"set_{end}")), end)
        return pairs.select("a", "b", "set_a", "set_b")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(may_link(batch.column(2), batch.column(3), percent)))

    def make(data: np.ndarray, borders: np.ndarray) -> list[pa.Array]:
        return [_long_lists(*shingle_sets(data, borders, size))]

    pairs = stored(both(pairs, described, "cells").mapInArrow(possible, pairs.schema).distinct())
    free_exchanges(docs.sparkSession)
    near = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(_each_chunk(docs.join(near, "id", "left_semi"), [StructField("shingles", ArrayType(LongType()))], make))
    free_exchanges(docs.sparkSession)
    pairs = both(pairs, sets, "shingles")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's set holds its distinct shingles of ``size`` lower-cased words,
    or all its words as one shingle if it has fewer. Documents link when the
    shared shingles are at least ``percent`` hundredths of their union, and
    ``component_id`` is the smallest id that links lead to. A null or empty text
    and a row without id link with nothing; the latter's component is null.
    Rows that repeat an id count as one document with several texts.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = docs.where("id IS NOT NULL")
    described = stored(_described(docs, size, percent))
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = stored(filled.groupBy("digest").agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n")))
    lists = filled.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = stored(lists)
    total, squares = lists.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    limit = max(30, (total or 0) // FREQUENT)
    frequent = np.array([r["key"] for r in lists.where(F.col("n") > limit).select("key").collect()], np.int64).view(np.uint64)
    sizes = {r["n"]: r["count"] for r in firsts.where(F.col("n") < LARGEST_SMALL).groupBy("n").count().collect()}
    boundary = _boundary(sizes, (squares or 0) / (total or 1), percent)

    copies = stored(filled.select("digest", F.col("id").alias("b")).join(firsts.select("digest", F.col("id").alias("a")), "digest").where("a <> b").select("a", "b"))
    # An id with several texts may be a copy by one and the first by another; it stays.
    spared = stored(copies.select(F.col("b").alias("id")).distinct().join(firsts.select("id"), "id", "left_anti"))
    free_exchanges(docs.sparkSession)
    members = (_keys(known, size, percent, np.sort(frequent), boundary).join(spared, "id", "left_anti")
               .select("id", F.col("n").cast("int"), F.explode(F.arrays_zip("key", "room")).alias("at"))
               .select("at.key", "id", "n", F.col("at.room").cast("int").alias("room")))
    every = stored(members)
    # Most keys have one holder. Counting the bare keys first spares their rows all later steps.
    repeated = every.groupBy("key").agg(F.count("*").alias("held")).where("held > 1").select("key")
    members = stored(every.join(repeated, "key", "left_semi"))
    discard(every)
    member = F.struct("id", "n", "room")
    hubs = (members.groupBy("key").agg(F.min_by(member, F.struct(F.col("n") - F.col("room"), "id")).alias("hub"), F.min("n").alias("least")))

    def may_share(n: Column, room: Column, other_n: Column, other_room: Column) -> Column:
        return (100 + percent) * F.least(room, other_room) >= percent * (n + other_n)

    shared, members = members, stored(members.join(hubs.select("key", "hub", "least"), "key")
                                      .where(f"(100 + {percent}) * room >= {percent} * (n + greatest(least, {percent} * n / 100))").drop("least"))
    discard(shared)
    first = (members.where((F.col("id") != F.col("hub.id")) & may_share(F.col("n"), F.col("room"), F.col("hub.n"), F.col("hub.room")))
             .select(F.least("hub.id", "id").alias("a"), F.greatest("hub.id", "id").alias("b")).distinct())
    links = stored(_linked(first, known, filled, size, percent))
    free_exchanges(docs.sparkSession)
    members, before, turn = members.drop("hub"), None, 0
    while True:
        placed = members.join(components(links), "id", "left").select("key", "id", "n", "room", F.coalesce("component", "id").alias("group"))
        mixed = (placed.groupBy("key", "group").agg(F.count("*").cast("double").alias("n")).groupBy("key")
                 .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")).where("n * n > within"))
        mixed = stored(mixed)
        held, apart = mixed.agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("within")) / 2).first()
        if not held:
            break
        members = stored(placed.join(mixed.select("key"), "key", "left_semi"))
        free_exchanges(docs.sparkSession)
        last = apart <= FEW * held or before is not None and apart > 0.7 * before
        if last:
            other = members.select("key", *(F.col(c).alias(f"other_{c}") for c in ("id", "n", "room", "group")))
            met = members.join(other, "key").where(F.col("group") < F.col("other_group"))
        else:
            hub = F.min_by(F.struct("id", "n", "room", "group"), F.xxhash64("id", F.lit(turn)))
            met = members.join(members.groupBy("key").agg(hub.alias("hub")), "key").select(
                "id", "n", "room", "group", *(F.col(f"hub.{c}").alias(f"other_{c}") for c in ("id", "n", "room", "group"))).where(F.col("group") != F.col("other_group"))
        met = met.where(may_share(*(F.col(c) for c in ("n", "room", "other_n", "other_room")))).select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
        links = stored(links.union(_linked(met, known, filled, size, percent)))
        if last:
            break
        members, before, turn = members.drop("group"), apart, turn + 1
    groups = components(links.union(copies))
    free_exchanges(docs.sparkSession)
    return (described.join(groups, "id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")))
