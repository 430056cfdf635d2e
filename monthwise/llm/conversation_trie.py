"""Prefix trie of many conversations: what they share from their first turn on.

Every prefix of a conversation has a digest that goes on from the digest of the
prefix before it, so equal prefixes meet by equal digests. Spark counts their
conversations. Sums over subtrees are gathered in shards of whole conversations:
each shard gives its distinct digests slots of a minimal perfect hash, scatters
the counts into flat arrays and adds them up along an array of parent slots,
deepest first. A prefix counts in the shard of its smallest conversation only,
so the shards' sums add up to the trie's, however many conversations share a
first turn.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.stored import stored
from monthwise.llm.texts import mix

#: Rows of a shard that are worked on at once.
SHARD_ROWS = 1 << 17
WORD = r"[^\x20\x09-\x0D]+"
#: Digest of the prefix without turns.
ROOT = (0, 0)

PREFIX = "conv_id bigint, depth bigint, high bigint, low bigint, parent_high bigint, parent_low bigint, words bigint, ends bigint"


def _frame(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and each of its prefixes, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # texts stay where they are read; only digests and word counts are exchanged
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), text, role).alias("low"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).alias("is_turn")), allowMissingColumns=True)
    order = ["conv_id", "is_turn", *[F.asc_nulls_first(c) for c in ("turn", "high", "low")]]
    names = [c.split()[0] for c in PREFIX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the newest prefix; the next row says whether its conversation ends there
        for batch in batches:
            out = []
            for conv_id, is_turn, _, high, low, words in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != conv_id:
                    if held is not None:
                        out.append((*held, 1))
                    held = (conv_id, 0, *ROOT, None, None, 0)
                if is_turn:
                    out.append((*held, 0))
                    above = held[2:4]
                    digest = hashlib.blake2b(struct.pack("<4q", *above, high, low), digest_size=16).digest()
                    held = (conv_id, held[1] + 1, *struct.unpack("<2q", digest), *above, words)
            if out:
                yield _frame(out, names)
        if held is not None:
            yield _frame([(*held, 1)], names)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, PREFIX)


def slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each digest, equal for equal digests only, and the number of slots; none stays empty.

    Each round hashes the digests that are left into a table. Those that meet
    no other digest there, which is verified, get the next free slots.
    """
    slot, left, n, seed = np.empty(len(high), np.int64), np.arange(len(high)), 0, 0
    while len(left):
        size = 2 * len(left)
        at = (mix(high[left].view(np.uint64) ^ mix(low[left].view(np.uint64) + np.uint64(seed))) % np.uint64(size)).astype(np.int64)
        holder = np.zeros(size, np.int64)
        holder[at] = left
        clash = np.zeros(size, bool)
        clash[at[(high[holder[at]] != high[left]) | (low[holder[at]] != low[left])]] = True
        alone = ~clash[at]
        taken = np.zeros(size, bool)
        taken[at[alone]] = True
        slot[left[alone]] = n + np.cumsum(taken)[at[alone]] - 1
        n, left, seed = n + int(taken.sum()), left[~alone], seed + 1
    return slot, n


def gather(rows: dict[str, np.ndarray], carried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sums over the subtrees of all prefixes in some rows: digests (high, low), sums, and what is left for the next rows.

    ``rows`` hold ``conv_id``, ``depth``, ``high``, ``low``, ``own``, ``leaf`` and ``saved``, by conversation
    and from its longest prefix to its shortest. ``carried`` is what the rows before left for the first of these.
    """
    slot, n = slots(rows["high"], rows["low"])
    sums = np.zeros((n, 3), np.int64)  # children, leaves, saved words
    for column, name in ((1, "leaf"), (2, "saved")):
        np.add.at(sums[:, column], slot, rows[name])
    sums[slot[0]] += carried
    # the next shorter prefix of the same conversation is the parent
    fresh = np.flatnonzero(np.concatenate([[True], (rows["conv_id"][1:] != rows["conv_id"][:-1]) | (rows["depth"][1:] != rows["depth"][:-1])]))
    group = np.repeat(np.arange(len(fresh)), np.diff([*fresh, len(slot)]))
    after = np.append(fresh, 0)[group + 1]
    has_parent = (rows["depth"] > 0) & (group + 1 < len(fresh))
    parent, depth = np.full(n, -1), np.zeros(n, np.int64)
    parent[slot[has_parent]] = slot[after[has_parent]]
    depth[slot] = rows["depth"]
    own = slot[(rows["own"] > 0)]
    np.add.at(sums[:, 0], parent[own[parent[own] >= 0]], 1)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums[:, 1:], parent[level], sums[level, 1:])
    last, left = slot[-1], np.zeros(3, np.int64)
    if depth[last] and parent[last] < 0:  # the conversation goes on in the next rows
        left = np.array([np.any(own == last), *sums[last, 1:]], np.int64)
    first = np.empty(n, np.int64)
    first[slot] = np.arange(len(slot))
    return rows["high"][first], rows["low"][first], sums, left


def subtree_sums(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """Children, leaves and saved words below each prefix."""
    names = ["conv_id", "depth", "high", "low", "own", "leaf", "saved"]
    rows = found.select(*names[:4], *[F.lit(0).cast("long").alias(c) for c in names[4:]]).union(nodes.select(
        *names[:4], F.lit(1).cast("long"), (F.col("n_ends") == F.col("n_convs")).cast("long"), (F.col("n_convs") - 1) * F.col("words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, carried = [], np.zeros(3, np.int64)

        def gathered(rows):
            nonlocal carried
            high, low, sums, carried = gather(rows, carried)
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (high, low, *sums.T)], ["high", "low", "n_children", "n_leaves", "saved_tokens"])

        def joined():
            return {c: np.concatenate([b.column(k).to_numpy() for b in held]) for k, c in enumerate(names)}

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_ROWS:
                rows = joined()
                # both rows of a prefix stay together
                same = (rows["conv_id"] == rows["conv_id"][-1]) & (rows["depth"] == rows["depth"][-1])
                to = len(same) - int(same.sum())
                if to:
                    yield gathered({c: x[:to] for c, x in rows.items()})
                    held = [pa.RecordBatch.from_arrays([pa.array(x[to:]) for x in rows.values()], names)]
        if sum(b.num_rows for b in held):
            yield gathered(joined())

    partial = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).mapInArrow(
        run, "high bigint, low bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
    return partial.groupBy("high", "low").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])


def ends(found: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["high", "low", "ends_sha256"])
        for batch in batches:
            out = []
            for high, low, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (high, low) == now:
                    digest.update(b",%d" % conv_id)
                    continue
                if now is not None:
                    out.append((*now, digest.hexdigest()))
                now, digest = (high, low), hashlib.sha256(b"%d" % conv_id)
            if out:
                yield emit(out)
        if now is not None:
            yield emit([(*now, digest.hexdigest())])

    rows = found.where("ends = 1").select("high", "low", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
    return rows.mapInArrow(run, "high bigint, low bigint, ends_sha256 string")


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest conversation with the prefix, ``depth`` its
    turns, ``parent_conv_id`` the ``conv_id`` of the prefix without the last
    turn. ``n_convs`` counts conversations, ``n_children`` the prefixes with
    one turn more, ``n_leaves`` the longest ones in the subtree.
    ``saved_tokens`` is the number of words in the subtree that a reader of
    shared prefixes need not read again. ``ends_sha256`` digests the ids of the
    conversations that have no further turn.

    Turns are equal by role and text, nulls count as empty, and follow each
    other by ``turn``, nulls first. ``conversations`` adds ids that may have no
    turns. Rows without ``conv_id`` are left out; no conversations give no rows.
    """
    found = stored(prefixes(turns, conversations))
    nodes = found.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("ends").alias("n_ends"), F.min("parent_high").alias("parent_high"), F.min("parent_low").alias("parent_low"))
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_sums(found, nodes), ["high", "low"]).join(ends(found), ["high", "low"], "left").join(parents, ["parent_high", "parent_low"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
