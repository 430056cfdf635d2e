"""Cheapest repair of damaged conversations.

A sound conversation may begin with a system turn and then alternates between
user and assistant, the assistant speaking last. Turns can be kept, given
another role, deleted or inserted. What the rest of a conversation costs depends
only on the turn that may follow next, so it is a vector of four costs; apart
from a common term only few such vectors exist. Tables give the vector before
every possible block of turns for each vector after it. A conversation is read
block by block from its end by looking them up, and each block is expanded to
the vectors at its single turns. With these at hand, the edits are traced from
the first turn on, and the first letter in the alphabet wins among equally
cheap edits.

Rows of a conversation meet in one task, sorted there by Spark. They stream
through it and are never held together, so its length is free.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
#: Costs of the edits; a truncated turn that stays costs as much as an inserted one.
COSTS = {KEEP: 0, RENAME: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

#: By the turn that came last (none, system, user, assistant): who may speak next.
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
#: The role that an inserted or renamed turn gets, and the state after it.
NEEDED = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]
#: What the end costs in each state: turns to insert until the assistant has spoken.
AT_END = (0, 10, 5, 0)
AT_END_EDITS = ("", INSERT * 2, INSERT, "")

WHITE_SPACE = " \t\n\x0b\x0c\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Kinds of turns: 0 has to go; else 1 + 2 * place of its initial in INITIALS + (1 if truncated).
INITIALS = "sua?"
KINDS = 1 + 2 * len(INITIALS)
#: Turns in a block.
BLOCK = 4

REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


class Tables(NamedTuple):
    """Costs and edits by vector number; vector 0 is that after the last turn."""
    before: np.ndarray  # [vector after a turn, kind] -> vector before it
    block_before: np.ndarray  # [vector after a block, block] -> vector before it
    inside: np.ndarray  # [vector after a block, block] -> vectors after each of its turns, last turn first
    edits: list  # [vector after a turn][kind][state] -> edits up to and with this turn, next state


def _moves(kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of each way to deal with a turn, in the order of the letters."""
    moves = [(DELETE, COSTS[DELETE], state)]
    if kind:
        initial, worse = INITIALS[(kind - 1) // 2], (kind - 1) % 2 * TRUNCATED_COST
        if initial in FOLLOWS[state]:
            moves.append((KEEP, COSTS[KEEP] + worse, FOLLOWS[state][initial]))
        moves.append((RENAME, COSTS[RENAME] + worse, NEEDED[state][1]))
    return moves


def _costs_before(after: tuple[int, ...], kind: int) -> list[int]:
    costs = [min(cost + after[then] for _, cost, then in _moves(kind, state)) for state in range(4)]
    for _ in range(3):  # a turn may need up to three others before it
        costs = [min(own, COSTS[INSERT] + costs[NEEDED[state][1]]) for state, own in enumerate(costs)]
    return costs


def _edits(after: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
    """Of the cheapest edits up to and with a turn the first in the alphabet, and the state after them."""
    costs, done = _costs_before(after, kind), ""
    while True:
        ways = [(edit, then) for edit, cost, then in _moves(kind, state) if cost + after[then] == costs[state]]
        if COSTS[INSERT] + costs[NEEDED[state][1]] == costs[state]:
            ways.append((INSERT, NEEDED[state][1]))
        edit, state = min(ways)
        done += edit
        if edit != INSERT:
            return done, state


@cache
def tables() -> Tables:
    """All tables; each Python process builds them once."""
    vectors, before = [AT_END], []
    for vector in vectors:  # grows until no new vector comes up
        row = []
        for kind in range(KINDS):
            costs = _costs_before(vector, kind)
            level = tuple(c - min(costs) for c in costs)
            if level not in vectors:
                vectors.append(level)
            row.append(vectors.index(level))
        before.append(row)
    before = np.array(before, np.int16)
    turns = np.arange(KINDS ** BLOCK)[:, None] // KINDS ** np.arange(BLOCK) % KINDS
    now, inside = np.repeat(np.arange(len(vectors), dtype=np.int16)[:, None], len(turns), 1), []
    for k in range(BLOCK):
        inside.append(now)
        now = before[now, turns[:, k]]
    edits = [[[_edits(vector, kind, state) for state in range(4)] for kind in range(KINDS)] for vector in vectors]
    return Tables(before, now, np.stack(inside, -1), edits)


def _rests(kinds: np.ndarray, vector: int) -> tuple[np.ndarray, int]:
    """Vector after each turn, for turns from last to first, and the one before all of them."""
    t, whole = tables(), len(kinds) // BLOCK
    rests = np.empty(len(kinds), np.int32)
    blocks = kinds[:whole * BLOCK].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)
    for k, block in enumerate(blocks.tolist()):
        rests[k * BLOCK:(k + 1) * BLOCK] = t.inside[vector, block]
        vector = int(t.block_before[vector, block])
    for k in range(whole * BLOCK, len(kinds)):
        rests[k] = vector
        vector = int(t.before[vector, kinds[k]])
    return rests, vector


def with_rests(turns: DataFrame) -> DataFrame:
    """Sorted turns with their ``fault`` and the number of the cost vector after them in ``rest``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    # this window and the orders below keep to the one exchange by conversation
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(F.col("again") > 1, DUPLICATE).when(end.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS[:3]))
    kind = F.when(fault.isin(BLANK, DUPLICATE), 0).otherwise(
        2 * F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial) - 1 + (fault == TRUNCATED).cast("int"))
    rows = rows.withColumn("again", again).withColumn("fault", fault).withColumn("kind", kind)
    schema = StructType([*rows.schema.fields, StructField("rest", IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, vector = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, kinds = batch.column(0).to_numpy(False), batch.column(batch.schema.get_field_index("kind")).to_numpy().astype(np.int64)
            ends = [*(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            rests, at = [], 0
            for end in ends:
                vector = vector if now is not None and ids[at] == now else 0
                own, vector = _rests(kinds[at:end], vector)
                rests.append(own)
                now, at = ids[at], end
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(rests))], schema.names)

    order = ["turn", "role", "text", "again"]
    backwards = rows.where("conv_id IS NOT NULL").sortWithinPartitions("conv_id", *[F.desc_nulls_last(c) for c in order])
    return backwards.mapInArrow(run, schema).sortWithinPartitions("conv_id", *[F.asc_nulls_first(c) for c in order])


class Turn(NamedTuple):
    conv_id: int
    turn: int | None
    role: str
    text: str
    fault: int
    edits: str
    repaired: list  # (edit, role, text), in order
    state: int  # after this turn


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    """Each turn with its edits, traced from the first turn of its conversation."""
    traces, now, state = tables().edits, None, 0
    for batch in batches:
        for conv_id, turn, role, text, _, fault, kind, rest in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != now:
                now, state = conv_id, 0
            edits, then = traces[rest][kind][state]
            repaired = []
            for edit in edits:
                if edit == INSERT:
                    repaired.append((edit, NEEDED[state][0], ""))
                    state = NEEDED[state][1]
                else:
                    repaired.append((edit, NEEDED[state][0] if edit == RENAME else role, text))
            state = then
            yield Turn(conv_id, turn, role, text, fault, edits, repaired, state)


def _ending(state: int) -> list[tuple[str, str, str]]:
    """Turns to insert after the last one."""
    added = []
    for edit in AT_END_EDITS[state]:
        added.append((edit, NEEDED[state][0], ""))
        state = NEEDED[state][1]
    return added


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair(turns: DataFrame) -> DataFrame:
    """Every conversation's turns after its cheapest repair: ``conv_id``, ``place`` from 0, ``edit``, ``role``, ``text``.

    Blank turns and copies of earlier ones are deleted. Deleted turns have
    edit 'D' and no place. Turns follow each other by ``turn``, nulls first;
    equal ones by role and text. Rows without ``conv_id`` belong to no
    conversation and are left out. Null roles and texts count as empty. An
    empty table gives no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def rows(batches):
        for conv_id, own in groupby(_edited(batches), lambda t: t.conv_id):
            place, state = 0, 0
            for turn in own:
                for edit, role, text in turn.repaired:
                    yield conv_id, None if edit == DELETE else place, edit, role, text
                    place += edit != DELETE
                state = turn.state
            for edit, role, text in _ending(state):
                yield conv_id, place, edit, role, text
                place += 1

    return with_rests(turns).mapInArrow(lambda batches: _batches(rows(batches), schema), "conv_id bigint, place bigint, edit string, role string, text string")


def report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and cost, edits and digest of its cheapest repair.

    ``gaps`` counts the missing numbers between the first and the last turn.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault, ``illegal`` the neighbours whose roles can't follow each other.
    ``audit`` holds the initials of the edits in order. Rules for odd input are
    those of ``repair``.
    """
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in REPORT.split(", "))])

    def rows(batches):
        for conv_id, own in groupby(_edited(batches), lambda t: t.conv_id):
            faults, audit, digest = [0] * 4, bytearray(), hashlib.sha256()
            illegal = cost = numbers = state = 0
            first = last = initial = None
            begun = False
            for turn in own:
                faults[turn.fault] += 1
                if initial is not None:
                    illegal += initial + turn.role[:1] not in ("su", "ua", "au")
                initial, state = turn.role[:1], turn.state
                if turn.turn is not None and turn.turn != last:
                    first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
                audit += turn.edits.encode()
                cost += sum(COSTS[e] for e in turn.edits) + TRUNCATED_COST * (turn.fault == TRUNCATED and turn.edits[-1] != DELETE)
                for edit, role, text in turn.repaired:
                    if edit != DELETE:
                        digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                        begun = True
            for edit, role, text in _ending(state):
                audit += edit.encode()
                cost += COSTS[edit]
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults[BLANK:], illegal, cost, audit.decode(), digest.hexdigest()

    return with_rests(turns).mapInArrow(lambda batches: _batches(rows(batches), schema), REPORT)
