"""Repair of conversations, their prefix trie and random shards against plain versions.

All chat turns below are made up for the tests.
"""

import collections
import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import conversation_repair, conversation_trie, document_shuffle

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, row string, high int"
GAP = " \t\n\x0b\x0c\r"


def frame(spark, turns):
    """Turns with extra columns whose names the operators also use."""
    return spark.createDataFrame([(*t, "x", "y", 1) for t in turns], SCHEMA)


def in_order(turns):
    own = collections.defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [(t if known else None, r, x) for known, t, r, x in sorted(rows)] for c, rows in own.items()}


def plain_repair(rows):
    """Faults, cost, edits and repaired turns of one conversation by trying every edit."""
    seen, kinds = set(), []
    for _, role, text in rows:
        end = text.rstrip(GAP)[-1:]
        kinds.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    other = {"": "user", "s": "user", "a": "user", "u": "assistant"}

    @cache
    def best(i, last, inserts):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        need = other[last]
        if inserts < 3:
            cost, edits, kept = best(i, need[0], inserts + 1)
            ways.append((cost + 5, "I" + edits, ((need, ""),) + kept))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, kept = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, kept))
            if kinds[i] not in ("blank", "duplicate"):
                worse = 5 * (kinds[i] == "truncated")
                if (last, role[:1]) in follows:
                    cost, edits, kept = best(i + 1, role[:1], 0)
                    ways.append((cost + worse, "K" + edits, ((role, text),) + kept))
                cost, edits, kept = best(i + 1, need[0], 0)
                ways.append((cost + 1 + worse, "R" + edits, ((need, text),) + kept))
        return min(ways, default=(10 ** 9, "", ()))

    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *[kinds.count(k) for k in ("blank", "duplicate", "truncated")], illegal, *best(0, "", 0)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    texts = ["Fine.", "What?", "cut of", "", None, "  \n", "Yes! \n", "so.\x0c", "北.", "a "]
    roles = ["user", "assistant", "system", "tool", None, "", "User"]
    held = [(c, rng.choice([None, *range(9)]), rng.choices(roles, [6, 6, 2, 1, 1, 1, 1])[0], rng.choice(texts) if rng.random() < .6 else f"Text {rng.random()}.")
            for c in range(250) for _ in range(rng.randrange(1, 12))]
    alike = [(1_000 + k, t, "user" if t % 2 == 0 else "assistant", f"Turn {t if t < k % 5 else k % 7}.") for k in range(60) for t in range(6)]
    return held + held[:40] + alike + [(None, 1, "user", "Nobody's."), (-7, None, None, None)]


def test_repairs_are_the_cheapest(spark, turns):
    plain = {c: plain_repair(rows) for c, rows in in_order(turns).items()}
    digest = lambda kept: hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.report(frame(spark, turns)).collect()}
    assert found == {c: (*p[:7], digest(p[7])) for c, p in plain.items()}
    repaired = collections.defaultdict(list)
    for r in conversation_repair.repair(frame(spark, turns)).where("place IS NOT NULL").collect():
        repaired[r.conv_id].append((r.place, r.role, r.text))
    assert {c: [x[1:] for x in sorted(rows)] for c, rows in repaired.items()} == {c: list(p[7]) for c, p in plain.items() if p[7]}


def test_a_long_conversation_streams_through(spark):
    n = 30_000
    long = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, if(id % 100 = 7, '', '.')) AS text")
    row = conversation_repair.report(long).first()
    assert (row.truncated, row.gaps, row.illegal, len(row.audit)) == (n // 100, 0, 0, n)
    # a cut off answer goes together with a neighbour, which is cheaper than keeping it
    assert row.cost == 4 * n // 100 and row.audit.count("D") == 2 * n // 100


def test_empty_tables(spark):
    none = frame(spark, [])
    for job in (conversation_repair.report, conversation_repair.repair, conversation_trie.trie, document_shuffle.shuffle):
        assert job(none).collect() == []


def plain_trie(own):
    members, words = collections.defaultdict(list), lambda x: len(re.findall(r"[^\x20\x09-\x0D]+", x))
    for c, rows in own.items():
        for d in range(len(rows) + 1):
            members[tuple((r, x) for _, r, x in rows[:d])].append(c)
    found = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        ends = ",".join(str(c) for c in sorted(ids) if len(own[c]) == len(path))
        found.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below), len(leaves),
                   sum((len(members[p]) - 1) * words(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("rows", [1 << 17, 7])
def test_trie_of_shared_beginnings(spark, turns, rows, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", rows)
    some = [t for t in turns if t[0] is None or t[0] < 60 or t[0] >= 1_000]
    # ties are turns of one number in the order of their digests, so none are left here
    some = list({t[:2]: t for t in some}.values())
    own = {**in_order(some), 5_000: [], -1: []}
    ids = spark.createDataFrame([(c,) for c in own], "conv_id bigint")
    assert {tuple(r) for r in conversation_trie.trie(frame(spark, some), ids.union(ids)).collect()} == plain_trie(own)


def test_sums_survive_cuts_between_rows():
    """Rows may be cut anywhere between two prefixes, also within a conversation."""
    paths = {1: "abc", 2: "abd", 3: "abc", 4: "x", 5: "abcde"}
    smallest = {}
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            smallest.setdefault(paths[c][:d], c)
    rows = []
    for c in sorted(paths):
        for d in range(len(paths[c]), -1, -1):
            own = smallest[paths[c][:d]] == c
            leaf = own and not any(p[:-1] == paths[c][:d] and p for p in smallest)
            rows.append((c, d, sum(ord(x) << 8 * k for k, x in enumerate(paths[c][:d])), 1, int(own), int(leaf), int(own) * (d + 1)))
    names = ["conv_id", "depth", "high", "low", "own", "leaf", "saved"]
    cut = lambda a, b: {n: np.array([r[k] for r in rows[a:b]], np.int64) for k, n in enumerate(names)}

    def total(borders):
        sums, carried = collections.Counter(), np.zeros(3, np.int64)
        for a, b in zip(borders, borders[1:]):
            high, _, own, carried = conversation_trie.gather(cut(a, b), carried)
            for h, row in zip(high.tolist(), own.tolist()):
                sums.update({(h, k): v for k, v in enumerate(row)})
        assert not carried.any()
        return {k: v for k, v in sums.items() if v}

    whole = total([0, len(rows)])
    assert all(total([0, k, len(rows)]) == whole for k in range(1, len(rows)))
    assert total(list(range(len(rows) + 1))) == whole


def test_slots_are_minimal_and_perfect():
    rng = np.random.default_rng(1)
    high, low = rng.integers(-3, 3, 5_000), rng.integers(-500, 500, 5_000)
    slot, n = conversation_trie.slots(high, low)
    assert n == len({*zip(high, low)}) == len({*zip(high, low, slot)}) and sorted({*slot.tolist()}) == list(range(n))


def test_shards_hold_every_row_once_in_random_order(spark):
    rows = [(k % 700 if k % 3 else None, "same" if k % 3 == 0 else "é" * (k % 50), k) for k in range(2_000)] + [(None, None, -1)] * 3
    docs = spark.createDataFrame(rows, "slot int, text string, shard int").repartition(5)
    found = document_shuffle.shuffle(docs, shards=7, seed=3, bucket_bytes=4_000).collect()
    assert sorted((tuple(r.row) for r in found), key=str) == sorted(rows, key=str)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {286, 287}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # neighbours of the input are as far apart as in any random order
    at = {r.row.shard: r.slot * 7 + r.shard for r in found}
    steps = [abs(at[k] - at[k + 1]) for k in range(1_999)]
    assert 600 < np.mean(steps) < 740


def test_written_shards_keep_their_order(spark, tmp_path):
    docs = spark.range(500).withColumn("text", F.repeat(F.lit("x"), F.col("id").cast("int")))
    shuffled = document_shuffle.shuffle(docs, shards=3, bucket_bytes=20_000)
    document_shuffle.write(shuffled, str(tmp_path / "shards"))
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.id, r.shard, r.slot) for r in read.collect()} == {(r.row.id, r.shard, r.slot) for r in shuffled.collect()}
    assert {p.name for p in (tmp_path / "shards").iterdir() if p.is_dir()} == {"shard=0", "shard=1", "shard=2"}
