"""Removal of long byte strings that occur more than once in a corpus.

Suffixes are sorted by a distributed merge sort. Only those suffixes take part
that start at anchors: in every string of the wanted length, the 32 bytes with
the smallest hash. Equal strings have their anchors at equal places, so no
repeat is missed. Anchors whose 32 bytes are unique are left out.

Every task sorts the suffixes of its own texts and sends them as front-coded
runs: the length of the prefix shared with the suffix before, then the rest.
Each receiver combines the runs of one key range with a loser tree that goes on
comparing where the known common prefix ends. The suffixes are sorted twice, by
the bytes after the anchor and by those before it, so that neighbours show how
far a repeat reaches to the right and to the left. Where no single neighbour
settles both, the strings around the anchor are counted exactly.

Most anchors in copied passages have the same bytes around them as far as a
repeat can reach. All these bytes are repeats then, so only one anchor of each
such group is sorted, for others to be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm import texts
from monthwise.llm.stored import discard, free_exchanges, stored

#: Bytes that pick an anchor.
GRAM = 32
#: Suffixes that one receiver combines.
TASK_SUFFIXES = 20_000
#: Suffixes whose bytes are looked up at once.
SLICE = 5_000
#: Suffixes looked at to choose key ranges; they balance the work and affect no result.
RANGE_SAMPLE = 20_000
#: Stands for what is beyond a text's ends; no UTF-8 text has this byte.
BEYOND = 255


def anchors(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors, in order, and the hash of their bytes."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    held = np.concatenate([data, np.zeros(GRAM + 8, np.uint8)])
    eights = np.array(np.ndarray((n + GRAM,), "<u8", held, strides=(1,)))
    gram = np.zeros(n, np.uint64)
    for k in range(0, GRAM, 8):
        gram = (gram ^ eights[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    gram = texts.mix(gram)
    least = (gram >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    whole = np.zeros(n + 1, np.int64)
    long = np.diff(borders) >= length
    np.add.at(whole, borders[:-1][long], 1)
    np.add.at(whole, borders[1:][long] - length + 1, -1)
    best = least[np.cumsum(whole)[:len(least)] > 0] & np.uint64(0xFFFFFFFF)
    new = np.ones(len(best), bool)
    new[1:] = best[1:] != best[:-1]
    places = best[new].astype(np.int64)
    return places, gram[places]


def suffix_keys(data: np.ndarray, borders: np.ndarray, places: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes from each place on, and the bytes before it in reverse, as far as a repeat can reach."""
    held = np.append(data, np.uint8(BEYOND))
    after = places[:, None] + np.arange(length)
    before = places[:, None] - 1 - np.arange(length - GRAM)
    return (held[np.where(after < borders[owner + 1][:, None], after, len(data))],
            held[np.where(before >= borders[owner][:, None], before, len(data))])


def orders(after: np.ndarray, before: np.ndarray, tie: np.ndarray) -> list[np.ndarray]:
    """Sort keys of both orders as byte rows; ties are broken by ``tie``."""
    tie = tie.astype(">u8").view(np.uint8).reshape(-1, 8)
    return [np.hstack([after, before, tie]), np.hstack([after[:, :GRAM], before, after[:, GRAM:], tie])]


def as_strings(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def shared_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common prefix of each two byte rows."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]) if len(a) else np.zeros(0, np.int64)


def front_coded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows, the prefix shared with the row before, and all remaining bytes."""
    common = np.concatenate([[0], shared_prefix(keys[1:], keys[:-1])])
    return common.astype(np.uint16), keys[np.arange(keys.shape[1]) >= common[:, None]]


class Run:
    """A front-coded run, read from its smallest key on."""

    def __init__(self, common: bytes, rest: bytes, width: int):
        self.common, self.rest, self.width = np.frombuffer(common, np.uint16).tolist(), rest, width
        self.at, self.read, self.key = -1, 0, b""

    def next(self) -> int:
        """Go to the next key and return the prefix it shares with the last; -1 after the end."""
        self.at += 1
        if self.at == len(self.common):
            return -1
        common = self.common[self.at]
        size = self.width - common
        self.key = self.key[:common] + self.rest[self.read:self.read + size]
        self.read += size
        return common


def merge(runs: list[Run]) -> Iterator[tuple[int, int, bytes, int]]:
    """Run number, place in the run, key, and the prefix shared with the key before, in order.

    ``known`` is what each waiting key shares with the last key given out. Of
    two keys, the one that shares more comes first; bytes are only compared
    beyond an equal shared prefix.
    """
    n = 1 << max(0, (len(runs) - 1).bit_length())
    known = [run.next() for run in runs] + [-1] * (n - len(runs))
    known = [min(x, 0) for x in known]
    losers = [0] * n

    def play(a: int, b: int) -> int:
        """The run with the smaller key; the other's shared prefix then refers to that key."""
        if known[a] != known[b]:
            return a if known[a] > known[b] else b
        at = known[a]
        if at < 0:
            return a
        x, y = runs[a].key, runs[b].key
        if x[at] == y[at]:
            apart = int.from_bytes(x[at:]) ^ int.from_bytes(y[at:])
            at = len(x) - (apart.bit_length() + 7) // 8
        if at < len(x) and x[at] > y[at]:
            a, b = b, a
        known[b] = at
        return a

    winners = [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node] = play(a, b)
        losers[node] = a + b - winners[node]
    best = winners[1] if n > 1 else 0
    while known[best] >= 0:
        yield best, runs[best].at, runs[best].key, known[best]
        known[best] = runs[best].next()
        node = (best + n) >> 1
        while node:
            winner = play(best, losers[node])
            losers[node] += best - winner
            best = winner
            node >>= 1


def reach(keys: np.ndarray, common: np.ndarray, first: int, second: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest match of each key's first part with a neighbour, and how far the second part then matches.

    ``common`` is the prefix shared with the key before; matches end where a text does.
    """
    held = [(part != BEYOND).sum(axis=1) for part in (keys[:, :first], keys[:, first:first + second])]
    one = np.minimum(np.minimum(common[1:], first), np.minimum(held[0][1:], held[0][:-1]))
    two = np.minimum(shared_prefix(keys[1:, first:first + second], keys[:-1, first:first + second]), np.minimum(held[1][1:], held[1][:-1]))
    edge = np.array([-1])
    ones, twos = (np.stack([np.concatenate([edge, x]), np.concatenate([x, edge])]) for x in (one, two))
    most = ones.max(axis=0)
    return most, np.where(ones == most, twos, -1).max(axis=0)


def _with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    return docs.select("row", "text").join(places, "row")


def _sorted_runs(docs: DataFrame, picked: DataFrame, cuts: list[np.ndarray], length: int, way: int) -> DataFrame:
    """Front-coded runs of all picked suffixes in one of the two orders, one for each task and key range.

    A run also has the suffix before and after its range, so that receivers know all neighbours.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for rows, data, borders in texts.chunks(batches, limit=8 * texts.CHUNK_BYTES):
            for part in _suffixes(rows, data, borders, length):
                held.append(part)
                if sum(len(x[0]) for x in held) >= 4 * TASK_SUFFIXES:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        row, place, gram, after, before = (np.concatenate(x) for x in zip(*held, strict=True))
        keys = orders(after, before, texts.mix(texts.mix(row.view(np.uint64)) + place.astype(np.uint64)))[way]
        text = as_strings(keys)
        order = np.argsort(text, kind="stable")
        borders = np.concatenate([[0], np.searchsorted(text[order], cuts[way]), [len(order)]])
        for part in np.flatnonzero(np.diff(borders)):
            a, b = borders[part], borders[part + 1]
            own = order[max(a - 1, 0):b + 1]
            inside = np.zeros(len(own), bool)
            inside[a - max(a - 1, 0):][:b - a] = True
            common, rest = front_coded(keys[own])
            yield pa.RecordBatch.from_arrays(
                [pa.array([2 * int(part) + way], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (common, rest, row[own], place[own], gram[own], inside))],
                ["range", "common", "rest", "row", "place", "gram", "inside"])
        empty = np.flatnonzero(np.diff(borders) == 0)
        for part in empty:  # neighbours of other tasks' suffixes
            a = borders[part]
            own = order[max(a - 1, 0):a + 1]
            if len(own):
                common, rest = front_coded(keys[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([2 * int(part) + way], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (common, rest, row[own], place[own], gram[own], np.zeros(len(own), bool)))],
                    ["range", "common", "rest", "row", "place", "gram", "inside"])

    return _with_places(docs, picked).mapInArrow(run, "range int, common binary, rest binary, row binary, place binary, gram binary, inside binary")


def _suffixes(rows: pa.RecordBatch, data: np.ndarray, borders: np.ndarray, length: int) -> Iterator[tuple]:
    """Row, place in the text, gram and key bytes of the places that each row lists, a slice at a time."""
    listed = rows.column(2)
    owners = np.repeat(np.arange(rows.num_rows), np.diff(listed.offsets.to_numpy()))
    places, row = listed.flatten().to_numpy(), rows.column(0).to_numpy()
    for at in range(0, len(places), SLICE):
        owner, place = owners[at:at + SLICE], places[at:at + SLICE]
        after, before = suffix_keys(data, borders, borders[owner] + place, owner, length)
        zero = np.arange(len(place))
        gram = texts.hashes(after[:, :GRAM].ravel(), zero * GRAM, zero * GRAM + GRAM)
        yield row[owner], place, gram, after, before


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """How far each suffix matches its neighbours, in the order of its range."""
    schema = "row long, place long, gram long, way int, most int, other int"
    width = 2 * length - GRAM + 8

    def combine(group: pa.Table) -> pa.Table:
        way = group.column("range")[0].as_py() % 2
        column = lambda name: [x.as_py() for x in group.column(name)]
        runs = [Run(a, b, width) for a, b in zip(column("common"), column("rest"), strict=True)]
        starts = np.cumsum([0] + [len(r.common) for r in runs])
        order, keys, common = [], [], []
        for run, at, key, shared in merge(runs):
            order.append(starts[run] + at)
            keys.append(key)
            common.append(shared)
        order, keys = np.array(order, np.int64), np.frombuffer(b"".join(keys), np.uint8).reshape(-1, width)
        first = (length, length - GRAM) if way == 0 else (length, 0)
        if way == 0:
            most, other = reach(keys, np.array(common), *first)
        else:  # the bytes before the anchor, then those after it
            before = slice(GRAM, length)
            same_gram = np.array(common) >= GRAM
            shared = np.where(same_gram, np.array(common) - GRAM, 0)
            after = np.hstack([keys[:, :GRAM], keys[:, length:2 * length - GRAM]])
            most, other = reach(np.hstack([keys[:, before], after]), shared, length - GRAM, length)
        values = [np.frombuffer(b"".join(column(c)), kind)[order] for c, kind in (("row", np.int64), ("place", np.int64), ("gram", np.int64), ("inside", bool))]
        own = values[3]
        return pa.table([*(pa.array(v[own]) for v in values[:3]), pa.array(np.full(own.sum(), way, np.int32)), pa.array(most[own].astype(np.int32)), pa.array(other[own].astype(np.int32))],
                        names=["row", "place", "gram", "way", "most", "other"])

    return runs.groupBy("range").applyInArrow(combine, schema)


def _exact(docs: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """Repeats among all strings around the anchors that neighbours do not settle.

    Strings around settled anchors with the same bytes only count as partners,
    as the spans of these anchors are known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in texts.chunks(batches):
            listed = rows.column(2)
            owner = np.repeat(np.arange(rows.num_rows), np.diff(listed.offsets.to_numpy()))
            place, low, high, settled = (listed.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
            n = high - low + 1
            for at in range(0, len(n), 2_000):
                part = slice(at, at + 2_000)
                size = n[part]
                back = np.repeat(low[part], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start, of, partner = np.repeat(place[part], size) - back, np.repeat(owner[part], size), np.repeat(settled[part], size)
                begin = borders[of] + start
                new = np.unique(begin, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows.column(0).to_numpy()[of[new]]), pa.array(start[new]),
                    pa.array(texts.signed(texts.hashes(data, begin[new], begin[new] + length))), pa.array(partner[new])],
                    ["row", "start", "string", "partner"])

    found = stored(found)  # its size is known then, and a small one spares the exchange of all texts
    strings = stored(_with_places(docs, found).mapInArrow(run, "row long, start long, string long, partner boolean"))
    discard(found)
    where = F.xxhash64("row", "start")
    again = strings.groupBy("string").agg(F.min(where).alias("one"), F.max(where).alias("other"), F.min("partner").alias("partner")).where("one <> other AND NOT partner").select("string")
    return strings.where("NOT partner").join(again, "string", "left_semi").select("row", F.col("start").alias("begin"), (F.col("start") + length).alias("end")).distinct()


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte spans of every ``row`` of ``docs`` (row, text) that repeated strings cover, as an array of begin and end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in texts.chunks(batches):
            places, gram = anchors(data, borders, length)
            owner = texts.owners(places, borders)
            begin, end = np.maximum(borders[owner], places - length + GRAM), np.minimum(borders[owner + 1], places + length)
            around = texts.mix(texts.hashes(data, begin, end) + (places - begin).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows.column(0).to_numpy()[owner]), pa.array(places - borders[owner]), pa.array(texts.signed(gram)), pa.array(texts.signed(around)),
                 pa.array((places - begin).astype(np.int32)), pa.array((end - places).astype(np.int32))], ["row", "place", "gram", "around", "left", "right"])

    found = stored(docs.select("row", "text").mapInArrow(run, "row long, place long, gram long, around long, left int, right int"))
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    repeated = stored(found.join(again, "gram", "left_semi"))
    discard(found)
    first = repeated.groupBy("around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("first")).where("n > 1").select("around", "first")
    marked = stored(repeated.join(first, "around", "left").select(
        "row", "place", "gram", "left", "right", F.col("first").isNotNull().alias("copied"), F.coalesce(F.col("first") == F.struct("row", "place"), F.lit(True)).alias("sorted")))
    discard(repeated)
    picked = stored(marked.where("sorted").groupBy("row").agg(F.collect_set("place").alias("places")))
    n = picked.agg(F.sum(F.size("places"))).first()[0] or 0
    sample = (picked.select("row", F.explode("places").alias("place")).orderBy(F.xxhash64("row", "place")).limit(RANGE_SAMPLE)
              .groupBy("row").agg(F.collect_list("place").alias("places")))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in texts.chunks(batches):
            for row, place, _, after, before in _suffixes(rows, data, borders, length):
                both = orders(after, before, texts.mix(texts.mix(row.view(np.uint64)) + place.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in x], pa.binary()) for x in both], ["forward", "backward"])

    ranges = max(1, -(-n // TASK_SUFFIXES))
    width = 2 * length - GRAM + 8
    cuts = [np.zeros(0, f"S{width}")] * 2
    if ranges > 1:
        seen = docs.select("row", "text").join(F.broadcast(sample), "row").mapInArrow(keys, "forward binary, backward binary").toArrow()
        for way in (0, 1):
            held = np.sort(np.frombuffer(b"".join(x.as_py() for x in seen.column(way)), f"S{width}"))
            cuts[way] = np.unique(held[np.arange(1, ranges) * len(held) // ranges])
    # one order after the other, so that only one is on disk at a time
    merged = []
    for way in (0, 1):
        merged.append(stored(_merged(_sorted_runs(docs, picked, cuts, length, way), length)))
        free_exchanges(docs.sparkSession)
    matches = merged[0].union(merged[1])
    # what copies show about the one that was sorted for them
    for way, most, other in ((0, "right", "left"), (1, "left", "right")):
        matches = matches.union(marked.where("sorted AND copied").select("row", "place", "gram", F.lit(way), most, other))
    at = lambda way, column: F.max(F.when(F.col("way") == way, F.col(column)))
    matches = stored(matches.groupBy("row", "place", "gram").agg(
        at(0, "most").alias("right"), at(0, "other").alias("right_left"), at(1, "most").alias("left"), at(1, "other").alias("left_right"))
        .where(f"right + left >= {length}"))
    for done in (picked, *merged):
        discard(done)
    settled = f"right + right_left >= {length} AND left + left_right >= {length}"
    spans = matches.where(settled).select("row", (F.col("place") - F.col("left")).alias("begin"), (F.col("place") + F.col("right")).alias("end"))
    open_ = matches.where(f"NOT ({settled})").select("gram").distinct()
    around = (matches.join(open_, "gram", "left_semi")
              .select("row", F.struct("place", F.greatest(F.lit(0), length - F.col("right")).cast("long").alias("low"), F.col("left").cast("long").alias("high"), F.expr(settled).alias("settled")).alias("around"))
              .groupBy("row").agg(F.collect_list("around").alias("around")))
    copies = marked.where("copied AND NOT sorted").select("row", (F.col("place") - F.col("left")).alias("begin"), (F.col("place") + F.col("right")).alias("end"))
    return spans.union(copies).union(_exact(docs, around, length)).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 200, text_column: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with what is left of each text when repeated strings are removed.

    Every byte goes that a string of ``length`` bytes covers which also starts
    elsewhere in the corpus or the same text, first occurrence included. Adds
    ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``, in place of
    columns of these names. A cut may fall inside a character; with
    ``whole_characters`` the rest of such a character goes too. A null text
    counts as empty. Equal rows are repeats of each other.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    names = docs.columns
    rows = docs.select(F.xxhash64(*names).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"), F.struct(*names).alias("held"))
    spans = repeated_spans(rows, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, borders in texts.chunks(batches):
            listed = part.column(1).fill_null([])
            owner = np.repeat(np.arange(part.num_rows), np.diff(listed.offsets.to_numpy()))
            change = np.zeros(len(data) + 1, np.int64)
            for field, step in ((0, 1), (1, -1)):
                np.add.at(change, borders[owner] + listed.flatten().field(field).to_numpy(), step)
            gone = np.cumsum(change[:-1]) > 0
            if whole_characters:
                character = np.cumsum((data & 0xC0) != 0x80)
                gone = np.bincount(character[gone], minlength=len(data) + 1)[character] > 0
            sums = np.concatenate([[0], np.cumsum(gone)])[borders]
            _, _, of = texts.pieces(gone, borders)
            kept = np.concatenate([[0], np.cumsum(~gone)])[borders]
            held = data[~gone]
            yield pa.RecordBatch.from_arrays([
                part.column(2), pa.array([held[a:b].tobytes() for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary()),
                pa.array(np.diff(borders)), pa.array(np.diff(sums)), pa.array(np.bincount(of, minlength=part.num_rows))],
                ["held", "kept", "n_bytes", "n_removed", "n_spans"])

    # each text is exchanged once, as part of its row
    joined = rows.select("row", "held").join(spans, "row", "left").select(F.coalesce(f"held.`{text_column}`", F.lit("")).alias("text"), "spans", "held")
    kind = rows.schema["held"].dataType.simpleString()
    return joined.mapInArrow(run, f"held {kind}, kept binary, n_bytes long, n_removed long, n_spans long").select("held.*", "kept", "n_bytes", "n_removed", "n_spans")
