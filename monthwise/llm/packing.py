"""Packing of documents into training sequences by lexical retrieval.

Documents are cut into windows. What is left of each one is filled up with its
nearest neighbours: an inverted index over the tokens of a shard ranks the
remainders that no sequence has used yet by BM25, and the best ones fill the
window greedily. The last one is cut where the window ends, and its rest is the
next seed. So only the last sequence of a task is not full.

Shards are ranges of the remainders ordered by their most telling tokens, so
texts that share rare tokens meet in one index, and a large group of copies is
split over several shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from monthwise.llm import texts, tokens
from monthwise.llm.stored import stored

#: Remainders in one index, and those that one task packs.
SHARD = 2_000
TASK_PIECES = 8_000
#: BM25's saturation of repeated tokens and its allowance for length.
K1, B = 1.2, 0.75


def cut(docs: DataFrame, path: str, window: int, id_column: str, text_column: str, end_id: int) -> DataFrame:
    """Token ids of every document and its end, in pieces of ``window`` and one remainder.

    ``ids`` holds them in two bytes each if the vocabulary allows, else in four.
    """
    width = _width(path)
    schema = StructType([docs.schema[id_column], StructField("start", LongType()), StructField("length", LongType()),
                         StructField("doc_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tokens.load(path)
        for rows, data, borders in texts.chunks(batches):
            ids, ends = model.encode(data, borders)
            ids = np.insert(ids.astype(np.uint32), ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            held = np.diff(ends)
            pieces = -(-held // window)
            of = np.repeat(np.arange(len(held)), pieces)
            start = window * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(window, held[of] - start)
            yield pa.RecordBatch.from_arrays([
                rows.column(0).take(pa.array(of)), pa.array(start), pa.array(length), pa.array(held[of]),
                tokens.binaries(ids.astype(width), np.dtype(width).itemsize * np.concatenate([[0], np.cumsum(length)]))], schema.names)

    return docs.select(id_column, F.col(text_column).alias("text")).mapInArrow(run, schema)


def _width(path: str) -> str:
    return "<u2" if tokens.load(path).size <= 1 << 16 else "<u4"


def _ids(column: pa.Array, width: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_buffer() for x in column), width)


def distinct_tokens(ids: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, token and number of occurrences of every distinct token of each piece."""
    both = np.sort(np.repeat(np.arange(len(length)), length) << 32 | ids)
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    return both[first] >> 32, both[first] & 0xFFFFFFFF, np.diff(np.append(first, len(both)))


def rarity(pieces: DataFrame, width: str, size: int) -> np.ndarray:
    """Inverse document frequency of every token of the vocabulary, over all pieces."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(distinct_tokens(_ids(batch.column(1), width).astype(np.int64), batch.column(0).to_numpy())[1], minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["token", "n"])

    found = pieces.select("length", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(size)
    n[found["token"].to_numpy()] = found["n"].to_numpy()
    return np.log(1 + (pieces.count() - n + 0.5) / (n + 0.5))


class Index:
    """BM25 weights of the pieces of one shard by token.

    Tokens that many pieces hold have a full row of weights each, which is
    quicker to add up than a long list.
    """

    def __init__(self, ids: np.ndarray, length: np.ndarray, idf: np.ndarray):
        piece, token, n = distinct_tokens(ids, length)
        held, self.size = np.bincount(token, minlength=len(idf)), len(length)
        useful = held[token] > 1  # unique tokens find nothing
        piece, token, n = piece[useful], token[useful], n[useful]
        size = length[piece] / max(length.mean(), 1)
        weight = idf[token] * n * (K1 + 1) / (n + K1 * (1 - B + B * size))
        self.borders, self.query = np.searchsorted(piece, np.arange(len(length) + 1)), token
        common = np.flatnonzero(held > max(20, len(length) // 10))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        row = self.row[token]
        self.rows = np.zeros((len(common), len(length)), np.float32)
        self.rows[row[row >= 0], piece[row >= 0]] = weight[row >= 0]
        listed = np.flatnonzero(row < 0)
        order = listed[np.argsort(token[listed], kind="stable")]
        self.piece, self.weight = piece[order], weight[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(token[listed], minlength=len(idf)))])

    def scores(self, piece: int) -> np.ndarray:
        """Likeness of every piece to the given one."""
        query = self.query[self.borders[piece]:self.borders[piece + 1]]
        row = self.row[query]
        begin, n = self.starts[query], self.starts[query + 1] - self.starts[query]
        at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.piece[at], self.weight[at], minlength=self.size) + self.rows[row[row >= 0]].sum(axis=0)


def fill(ids: np.ndarray, length: np.ndarray, idf: np.ndarray, window: int, room: int) -> tuple[np.ndarray, int]:
    """Piece, first token, length, sequence and offset of every part, and the room left in the last sequence.

    ``room`` is what the sequence that is open at the start can still take.
    """
    index, unused, parts = Index(ids, length, idf), np.ones(len(length), bool), []
    sequence, following, score = 0, 0, np.zeros(len(length))
    for _ in range(len(length)):
        best = int(score.argmax())
        if score[best] <= 0:
            while not unused[following]:
                following += 1
            best = following
            score = index.scores(best) * unused
        unused[best], score[best], at = False, 0, 0
        while at < length[best]:
            if not room:
                sequence, room = sequence + 1, window
                score = index.scores(best) * unused
            part = min(room, length[best] - at)
            parts.append((best, at, part, sequence, window - room))
            at, room = at + part, room - part
    return np.array(parts, np.int64).reshape(-1, 5), room


def pack(docs: DataFrame, path: str, window: int = 1024, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``window`` tokens.

    ``path`` is the vocabulary file. Each document is its token ids and then
    ``end_id``; a null or empty text is the end alone. Every id is in one piece.
    Rows: the id column, ``start`` and ``length`` of the piece, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and the piece's ``offset`` there. Rows that repeat are documents of their
    own; an empty table gives no pieces.
    """
    width, size = _width(path), tokens.load(path).size
    pieces = stored(cut(docs, path, window, id_column, text_column, end_id).withColumnRenamed(id_column, "id"))
    idf = rarity(pieces, width, size)
    rest = pieces.where(F.col("length") < window)
    schema = StructType([pieces.schema["id"], *(StructField(c, LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")), StructField("ids", BinaryType())])

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(2).to_numpy()
            piece, token, _ = distinct_tokens(_ids(batch.column(4), width).astype(np.int64), length)
            order = np.lexsort((token, -idf[token], piece))
            first = order[np.searchsorted(piece, np.arange(len(length)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(token[first])], [*batch.schema.names, "topic"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, length = _ids(batch.column(4), width), batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:4], batch.column(5), pa.array(np.zeros(len(length), np.int64)),
                tokens.binaries(ids.astype("<u4"), 4 * np.concatenate([[0], np.cumsum(length)]))], schema.names)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, room = TaskContext.get().partitionId() << 33, 0
        for batch in _regrouped(batches, SHARD):
            ids, length = _ids(batch.column(4), width).astype(np.int64), batch.column(2).to_numpy()
            parts, room = fill(ids, length, idf, window, room)
            piece, at, part, number, offset = parts.T
            begin = (np.cumsum(length) - length)[piece] + at
            ends = np.concatenate([[0], np.cumsum(part)])
            taken = ids[np.repeat(begin - ends[:-1], part) + np.arange(ends[-1])]
            own = batch.take(pa.array(piece))
            yield pa.RecordBatch.from_arrays([
                own.column(0), pa.array(own.column(1).to_numpy() + at), pa.array(part), own.column(3),
                pa.array(2 * (sequence + number) + 1), pa.array(offset), tokens.binaries(taken.astype("<u4"), 4 * ends)], schema.names)
            sequence += int(number[-1])

    tasks = max(1, -(-rest.count() // TASK_PIECES))
    ranged = (rest.mapInArrow(telling, StructType([*pieces.schema.fields, StructField("topic", LongType())]))
              .withColumn("tie", F.xxhash64("id", "ids")).repartitionByRange(tasks, "topic", "tie").sortWithinPartitions("topic", "tie", "id"))
    full = pieces.where(F.col("length") == window).withColumn("sequence_id", 2 * F.monotonically_increasing_id())
    return full.mapInArrow(whole, schema).union(ranged.mapInArrow(shards, schema)).withColumnRenamed("id", id_column)


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while sum(len(x) for x in held) + len(batch) >= rows:
            need = rows - sum(len(x) for x in held)
            yield pa.concat_batches([*held, batch.slice(0, need)])
            held, batch = [], batch.slice(need)
        if len(batch):
            held.append(batch)
    if held:
        yield pa.concat_batches(held)
