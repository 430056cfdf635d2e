"""Personal data in texts: exact rules and a trained tagger beside them.

The rules find mail and network addresses, card and phone numbers. Their spans
are the labels on which a character-level tagger learns what such data look
like, so that it also finds forms the rules are too strict for, such as a
phone number without country code or a card number with a wrong digit.

All kinds hold a digit or an at sign, so only the surroundings of these are
read. Long surroundings are read in overlapping windows, and each byte takes its
tag from the window in which it is farthest from an end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.span_tagger import Tagger
from monthwise.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP, REACH = 64, 32, 16
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_SIGNAL = _DIGIT | (np.arange(256) == ord("@"))
#: Bytes of which matches of each kind consist.
_BYTES = [np.isin(np.arange(256), list(x)) for x in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@", b"0123456789.", b"0123456789 -", b"+0123456789 ().-")]
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Addresses begin where their digits do, which spares trying every digit of a long number.
_IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
SPAN = StructType([StructField("kind", StringType()), StructField("begin", LongType()), StructField("end", LongType()), StructField("by_rule", BooleanType())])


def _digits(match: bytes) -> bytes:
    return re.sub(rb"[^0-9]", b"", match)


def _luhn(digits: bytes) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(x - 48 for x in odd) + sum(sum(divmod(2 * (x - 48), 10)) for x in even)) % 10 == 0


def _emails(run: bytes) -> Iterator[tuple[int, int]]:
    begin, at = 0, run.find(b"@")
    while at >= 0:
        found = _DOMAIN.match(run, at + 1) if at > begin else None
        if found:
            yield begin, found.end()
        begin = found.end() if found else at + 1
        at = run.find(b"@", begin)


def _matches(kind: int, run: bytes) -> Iterator[tuple[int, int]]:
    if kind == 0:
        yield from _emails(run)
    elif kind == 1:
        yield from (m.span() for m in _IP.finditer(run) if all(len(x.lstrip(b"0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(b".")))
    elif kind == 2:
        yield from (m.span() for m in _CARD.finditer(run) if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d))
    else:
        yield from (m.span() for m in _PHONE.finditer(run) if 9 <= len(_digits(m[0])) <= 15)


def rule_spans(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Kind, begin and end byte of all rule matches, in order within each kind."""
    signal, found = np.concatenate([[0], np.cumsum(_SIGNAL[data])]), []
    for kind, inside in enumerate(_BYTES):
        begin, end, _ = texts.pieces(inside[data], borders)
        own = signal[end] > signal[begin]
        found += [(kind, a + x, a + y) for a, b in zip(begin[own].tolist(), end[own].tolist(), strict=True) for x, y in _matches(kind, data[a:b].tobytes())]
    return np.array(found, np.int64).reshape(-1, 3)


def windows(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte places of all windows around signals (beyond a text's end: -1), and their bytes."""
    near = np.zeros(len(data) + 1, np.int64)
    at = np.flatnonzero(_SIGNAL[data])
    of = texts.owners(at, borders)
    np.add.at(near, np.maximum(at - REACH, borders[of]), 1)
    np.add.at(near, np.minimum(at + REACH + 1, borders[of + 1]), -1)
    begin, end, owner = texts.pieces(np.cumsum(near[:-1]) > 0, borders)
    n = np.maximum(1, -(-(end - begin - STEP) // STEP))
    start = np.repeat(begin, n) + STEP * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    place = start[:, None] + np.arange(WINDOW)
    place[place >= borders[1:][np.repeat(owner, n)][:, None]] = -1
    return place, np.where(place < 0, 0, np.append(data, np.uint8(0))[place])


def rule_tags(spans: np.ndarray, size: int) -> np.ndarray:
    tags = np.zeros(size + 1, np.int8)
    for kind, a, b in spans:
        tags[a:b] = 2 * kind + 2
        tags[a] = 2 * kind + 1
    return tags


def tagged_spans(tagger: Tagger, data: np.ndarray, borders: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Spans that the tagger finds apart from those ``known``."""
    place, held = windows(data, borders)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    path = np.concatenate([tagger.tag(held[k:k + 512]) for k in range(0, len(held), 512)])
    inner = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW))
    order = np.argsort(inner, kind="stable")  # the innermost are written last
    tags = np.zeros(len(data) + 1, np.int8)
    for k in order:
        tags[place[:, k]] = path[:, k]
    tags = np.where(data < 128, tags[:-1], 0)
    kind = (tags + 1) // 2
    edge = np.zeros(len(data) + 1, bool)
    edge[borders] = True
    opens = np.flatnonzero((kind > 0) & ((tags % 2 == 1) | (kind != np.concatenate([[0], kind[:-1]])) | edge[:-1]))
    closes = np.flatnonzero((kind > 0) & np.concatenate([(kind[1:] != kind[:-1]) | (tags[1:] % 2 == 1) | edge[1:-1], [True]])) + 1
    taken = np.concatenate([[0], np.cumsum(rule_tags(known, len(data))[:-1] > 0)])
    digits, ats = (np.concatenate([[0], np.cumsum(x)]) for x in (_DIGIT[data], data == ord("@")))
    enough = np.where(kind[opens] == 1, ats[closes] > ats[opens], digits[closes] - digits[opens] >= 7)
    free = (taken[closes] == taken[opens]) & enough
    return np.column_stack([kind[opens] - 1, opens, closes])[free].astype(np.int64)


def draw_windows(docs: DataFrame, each: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and tags of at most ``each`` windows with rule matches and as many without, all different.

    Windows with a number that is nearly a match are left out, as their label is unsure.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = [np.zeros(0, np.int64)] * 2  # smallest hashes so far, so that a task passes on few windows
        for _, data, borders in texts.chunks(batches):
            tags = rule_tags(rule_spans(data, borders), len(data))
            place, held = windows(data, borders)
            y = np.where(place < 0, 0, tags[place])
            found = (y > 0).any(axis=1)
            sure = ((_DIGIT[held] & (y == 0)).sum(axis=1) < 9) | found
            both, found = np.hstack([held, y.astype(np.uint8)])[sure], found[sure]
            ends = 2 * WINDOW * np.arange(len(both) + 1)
            key = texts.signed(texts.hashes(both.ravel(), ends[:-1], ends[1:]) >> np.uint64(1))
            for k in (0, 1):
                own = np.flatnonzero(found == k)
                own = own[np.unique(key[own], return_index=True)[1]]
                own = own[~np.isin(key[own], drawn[k])]
                drawn[k] = np.union1d(drawn[k], key[own])[:each]
                own = own[np.isin(key[own], drawn[k])]
                yield pa.RecordBatch.from_arrays([pa.array(key[own]), pa.array(np.full(len(own), k == 1)), pa.array([x.tobytes() for x in both[own]], pa.binary())], ["key", "found", "both"])

    rows = stored(docs.select("text").mapInArrow(label, "key long, found boolean, both binary").dropDuplicates(["key"]))
    taken = rows.where("found").orderBy("key").limit(each).union(rows.where("NOT found").orderBy("key").limit(each)).toArrow()
    both = np.frombuffer(b"".join(v.as_py() for v in taken["both"]), np.uint8).reshape(-1, 2 * WINDOW)
    return both[:, :WINDOW], both[:, WINDOW:].astype(np.int8)


def learn(docs: DataFrame, fit_windows: int = 4_000) -> Tagger | None:
    """A tagger trained on at most ``fit_windows`` windows around rule matches and other signals; None if there are no matches."""
    x, y = draw_windows(docs, fit_windows // 2)
    return Tagger(len(KINDS)).fit(x, y) if y.any() else None


def find(docs: DataFrame, text_column: str = "text", fit_windows: int = 4_000) -> DataFrame:
    """``docs`` with ``spans``: kind, begin and end (code points) of personal data, and whether a rule found it.

    Spans are in the order of kinds, then of places. Rule matches of different
    kinds may overlap. A null or empty text has no spans. A column named
    ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    names = docs.columns
    rows = docs.select(F.col(text_column).alias("text"), F.struct(*names).alias("held"))
    tagger = learn(rows, fit_windows)
    schema = StructType([rows.schema["held"], StructField("spans", ArrayType(SPAN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, borders in texts.chunks(batches):
            spans = rule_spans(data, borders)
            more = tagged_spans(tagger, data, borders, spans) if tagger else spans[:0]
            by_rule = np.arange(len(spans) + len(more)) < len(spans)
            spans = np.concatenate([spans, more])
            of = np.searchsorted(borders, spans[:, 1], "right") - 1
            order = np.lexsort((spans[:, 1], spans[:, 0], of))
            kind, begin, end = spans[order].T
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            first = chars[borders[of[order]]]
            held = pa.StructArray.from_arrays([pa.array(np.array(KINDS, object)[kind], pa.string()), pa.array(chars[begin] - first), pa.array(chars[end] - first), pa.array(by_rule[order])], SPAN.names)
            yield pa.RecordBatch.from_arrays([part.column(1), pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(part.num_rows + 1)).astype(np.int32)), held)], ["held", "spans"])

    return rows.mapInArrow(run, schema).select("held.*", "spans")


def redact(found: DataFrame, text_column: str = "text") -> DataFrame:
    """``found`` without ``spans``, in whose texts each span is replaced by its kind in angle brackets."""
    names = [c for c in found.columns if c != "spans"]
    schema = StructType([found.schema[c] for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for text, spans in zip(batch.column(text_column).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts, at = [], 0
                for span in sorted(spans, key=lambda s: (s["begin"], -s["end"])):
                    if span["begin"] >= at:
                        parts += [text[at:span["begin"]], f"<{span['kind'].upper()}>"]
                    at = max(at, span["end"])
                held.append(text and "".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()) if c == text_column else batch.column(c) for c in names], names)

    return found.mapInArrow(run, schema)
