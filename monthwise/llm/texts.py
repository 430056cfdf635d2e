"""Whole texts of an Arrow batch as flat byte arrays.

The operators read texts through these helpers so that splitting into words,
hashing and counting are array operations over many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text stands alone.
CHUNK_BYTES = 2 << 20

#: True for the white space that separates words: blank and 0x09 to 0x0D.
IS_GAP = np.zeros(256, bool)
IS_GAP[[32, *range(9, 14)]] = True

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 text borders; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[borders[0]:borders[-1]], borders - borders[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Row ranges of about ``limit`` bytes of text, each with its flat bytes and borders."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, borders = flat(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(borders, borders[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), data[borders[at]:borders[to]], borders[at:to + 1] - borders[at]
            at = to


def pieces(inside: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every run of true bytes; runs end at text borders."""
    n = len(inside)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    edge = np.zeros(n + 1, bool)
    edge[borders] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:n]
    closes[:-1] &= ~inside[1:] | edge[1:n]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, owners(begin, borders)


def owners(positions: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Text number of each of the sorted positions."""
    return np.repeat(np.arange(len(borders) - 1), np.diff(np.searchsorted(positions, borders)))


def words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every word, a run of bytes other than white space."""
    return pieces(~IS_GAP[data], borders)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> _HALF)) * _K2
    h = (h ^ (h >> _HALF)) * _K2
    return h ^ (h >> _HALF)


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a time."""
    held = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", held, strides=(1,))
    at, left = begin.astype(np.int64), (end - begin).astype(np.int64)
    h = (left.astype(np.uint64) + np.uint64(1)) * _K1
    live = None
    while len(at):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        old = h if live is None else h[live]
        new = (old ^ part) * _K1
        new ^= new >> _HALF
        if live is None:
            h = new
        else:
            h[live] = new
        on = np.flatnonzero(left > 8)
        live = on if live is None else live[on]
        at, left = at[on] + 8, left[on] - 8
    return mix(h)


def runs_hash(h: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n consecutive values of one owner, and the index of the first."""
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    m = len(h) - n + 1
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = (out ^ h[k:k + m]) * _K1
        out ^= out >> _HALF
    first = np.flatnonzero(owner[:m] == owner[n - 1:])
    return mix(out[first]), first


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return h.view(np.int64)
