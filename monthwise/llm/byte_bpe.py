"""Byte-level BPE encoding and decoding.

Texts are cut into slices without a regular expression: every code point is
mapped to its class, and the slice borders follow from arrays of neighbouring
classes. The transition function of a code point either starts a slice or
keeps the current one; such functions compose associatively, so a running
maximum over border positions gives every code point its slice. Slices seen
before take their ids from a cache; the others are merged together, one pair
of every slice per step.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
import sys
import unicodedata

import numpy as np

from monthwise.llm.texts import hashes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Slices longer than this are merged one by one with a heap.
LONG_SLICE = 200
_CACHE_SLOTS = 1 << 20
_CACHE_IDS = 1 << 23

#: White space by Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Letters that Unicode 16 added, first and last of each range; Python's tables may be older.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
#: Numbers that Unicode 16 added, likewise.
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]


@functools.cache
def code_point_classes() -> np.ndarray:
    """Class of every code point, from its Unicode category."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    letters = np.array(first)
    kinds[letters == "L"] = LETTER
    kinds[letters == "N"] = NUMBER
    kinds[WHITE_SPACE] = SPACE
    for kind, added in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for a, b in added:
            kinds[a:b + 1] = kind
    return kinds


def slice_borders(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Byte positions at which a slice begins, over flat UTF-8 texts.

    A slice is an English contraction suffix ('s 't 're 've 'm 'll 'd), a run
    of letters, of numbers or of other signs with at most one blank before it,
    or white space. White space before a word leaves its last blank to the word.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = code_point_classes()[points]
    n = len(points)
    text_start = np.zeros(n + 1, bool)
    text_start[np.searchsorted(lead, borders)] = True
    before = np.empty(n, np.uint8)
    before[0], before[1:] = 255, kind[:-1]
    before[text_start[:n]] = 255
    after = np.empty(n, np.uint8)
    after[-1], after[:-1] = 255, kind[1:]
    after[text_start[1:]] = 255
    space = kind == SPACE
    joins = space & (points == 32)  # a blank that the next run may take in
    joined = np.zeros(n, bool)
    joined[1:] = joins[:-1]
    joined &= (before == SPACE)
    opens = kind != before
    opens &= ~(joined & ~space)
    opens |= space & (before == SPACE) & (after != SPACE) & (after != 255)
    quote = np.flatnonzero((points == 39) & opens & (after == LETTER))
    if len(quote):
        padded = np.concatenate([points, np.zeros(2, np.uint32)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        same_text = (quote + 2 < n) & ~text_start[np.minimum(quote + 2, n)]
        double = same_text & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        opens[quote[short | double] + 1] = False
        for ends in (quote[short] + 2, quote[double] + 3):
            ends = ends[ends < n]
            opens[ends] = True
    return lead[opens]


class BytePairs:
    """A byte-level BPE vocabulary: merges, bytes of each id and a cache of slices."""

    def __init__(self, tokens: dict[int, bytes], merges: dict[tuple[int, int], int]):
        """merges: the id that two neighbouring ids become; lower ids merge first."""
        self.byte_ids = np.zeros(256, np.int64)
        for i, b in tokens.items():
            if len(b) == 1:
                self.byte_ids[b[0]] = i
        self.merges = merges
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ids = np.append(np.array(list(merges.values()), np.int64)[order], 0)
        size = max(tokens) + 1
        sizes = np.zeros(size + 1, np.int64)
        for i, b in tokens.items():
            sizes[i + 1] = len(b)
        self.ends = np.cumsum(sizes)
        self.size = size
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(size)), np.uint8)
        self._empty_cache()

    def _empty_cache(self) -> None:
        self.slot_keys = np.zeros(_CACHE_SLOTS, np.uint64)
        self.slot_at = np.zeros(_CACHE_SLOTS, np.int32)
        self.slot_n = np.zeros(_CACHE_SLOTS, np.int32)
        self.ids, self.used = np.zeros(_CACHE_IDS, np.int32), 0

    def _pair(self, ids: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Id that each id at ``at`` and its right neighbour become, or a value above every id."""
        keys = np.where(owner[at] == owner[at + 1], ids[at] << 32 | ids[at + 1], -1)
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ids[found], 1 << 40)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long slice: lowest pair first, leftmost among equals."""
        n = len(ids)
        right, left, live = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = right[i]
            if not live[i] or j >= n or ids[i] != a or ids[j] != b:
                continue
            ids[i], live[j], right[i] = merged, False, right[j]
            if right[j] < n:
                left[right[j]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y < n and (m := self.merges.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(heap, (m, x, ids[x], ids[y]))
        return [x for x, on in zip(ids, live, strict=True) if on]

    def merge(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the slices one after another, and how many each has."""
        n = end - begin
        long = n > LONG_SLICE
        found = [(k, self._merge_long(self.byte_ids[data[begin[k]:end[k]]].tolist())) for k in np.flatnonzero(long)]
        short = np.flatnonzero(~long)
        size = n[short]
        owner = np.repeat(short, size)
        ids = self.byte_ids[data[np.repeat(begin[short] - np.cumsum(size) + size, size) + np.arange(size.sum())]]
        done_owner, done_ids = [], []
        pair = np.full(len(ids), 1 << 40)
        pair[:-1] = self._pair(ids, owner, np.arange(len(ids) - 1))
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            count = np.diff(np.append(first, len(ids)))
            lowest = np.minimum.reduceat(pair, first)
            open_ = lowest < 1 << 40
            stays = np.repeat(open_, count)
            done_owner.append(owner[~stays])
            done_ids.append(ids[~stays])
            owner, ids, pair = owner[stays], ids[stays], pair[stays]
            if not len(ids):
                break
            hit = np.flatnonzero(pair == np.repeat(lowest[open_], count[open_]))
            hit = hit[np.concatenate([[True], owner[hit][1:] != owner[hit][:-1]])]  # the leftmost of each slice
            ids[hit] = pair[hit]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            owner, ids, pair = owner[keep], ids[keep], pair[keep]
            merged = hit - np.arange(len(hit))
            pair[merged] = 1 << 40
            for near in (merged - 1, merged):
                near = near[(near >= 0) & (near < len(ids) - 1)]
                pair[near] = self._pair(ids, owner, near)
        owner = np.concatenate([*done_owner, np.repeat([k for k, _ in found], [len(x) for _, x in found])]).astype(np.int64)
        ids = np.concatenate([*done_ids, [i for _, x in found for i in x]]).astype(np.int32)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(n))

    def encode(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of flat UTF-8 texts one after another, and the n + 1 borders between texts."""
        begin = slice_borders(data, borders)
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(len(borders), np.int64)
        end = np.append(begin[1:], len(data))
        keys = hashes(data, begin, end) | np.uint64(1)
        slot = (keys >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.slot_keys[slot] != keys)
        own_ids = own_n = None
        if len(new):
            distinct, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            own_ids, own_n = self.merge(data, begin[new[first]], end[new[first]])
            own_at = np.cumsum(own_n) - own_n
        at, n = self.slot_at[slot].astype(np.int64), self.slot_n[slot].astype(np.int64)
        source = self.ids[:self.used]
        if own_ids is not None:
            at[new], n[new] = own_at[which] + self.used, own_n[which]
            source = np.concatenate([source, own_ids]) if self.used + len(own_ids) > _CACHE_IDS else source
        total = int(n.sum())
        where = np.repeat(at - np.cumsum(n) + n, n) + np.arange(total)
        if own_ids is None:
            ids = source[where]
        elif self.used + len(own_ids) > _CACHE_IDS:
            ids = source[where]
            self._empty_cache()
        else:
            self.ids[self.used:self.used + len(own_ids)] = own_ids
            ids = self.ids[where]
            to = (distinct >> np.uint64(44)).astype(np.int64)
            self.slot_at[to], self.slot_n[to], self.slot_keys[to] = own_at + self.used, own_n, distinct
            self.used += len(own_ids)
        ends = np.concatenate([[0], np.cumsum(n)])
        return ids, ends[np.searchsorted(begin, borders)]

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids one after another, and the borders between texts."""
        at, n = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        ends = np.concatenate([[0], np.cumsum(n)])
        return self.bytes[np.repeat(at - ends[:-1], n) + np.arange(ends[-1])], ends[borders]


@functools.cache
def from_ranks(path: str) -> BytePairs:
    """Vocabulary of a rank file: base64 token and rank on each line."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}
    merges = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                merges[a, b] = rank
    return BytePairs({r: t for t, r in ranks.items()}, merges)


def _printable_bytes() -> dict[str, int]:
    """Byte of each character that stands for one in a JSON vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@functools.cache
def from_json(path: str) -> BytePairs:
    """Vocabulary of a tokenizer file with a byte-level BPE model; special tokens are left out."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model.get("added_tokens", [])}
    vocab, merges, to_byte = model["model"]["vocab"], {}, _printable_bytes()
    for pair in model["model"]["merges"]:
        a, b = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[a], vocab[b]] = vocab[a + b]
    return BytePairs({i: bytes(to_byte[c] for c in t) for t, i in vocab.items() if t not in special}, merges)
