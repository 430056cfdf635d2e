"""Quality rules judged by an isolation forest.

Each text is described by a few counts. An isolation forest splits the
documents at random features and random values; a document that is set apart
after few splits is unusual. Documents are rejected above a score that hardly
any document labelled good reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.stored import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_double_words", "n_marks", "n_distinct_words"]

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_UPPER, _MARK = (np.isin(np.arange(256), list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?"))


def count_rules(data: np.ndarray, borders: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of every text, over whole texts."""
    n = len(borders) - 1

    def total(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[borders[1:]] - sums[borders[:-1]]

    def by_text(owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=n)

    def within(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return h ^ texts.mix(owner.astype(np.uint64) + np.uint64(1))

    begin, end, owner = texts.words(data, borders)
    word = texts.hashes(data, begin, end)
    starts = np.zeros(len(data) + 1, np.int64)
    starts[begin + 1] = 1
    before = np.cumsum(starts)
    line_begin, line_end, line_owner = texts.pieces(data != 10, borders)
    filled = before[line_end] > before[line_begin]
    line_begin, line_end, line_owner = line_begin[filled], line_end[filled], line_owner[filled]
    first_lines = np.unique(within(texts.hashes(data, line_begin, line_end), line_owner), return_index=True)[1]

    window, first = texts.runs_hash(word, owner, 5)
    order = np.argsort(window := within(window, owner[first]))
    same = window[order][1:] == window[order][:-1]
    again = np.zeros(len(window), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.bincount(first[again], minlength=len(word) + 6) - np.bincount(first[again] + 5, minlength=len(word) + 6)
    repeated = np.cumsum(cover)[:len(word)] > 0
    return {
        "n_words": by_text(owner),
        "word_chars": total(~texts.IS_GAP[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(SYMBOLS[data]),
        "n_dup_lines": by_text(line_owner) - by_text(line_owner[first_lines]),
        "n_repeat_words": by_text(owner[repeated]),
        "n_lines": by_text(line_owner),
        "n_upper": total(_UPPER[data]),
        "n_double_words": by_text(owner[1:][(word[1:] == word[:-1]) & (owner[1:] == owner[:-1])]),
        "n_marks": total(_MARK[data]),
        "n_distinct_words": by_text(owner[np.unique(within(word, owner), return_index=True)[1]]),
    }


def rule_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", whole_rows: bool = False) -> DataFrame:
    """One row of counts for each row of ``docs``, which ``row`` holds if asked for; a null text counts as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *([F.struct(*docs.columns).alias("row")] if whole_rows else []))
    schema = StructType([StructField("id", docs.schema[id_column].dataType), *(StructField(c, LongType()) for c in COUNTS), *rows.schema.fields[2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in texts.chunks(batches):
            counts = count_rules(data, borders)
            yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(counts[c], pa.int64()) for c in COUNTS), *rows.columns[2:]], schema.names)

    return rows.mapInArrow(run, schema)


def features(counts: pd.DataFrame | dict[str, np.ndarray]) -> np.ndarray:
    """Shares that do not depend on a text's length.

    Each share counts ``few`` ordinary words more than the text has, so that one
    odd word does not mark a short text.
    """
    few = 30
    words, chars = counts["n_words"] + few, counts["word_chars"] + 5 * few
    return np.column_stack([
        np.minimum(chars / words, 40), counts["n_symbols"] / chars, counts["n_dup_lines"] / (counts["n_lines"] + 2),
        counts["n_repeat_words"] / words, counts["n_upper"] / chars, counts["n_double_words"] / words, counts["n_marks"] / words,
    ]).astype(np.float32)


def _expected_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), n == 2)


@dataclass
class IsolationForest:
    """Random binary trees; node arrays have one row for each tree."""

    feature: np.ndarray
    value: np.ndarray
    path: np.ndarray
    rows: int

    @classmethod
    def fit(cls, x: np.ndarray, trees: int = 100, rows: int = 256, seed: int = 7) -> IsolationForest:
        """Each tree splits its own draw of ``rows`` rows down to log2(rows) levels."""
        rng, rows = np.random.default_rng(seed), min(rows, len(x))
        depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        shape = (trees, 2 ** (depth + 1))
        feature, value, path = np.full(shape, -1), np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        for t in range(trees):
            open_ = [(1, 0, x[rng.choice(len(x), rows, replace=False)])]
            while open_:
                node, level, own = open_.pop()
                low, high = own.min(0), own.max(0)
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    path[t, node] = level + _expected_path(len(own))
                    continue
                k = rng.choice(varied)
                cut = np.float32(rng.uniform(low[k], high[k]))
                cut = high[k] if cut <= low[k] else cut
                feature[t, node], value[t, node] = k, cut
                open_ += [(2 * node, level + 1, own[own[:, k] < cut]), (2 * node + 1, level + 1, own[own[:, k] >= cut])]
        return cls(feature, value, path, rows)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the fewer splits set a row apart, the higher."""
        total, row = np.zeros(len(x)), np.arange(len(x))
        for feature, value, path in zip(self.feature, self.value, self.path, strict=True):
            node = np.ones(len(x), np.int64)
            for _ in range(int(np.log2(len(feature)))):
                inner = feature[node] >= 0
                node = np.where(inner, 2 * node + (x[row, feature[node]] >= value[node]), node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / max(float(_expected_path(self.rows)), 1e-9))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          fit_rows: int = 20_000, good_lost: float = 0.0005, bins: int = 2_000, whole_rows: bool = False) -> DataFrame:
    """Counts, anomaly score and verdict for each row of ``docs``.

    ``labels`` has columns ``id`` and ``good`` (boolean). The forest is fitted
    on at most ``fit_rows`` labelled rows. The threshold is the lowest score
    that at most the share ``good_lost`` of the good labelled rows exceeds that
    pass the base rule;
    without good rows nothing is rejected by score. ``base_failed`` marks
    texts of under ten words or with over a fifth of repeated words. With
    ``whole_rows``, the column ``row`` holds the judged row itself, so that rows
    without id or with the same id keep their own verdict. An empty table gives an empty result.
    """
    counts = stored(rule_counts(docs, id_column, text_column, whole_rows))
    labelled = counts.join(labels.where("id IS NOT NULL AND good IS NOT NULL").groupBy("id").agg(F.min("good").alias("good")), "id")
    sample = labelled.select("id", *COUNTS).orderBy(F.xxhash64("id"), *COUNTS).limit(fit_rows).toPandas()
    threshold, forest = 1.0, None
    if len(sample) > 1:
        forest = IsolationForest.fit(features(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = forest.score(features({c: batch.column(c).to_numpy() for c in COUNTS})) if forest else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    def scored(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    if forest:
        good = scored(counts.drop("row")).where(~failed).join(labels.where("good AND id IS NOT NULL").select("id").distinct(), "id", "left_semi")
        held = np.zeros(bins + 1)
        for row in good.groupBy(F.ceil(F.col("score") * bins).cast("int").alias("bin")).count().collect():
            held[min(row["bin"], bins)] = row["count"]
        above = held[::-1].cumsum()[::-1] - held
        threshold = np.argmax(above <= good_lost * held.sum()) / bins if held.sum() else 1.0
    return scored(counts).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") <= F.lit(float(threshold)))).withColumnRenamed("id", id_column)
