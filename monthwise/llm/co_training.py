"""Document scores from two views that teach each other.

One classifier reads the words of a text, the other what is known about the
document. In every round each one labels those of all unlabelled documents that
it is most sure of, and the other one learns from them. In the end both are calibrated on
labelled documents that neither has learned from, and their evidence is added.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, ShortType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.stored import discard, stored

#: Feature numbers; they fit into 16 bits.
BINS = 1 << 15
_LETTER = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])
_SURE = 0.97


@dataclass
class Rows:
    """Feature numbers of many documents one after another."""

    values: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, held: list) -> Rows:
        parts = [np.asarray(x if x is not None else [], np.int64) for x in held]
        return cls(np.concatenate([np.zeros(0, np.int64), *parts]), np.cumsum([0, *map(len, parts)]))

    @classmethod
    def read(cls, column: pa.ListArray) -> Rows:
        return cls(column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]))

    def __getitem__(self, rows: np.ndarray) -> Rows:
        n = np.diff(self.borders)[rows]
        ends = np.concatenate([[0], np.cumsum(n)])
        return Rows(self.values[np.repeat(self.borders[:-1][rows] - ends[:-1], n) + np.arange(ends[-1])], ends)

    def __add__(self, other: Rows) -> Rows:
        return Rows(np.concatenate([self.values, other.values]), np.concatenate([self.borders, self.borders[-1] + other.borders[1:]]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        held = np.concatenate([[0], np.cumsum(weights[self.values], dtype=np.float64)])
        return held[self.borders[1:]] - held[self.borders[:-1]]


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_weights(x: Rows, y: np.ndarray, steps: int = 60, rate: float = 0.1, decay: float = 3e-3) -> np.ndarray:
    """Logistic regression on the presence of features; the last weight is the constant."""
    w, mean, square = (np.zeros(BINS + 1) for _ in range(3))
    of = np.repeat(np.arange(len(y)), np.diff(x.borders))
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    for step in range(1, steps + 1):
        miss = (_chance(x.sums(w) + w[-1]) - y) / len(y)
        g = np.append(np.bincount(x.values, miss[of], minlength=BINS), miss.sum()) + decay * w
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g ** 2
        w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
    return w


def calibrated(score: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn scores into log odds; a useless score gets a slope near 0."""
    a, b = 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    for _ in range(30):
        p = _chance(a * score + b)
        v = p * (1 - p) + 1e-9
        g = np.array([((p - y) * score).sum() + 0.1 * a, (p - y).sum()])
        h = np.array([[(v * score ** 2).sum() + 0.1, (v * score).sum()], [(v * score).sum(), v.sum() + 1e-3]])
        step = np.linalg.solve(h, g)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return max(float(a), 0.0), float(b)


#: Documents and their classes that one view has labelled for the other.
Lesson = tuple[Rows, np.ndarray]


@dataclass
class Views:
    """Weights and calibration of both views, and the log odds before any evidence."""

    weights: list[np.ndarray]
    scales: list[tuple[float, float]]
    prior: float

    def log_odds(self, view: int, x: Rows) -> np.ndarray:
        w, (a, b) = self.weights[view], self.scales[view]
        return a * (x.sums(w) + w[-1]) + b

    def chance(self, both: list[Rows]) -> np.ndarray:
        return _chance(sum(self.log_odds(k, x) for k, x in enumerate(both)) - self.prior)


def fit_views(labelled: list[Rows], y: np.ndarray, taught: list[Lesson]) -> Views:
    """Train each view on three quarters of the labelled rows and what it was taught, and calibrate it on the others."""
    held = np.arange(len(y)) % 4 == 0
    train, test = np.flatnonzero(~held), np.flatnonzero(held)
    views = Views([], [], float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    for x, (more, own) in zip(labelled, taught, strict=True):
        w = fit_weights(x[train] + more, np.append(y[train], own))
        views.weights.append(w)
        views.scales.append(calibrated(x[test].sums(w) + w[-1], y[test]))
    return views


def surest(pool: DataFrame, views: list[Views], taken: list[np.ndarray], given: int) -> pa.Table:
    """The ``given`` documents of ``pool`` that each view is surest of, for each class and each of ``views``.

    ``taken`` has the keys that are left out for each of ``views``. Rows:
    ``lesson``, which is 4 * number + 2 * view + class, ``key``, ``odds`` and
    the features ``words`` and ``about``. Equal documents count once.
    """
    schema = StructType([StructField("lesson", LongType()), StructField("odds", DoubleType()), *(pool.schema[c] for c in ("key", "words", "about"))])
    least = float(np.log(_SURE / (1 - _SURE)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}  # keys and odds of the surest so far, so that a task passes on few rows
        for batch in batches:
            key, both = batch.column("key").to_numpy(), [Rows.read(batch.column(c)) for c in ("words", "about")]
            for number, own in enumerate(views):
                free = ~np.isin(key, taken[number])
                for view, x in enumerate(both):
                    log_odds = own.log_odds(view, x)
                    for yes, odds in enumerate((-log_odds, log_odds)):
                        lesson = 4 * number + 2 * view + yes
                        keys, before = best.get(lesson, (key[:0], odds[:0]))
                        floor = before[-1] if len(before) == given else least
                        new = np.flatnonzero(free & (odds > least) & (odds >= floor))
                        new = new[np.unique(key[new], return_index=True)[1]]
                        new = new[~np.isin(key[new], keys)]
                        keys, before = np.append(keys, key[new]), np.append(before, odds[new])
                        top = np.lexsort((keys, -before))[:given]
                        best[lesson] = keys[top], before[top]
                        new = pa.array(new[np.isin(key[new], keys[top])])
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(new), lesson)), pa.array(odds).take(new), *(batch.column(c).take(new) for c in schema.names[2:])], schema.names)

    found = stored(pool.mapInArrow(pick, schema).dropDuplicates(["lesson", "key"]))
    best = [found.where(F.col("lesson") == k).orderBy(F.desc("odds"), "key").limit(given) for k in range(4 * len(views))]
    return reduce(DataFrame.union, best).toArrow().combine_chunks()


def word_features(data: np.ndarray, borders: np.ndarray) -> Rows:
    """Distinct words and marks of every text, and coarse shares of marks, repeats and word length."""
    data, n = texts.LOWER[data], len(borders) - 1
    begin, end, owner = texts.pieces(_LETTER[data], borders)
    word = (texts.hashes(data, begin, end) % np.uint64(BINS - 1024)).astype(np.int64) + 1024
    mark = np.flatnonzero(~_LETTER[data] & ~texts.IS_GAP[data])
    of_mark = texts.owners(mark, borders)
    both = np.unique(np.concatenate([owner * BINS + word, of_mark * BINS + data[mark]]))
    words, marks = (np.maximum(np.bincount(x, minlength=n), 0) for x in (owner, of_mark))
    distinct = np.bincount(both // BINS, minlength=n)
    coarse = lambda x, at: at + np.clip(8 * x, 0, 31).astype(np.int64)
    shares = [coarse(marks / (words + 10), 256), coarse(distinct / (words + 10), 288), coarse((end - begin).sum() and np.bincount(owner, end - begin, minlength=n) / (words + 1) / 4 * np.ones(n), 320)]
    held = np.sort(np.concatenate([both, *(np.arange(n) * BINS + s for s in shares)]))
    return Rows(held % BINS, np.searchsorted(held // BINS, np.arange(n + 1)))


def _features(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, borders in texts.chunks(batches):
            x = word_features(data, borders)
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.ListArray.from_arrays(pa.array(x.borders.astype(np.int32)), pa.array(x.values.astype(np.int16)))], [*part.schema.names[1:], "words"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[1:], StructField("words", ArrayType(ShortType()))]))


def score(docs: DataFrame, labels: DataFrame, targets: list[str], metadata: list[str], id_column: str = "doc_id",
          text_column: str = "text", fit_rows: int = 6_000, rounds: int = 3, given: int = 200) -> DataFrame:
    """The id column and, for each of ``targets``, the chance that it holds for the document.

    ``labels`` has the id column and a boolean column for each target. At most
    ``fit_rows`` labelled documents are learned from. In each of the ``rounds``,
    all others are scored, and each view gives the other one the ``given`` surest
    of each class. Numbers among the ``metadata`` columns count by their power of
    two. Without labelled rows all chances are null. A null or empty text has no
    words. Every row is scored, also if its id is null or repeats.
    """
    known = [F.concat(F.lit(f"{c}="), F.coalesce((F.floor(F.log2(F.abs(c) + 1)) if t not in ("string", "boolean") else F.col(c)).cast("string"), F.lit("")))
             for c, t in docs.dtypes if c in metadata]
    about = F.transform(F.array(*known, F.concat_ws(" ", *known)), lambda x: F.pmod(F.xxhash64(x), F.lit(BINS)).cast("short"))
    rows = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"), about.alias("about"))
    labels = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(*(F.max(t).alias(t) for t in targets))
    held = stored(_features(rows.select("text", "id", "about", F.xxhash64("text").alias("digest"), F.xxhash64("text", "about").alias("key"))))
    # each document's features are exchanged once; labels grow with the corpus, so they are never sent to every task
    marked = stored(held.join(labels.withColumn("labelled", F.lit(True)).hint("merge"), "id", "left"))
    discard(held)
    labelled = marked.where("labelled").orderBy(F.xxhash64("id"), "digest").limit(fit_rows).select("words", "about", *targets).toArrow().to_pandas()
    known = {t: own for t in targets if len(own := labelled[labelled[t].notna()])}
    x = {t: [Rows.of(own[c].tolist()) for c in ("words", "about")] for t, own in known.items()}
    y = {t: own[t].to_numpy(float) for t, own in known.items()}
    taught = {t: [(Rows.of([]), np.zeros(0)) for _ in range(2)] for t in known}
    taken = {t: np.zeros(0, np.int64) for t in known}
    views = {t: fit_views(x[t], y[t], taught[t]) for t in known}
    pool = marked.where("labelled IS NULL").select("key", "words", "about")
    for _ in range(rounds if known else 0):
        found = surest(pool, list(views.values()), list(taken.values()), given)
        if not len(found):
            break
        lesson = found["lesson"].to_numpy()
        for number, t in enumerate(known):
            for view, c in ((0, "about"), (1, "words")):
                own = np.flatnonzero(lesson // 2 == 2 * number + view)
                more, classes = taught[t][1 - view]
                taught[t][1 - view] = more + Rows.of(found[c].take(own).to_pylist()), np.append(classes, lesson[own] % 2)
            taken[t] = np.append(taken[t], found["key"].to_numpy()[lesson // 4 == number])
            views[t] = fit_views(x[t], y[t], taught[t])
    schema = StructType([rows.schema["id"], *(StructField(t, DoubleType()) for t in targets)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            both = [Rows.read(part.column(c)) for c in ("words", "about")]
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(views[t].chance(both)) if t in views else pa.nulls(part.num_rows, pa.float64()) for t in targets)], schema.names)

    return marked.select("id", "words", "about").mapInArrow(run, schema).withColumnRenamed("id", id_column)
