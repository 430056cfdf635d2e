"""The language of texts from several kinds of evidence.

Letter trigrams give the likelihood of a text in each language. The language
that the markup declares, the suffix of the address and the host add their own
evidence: how often each of their values goes with each language is summed up
from the text likelihoods of all rows. Hosts with few texts lean on their
domain, and domains on the whole table. What a row lacks says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from monthwise.llm import texts
from monthwise.llm.stored import stored

BINS = 1 << 14
#: Neighbouring trigrams overlap, so each counts only in part.
WEIGHT = 0.3
#: Texts of a domain or of the whole table that count as much as all other texts of a host.
LEAN = 5.0
EVIDENCE = ("declared", "suffix")
#: Form of a language tag: letters, then parts of letters and digits.
TAG = "^[A-Za-z]{2,8}([-_][A-Za-z0-9]{1,8})*$"


def trigrams(data: np.ndarray) -> np.ndarray:
    """Bin of the three bytes that end at each byte; anything but letters counts as a blank."""
    data = texts.LOWER[data]
    letter = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    held = np.concatenate([np.full(2, 32, np.uint32), letter])
    return ((held[:-2] | held[1:-1] << np.uint32(8) | held[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int32)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log probabilities of their trigrams, over all rows of ``labelled`` (language, text).

    Every label that has the form of a language tag and any text is a language,
    however rare it is.
    """
    names = sorted(r["language"] for r in labelled.where(F.col("language").rlike(TAG) & (F.length("text") > 0)).select("language").distinct().collect())
    number = {name: k for k, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(names) + 1, BINS), np.int64)  # the last row is for texts without a language
        for rows, data, borders in texts.chunks(batches):
            present, of = np.unique([number.get(x, len(names)) for x in rows.column(0).to_pylist()], return_inverse=True)
            bins = np.repeat(of, np.diff(borders)) * BINS + trigrams(data)
            held[present] += np.bincount(bins, minlength=len(present) * BINS).reshape(-1, BINS)
        k, bin_ = np.nonzero(held[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(k * BINS + bin_), pa.array(held[k, bin_])], ["bin", "n"])

    found = labelled.select("language", "text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(names) * BINS)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(names), BINS) + 0.1
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _text_evidence(rows: DataFrame, logs: np.ndarray) -> DataFrame:
    """Adds ``text_logs``, the log likelihood of each text by language, and ``likely``, their shares of one."""
    array = ArrayType(DoubleType())
    schema = StructType([rows.schema["held"], StructField("text_logs", array), StructField("likely", array)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, borders in texts.chunks(batches):
            bins, n = trigrams(data), part.num_rows
            sums = (np.concatenate([[0], np.cumsum(own[bins], dtype=np.float64)]) for own in logs)
            found = WEIGHT * np.stack([own[borders[1:]] - own[borders[:-1]] for own in sums], axis=1)
            found -= found.max(axis=1, keepdims=True)
            likely = np.exp(found)
            likely /= likely.sum(axis=1, keepdims=True)
            ends = pa.array((np.arange(n + 1) * len(logs)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.ListArray.from_arrays(ends, pa.array(x.ravel())) for x in (found, likely))], schema.names)

    return rows.select("held", "text").mapInArrow(run, schema)


def identify(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """``rows`` with ``language``, its ``probability`` and ``text_language``, the likeliest by text alone.

    ``rows`` has the columns ``text``, ``declared``, ``suffix``, ``domain`` and
    ``host``, any of which may be null, and others, which stay; ``text`` is left
    out. ``labelled`` (language, text) is what the languages are learned from;
    without labels, all languages are null. An empty text is judged by the other
    evidence.
    """
    rows = rows.drop("language", "probability", "text_language")
    kept = [c for c in rows.columns if c != "text"]
    names, logs = learn(labelled)
    if not names:
        nothing = F.lit(None).cast("string")
        return rows.select(*kept, nothing.alias("language"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_language"))
    every = range(len(names))
    seen = stored(_text_evidence(rows.select("text", F.struct(*kept).alias("held")), logs))

    def summed(df: DataFrame, by: str, column: str, name: str) -> DataFrame:
        return df.groupBy(F.col(by).alias(name)).agg(F.array(*(F.sum(F.col(column)[k]) for k in every)).alias(f"{name}_n"))

    total = seen.agg(*(F.coalesce(F.sum(F.col("likely")[k]), F.lit(0.0)) for k in every)).first()
    texts_seen = sum(total) or 1.0
    for c in EVIDENCE:
        seen = seen.join(summed(seen.where(F.col(f"held.{c}").isNotNull()), f"held.{c}", "likely", c), F.col(f"held.{c}") == F.col(c), "left").drop(c)
    for c in ("host", "domain"):
        seen = seen.join(summed(seen.where(F.col(f"held.{c}").isNotNull()), f"held.{c}", "likely", c), F.col(f"held.{c}") == F.col(c), "left").drop(c)

    total = np.array(total)
    share = (total + 1) / (texts_seen + len(names))
    schema = StructType([seen.schema["held"], StructField("language", StringType()), StructField("probability", DoubleType()), StructField("text_language", StringType())])

    def table(column: pa.Array) -> np.ndarray:
        """One row of numbers by language for each list; zeros for a null."""
        found = np.zeros((len(column), len(names)))
        found[column.is_valid().to_numpy(zero_copy_only=False)] = column.flatten().to_numpy().reshape(-1, len(names))
        return found

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            likely, text_logs = table(part.column("likely")), table(part.column("text_logs"))
            # texts by language that share the row's value, without the row itself
            others = {c: np.maximum(table(part.column(f"{c}_n")) - likely, 0) for c in ("host", "domain", *EVIDENCE)}
            wider = share
            for c in ("domain", "host"):
                wider = (others[c] + LEAN * wider) / (others[c].sum(axis=1, keepdims=True) + LEAN)
            scores = text_logs + np.log(wider)
            for c in EVIDENCE:
                known = part.column(f"{c}_n").is_valid().to_numpy(zero_copy_only=False)
                scores[known] += np.log((others[c][known] + LEAN * share) / (total + LEAN))
            odds = np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            best = lambda values: pa.array(np.array(names, object)[values.argmax(axis=1)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("held"), best(scores), pa.array(1 / odds), best(text_logs)], schema.names)

    return seen.mapInArrow(weigh, schema).select("held.*", "language", "probability", "text_language")


def page_evidence(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with the columns that ``identify`` reads, taken from markup and address, instead of these two."""
    host = F.regexp_extract(F.lower(url_column), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)
    filled = lambda c: F.when(c != "", c)
    return pages.select(
        *(c for c in pages.columns if c not in (url_column, html_column, "text", "declared", "host", "domain", "suffix")),
        F.regexp_replace(html_column, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ").alias("text"),
        filled(F.regexp_extract(F.lower(html_column), r"<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        filled(host).alias("host"), filled(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)).alias("domain"), filled(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"))
