"""From raw documents to training sequences.

Five stages follow one another. Each takes the session, the documents that the
stage before has left, and the folder of the corpus tables. All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import jobs, near_duplicates, packing, personal_data, quality_rules, repeated_text
from monthwise.llm.stored import stored


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def reject_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules and the anomaly score let through."""
    return quality_rules.judge(docs, jobs.quality_labels(spark, root), whole_rows=True).where("kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; rows without id stay.

    Different texts under one id are documents of their own.
    """
    own = docs.withColumn("own_id", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = near_duplicates.near_duplicates(own, id_column="own_id").where("own_id IS NOT NULL").select("own_id", "component_id").distinct()
    firsts = (own.select("own_id", "doc_id").join(groups, "own_id").groupBy("component_id")
              .agg(F.min_by("own_id", F.struct("doc_id", "own_id")).alias("own_id")).select("own_id"))
    return own.join(firsts, "own_id", "left_semi").dropDuplicates(["own_id"]).select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that others or they themselves repeat."""
    left = repeated_text.without_repeats(docs, whole_characters=True)
    return _with_text(left.withColumn("text", F.col("kept").cast("string")), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the kind of data in place of the data themselves."""
    return _with_text(personal_data.redact(personal_data.find(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training sequences of 1024 tokens."""
    return packing.pack(docs, jobs.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", reject_by_rules),
    ("near duplicates", one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each one's result is stored before the next."""
    docs = jobs.table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
