"""The operators applied to the corpus tables with production parameters.

Each job takes ``(spark, root)``, where ``root`` is the folder of the corpus
tables, works on every row and whole texts, and returns one row for each
document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import bit_mixing, co_training, document_shuffle, language_evidence, near_duplicates, packing, paragraph_sketches, personal_data, quality_rules, repeated_text, tokens


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "labels").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of every document and whether it stays in the corpus."""
    return quality_rules.judge(table(spark, root, "documents"), quality_labels(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again, as digests to compare."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    encoded = tokens.encode(table(spark, root, "documents"), path)
    return tokens.decode(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document whose four-word shingles are alike to 85 hundredths."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), size=4, percent=85)


def version_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    compared = paragraph_sketches.compare_with_next(table(spark, root, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a model learned from six sevenths of them."""
    return bit_mixing.score(table(spark, root, "documents"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeated_text.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the rule matches, and all spans."""
    found = personal_data.find(table(spark, root, "documents").select("doc_id", "text"))
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    kinds = F.transform(by_rule, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and every web page.

    Pages bring markup and an address. Documents have only their source, which
    stands for the host.
    """
    docs = table(spark, root, "documents")
    pages = language_evidence.page_evidence(table(spark, root, "pages").select("page_id", "url", "html"))
    rows = pages.unionByName(docs.select("doc_id", "text", F.col("source").alias("host")), allowMissingColumns=True)
    return language_evidence.identify(rows, docs.select(F.col("lang").alias("language"), "text")).select(
        "doc_id", "page_id", "language", "probability", "text_language")


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is good and that it is toxic, and whether it stays."""
    labels = table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    scored = co_training.score(table(spark, root, "documents"), labels, ["good", "toxic"], ["source", "lang", "n_chars"])
    fine = F.coalesce((F.col("good") >= 0.5) & (F.col("toxic") < 0.5), F.lit(True))
    return scored.select("doc_id", F.col("good").alias("good_chance"), F.col("toxic").alias("toxic_chance"), fine.alias("kept"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in eight random shards of equally many rows."""
    text = F.coalesce("row.text", F.lit(""))
    return document_shuffle.shuffle(table(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
