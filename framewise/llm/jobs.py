"""The operators applied to the tables of a folder with production parameters.

Each job takes ``(spark, folder)`` and returns a lazy DataFrame over whole
tables; models are fitted, and long intermediate results written, when the
job is called.  The tokenizer jobs read their vocabulary from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import (bpe_codec, importance_resampling, language_id, lattice_dedup, line_templates, masked_lm, packing,
                           quality_rules, simhash_dedup, token_counts, toxicity)
from framewise.llm.common import prepare_workers
from framewise.llm.expressions import words_of

#: Share of documents, told by a hash of the id, that no toxicity model learns from.
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 = 1"
#: The same for languages.
LANGUAGE_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2"
CONTEXT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file, read once by the driver and sent along with the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = table(spark, folder, "labels").where(f"NOT ({HELD_OUT})")
    return toxicity.fit_toxicity(table(spark, folder, "documents"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out of training."""
    prepare_workers(spark)
    scored = table(spark, folder, "documents").select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"),
        toxicity.toxicity("text", toxicity_model(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return lattice_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned rules."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, folder, "labels"))
    return quality_rules.score_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    prepare_workers(spark)
    counted = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.count_tokens("text", tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket, batch and slot of every document, its words taken as tokens."""
    return packing.pack(table(spark, folder, "documents"), F.size(words_of(F.col("text"))))


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    prepare_workers(spark)
    coded = table(spark, folder, "documents").select("doc_id", bpe_codec.round_trip("text", tokenizer()).alias("r"))
    return coded.select("doc_id", "r.ids", F.col("r.text").alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document towards good text, and whether the sample has it."""
    return importance_resampling.resample(table(spark, folder, "documents"), table(spark, folder, "labels"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of every document, in total and per token."""
    docs = table(spark, folder, "documents")
    network = masked_lm.fit_network(docs)
    scored = docs.select("doc_id", masked_lm.pseudo_likelihood("text", network).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def strip_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that earlier documents have, and how many those are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, dropped_col="n_dropped_lines")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, and whether it was held out of training."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.expr(LANGUAGE_HELD_OUT))
    network = language_id.fit_languages(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_id.language("text", network).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))
