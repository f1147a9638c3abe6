"""Pipeline that turns raw documents into padded training batches.

``STAGES`` lists its steps; each takes ``(spark, docs, folder)``, the
documents its predecessor left and the folder of the input tables (for the
labels that models learn from), and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import jobs, line_templates, packing, quality_rules, simhash_dedup, toxicity
from framewise.llm.common import written
from framewise.llm.expressions import words_of


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents by rules learned from the labelled ones."""
    rules = quality_rules.fit_rules(docs, jobs.table(spark, folder, "labels"))
    return quality_rules.drop_low_quality(docs, rules)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that score as toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out of documents that earlier documents have; ``n_chars`` follows the text."""
    clean = line_templates.drop_recurring_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, distance=2)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the documents to padded batches, their words taken as tokens."""
    return packing.pack(docs, F.size(words_of(F.col("text"))))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of ``folder``, each written before the next reads it."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
