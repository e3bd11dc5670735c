"""Prepare a training corpus from raw documents, stage by stage.

Each stage works on all that the stage before it kept, written as a table and
read again, so a lost executor repeats one stage at most. The stages drop toxic
documents, keep one document of each group of near copies, drop documents with
benchmark passages, redact secrets, and mix the sources to their target
weights. ``run(spark, root)`` applies them to ``<root>/documents.parquet``;
tables written between stages go below ``spark.checkpoint.dir``.

Rows with null or empty text pass the filters. All rows that share a doc_id
share its fate. Columns beyond those of documents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklytics.llm import decontamination, queries, secret_scan, simhash_dedup, source_mixing, toxicity
from linklytics.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs, queries.SIMHASH_SHINGLE, queries.SIMHASH_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that don't consist of benchmark passages to a twentieth or more."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs, secret_scan.train(secret_scan.example_findings(spark)))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the weighted mix takes, one row for each copy."""
    return source_mixing.take_mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MAX_REPEATS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the last one's table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
