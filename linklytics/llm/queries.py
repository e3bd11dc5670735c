"""Ready-to-run queries over ``<root>/<table>.parquet``, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklytics.llm import (chat_format, decontamination, embedding_dedup, exact_topk, language_id, license_scan, secret_scan,
                            simhash_dedup, source_divergence, source_mixing, toxicity, url_filters)
from linklytics.llm.common import id_fold

TOXIC_FROM = 0.7
SIMHASH_SHINGLE, SIMHASH_BITS = 3, 2
SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS = [5, 2, 1], 1.5, 2
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _in_fold(folds: int, fold: int):
    return F.coalesce(id_fold(F.col("doc_id"), folds) == fold, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out third."""
    return toxicity.fit(docs, labels.where(~_in_fold(3, 1)))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out third of the labels."""
    docs = _table(spark, root, "documents")
    model = toxicity_model(docs, _table(spark, root, "labels"))
    return docs.select("doc_id", _in_fold(3, 1).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the host and path rules allow or block."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_filters.filter_pages(_table(spark, root, "pages"), rules)


def near_copy_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors with their links at a cosine of 0.9 or more, and the group that links form."""
    return embedding_dedup.group_near_vectors(_table(spark, root, "embeddings"), 0.9)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Training dialogues from every participant's point of view."""
    return chat_format.rotate_perspectives(_table(spark, root, "conversations"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is made of benchmark passages."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    docs = _table(spark, root, "documents")
    return license_scan.scan_licenses(docs, license_scan.fit(license_scan.ordinary_paragraphs(docs)))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Key-like strings in all documents, with the verdict whether they are secrets."""
    model = secret_scan.train(secret_scan.example_findings(spark))
    return secret_scan.find_secrets(_table(spark, root, "documents"), model)


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return simhash_dedup.group_near_copies(_table(spark, root, "documents"), SIMHASH_SHINGLE, SIMHASH_BITS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = _table(spark, root, "documents")
    references = language_id.reference_texts(docs.where(id_fold(F.col("doc_id"), 4) != 2))
    return docs.select("doc_id", _in_fold(4, 2).alias("held_out"), language_id.identify(F.col("text"), references).alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    mix = source_mixing.mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return exact_topk.top_matches(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most typical words."""
    return source_divergence.compare_sources(_table(spark, root, "documents"))
