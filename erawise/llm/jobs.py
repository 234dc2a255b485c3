"""The operators of this package applied to a folder of tables.

Every job takes ``(spark, root)``, where ``root`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.llm import (
    collocations, decontamination, language_model, mixing, passages, quality_classifier, quality_rules,
    secret_scan, simhash, toxicity, url_filter, vector_search, whitening)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, as learnt from ``labels``."""
    return quality_classifier.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, as learnt from ``labels``."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats items of ``benchmark``."""
    return decontamination.benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    ledger = quality_rules.judge(quality_rules.rule_ledger(table(spark, root, "documents")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "failed")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that documents share with earlier ones."""
    return passages.repeated_passages(table(spark, root, "documents"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under the recurrent language model and under word counts."""
    return language_model.score_documents(table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by address rules and aliases."""
    return url_filter.judge_pages(table(spark, root, "pages"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and keys in every document."""
    return secret_scan.scan_secrets(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return mixing.mix_sources(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector id."""
    found = vector_search.search(table(spark, root, "embeddings"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words stand together most notably."""
    return collocations.collocations(table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whitened_components(table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
