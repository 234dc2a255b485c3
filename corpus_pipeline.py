"""Training documents from raw ones, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder that holds ``labels`` and
``benchmark``, and returns the documents that it keeps. ``run`` applies all of them to the folder's
``documents``; every stage's result is stored and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erawise.llm import decontamination, mixing, secret_scan, simhash, toxicity
from erawise.llm.jobs import table
from erawise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighted mix of sources takes, and how many words of each."""
    return mixing.draw_mix(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "documents")
    return docs
