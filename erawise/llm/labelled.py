"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(modulus: int, fold: int):
    """True for rows of the fold: the CRC-32 of ``doc_id`` as text leaves remainder ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, modulus: int, fold: int,
                    max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest hashes of ``doc_id``, so reruns fit the same model. The
    bound makes the chosen labels small enough to broadcast: texts are filtered where they lie.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)
                           & ~held_out(modulus, fold))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
