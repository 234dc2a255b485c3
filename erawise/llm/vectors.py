"""Vectors of whole numbers, made from the usable rows of an embedding table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps into which a difference of 1 is divided.
SCALE = 256


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, x``, where ``x`` holds ``floor(256 * component)`` for every component of the vector.

    Rows are left out whose vector is null or holds a component that is null, infinite or not a number.
    """
    number = lambda c: c.cast("double")
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(number(c)) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(number(c) * SCALE)).alias("x"))
