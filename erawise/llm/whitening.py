"""Embeddings turned into uncorrelated components of variance 1, with distributed block matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erawise.llm.vectors import whole_vectors
from erawise.session import materialize

BLOCK_ROWS = 1024
# Components whose share of the variance is lower count as constant.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``n`` different vectors, the sums of their components, each whitened component's
    share of the variance, and the largest difference of the whitened covariance from the identity."""

    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, stored, with ``row`` counting from 0 without gaps."""
    rows = materialize(rows.withColumn("_at", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))  # one row per task
             .select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(rows.withColumn("_task", task).join(tasks, "_task")
                       .withColumn("row", F.col("_before") + within).drop("_at", "_task", "_before"), "vectors")


def _block_matrix(rows: DataFrame, means: list[float]) -> BlockMatrix:
    """The rows ``row, x`` less ``means``, in blocks. Rows that are missing count as zero."""
    mean = F.array(*map(F.lit, means))
    centred = rows.select("row", array_to_vector(F.zip_with("x", mean, lambda x, m: x - m)).alias("x"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "x")).toBlockMatrix(BLOCK_ROWS, len(means))


def _scatter(matrix: BlockMatrix, width: int, tasks: int) -> np.ndarray:
    """The transposed matrix times the matrix, summed in ``tasks`` parts.

    Only the method behind Python's ``multiply`` takes the number of parts; one would get all rows.
    """
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = left.call("multiply", right._java_model, tasks)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
           ) -> tuple[DataFrame, Whitening | None]:
    """``id, x, whitened`` of every usable row, and what the fit found.

    Each different vector counts once in the fit. ``x`` holds whole numbers, see ``whole_vectors``;
    ``whitened`` holds up to ``components`` values by falling variance, fewer if the vectors vary in fewer
    directions. Repeated rows and rows without an id stay. Shorter vectors are filled up with zeros. If no
    row is usable, or all are equal, ``whitened`` is empty; without any row there is no fit.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col)
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if not width:
        empty = rows.withColumn("whitened", F.array().cast("array<double>"))
        return empty, None
    rows = _numbered(rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x")))))
    fit = materialize(rows.groupBy("x").agg(F.min("row").alias("row")), "vectors")
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    means = [total / n for total in sums]

    tasks = spark.sparkContext.defaultParallelism
    variances, directions = np.linalg.eigh(_scatter(_block_matrix(fit, means), width, tasks) / n)
    total = variances.sum()
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * total]
    if not kept:
        return rows.select("id", "x", F.array().cast("array<double>").alias("whitened")), Whitening(n, sums, [], 0.0)
    matrix = directions[:, kept] / np.sqrt(variances[kept])
    block = DenseMatrix(width, len(kept), matrix.ravel(order="F"))
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, len(kept))
    projected = _block_matrix(rows, means).multiply(projection).toIndexedRowMatrix().rows
    projected = spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())),
                                      "row long, whitened array<double>")
    whitened = materialize(rows.join(projected, "row"), "whitened")

    pairs = [(i, j) for i in range(len(kept)) for j in range(i, len(kept))]
    value = lambda i: F.get("whitened", F.lit(i))
    found = whitened.join(fit.select("row"), "row", "left_semi").agg(*[F.covar_pop(value(i), value(j)) for i, j in pairs])
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found.first(), pairs))
    return whitened.select("id", "x", "whitened"), Whitening(n, sums, (variances[kept] / total).tolist(), float(error))


def whitened_components(vectors: DataFrame, components: int = 4, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """``whiten`` with one row per vector and component: ``id, component, n, deviation, whitened, explained,
    identity_error``.

    ``deviation`` is the sum of ``(n * x - sum) ** 2`` over the vector's components, where ``sum`` is that of
    the fit; it is null if it exceeds 64 bits.
    """
    rows, fit = whiten(vectors, components, id_col, vector_col)
    fit = fit or Whitening(0, [], [], 0.0)
    sums = F.array(*map(F.lit, fit.sums)).cast("array<bigint>")
    away = F.zip_with("x", sums, lambda x, s: (x * F.lit(fit.n) - s).cast("decimal(19,0)"))
    rows = rows.withColumn("_away", F.aggregate(away, F.lit(0).cast("decimal(38,0)"),
                                                lambda total, d: (total + d * d).cast("decimal(38,0)")))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return rows.select("id", F.expr("try_cast(_away AS BIGINT)").alias("deviation"),
                       F.posexplode("whitened").alias("_at", "whitened")).select(
        "id", (F.col("_at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
