"""Exact search for the vectors with the largest inner products.

Rows and queries are dealt into blocks, and every block of queries meets every block of rows in a task.
There the rows become postings, a list of rows and weights for each component. A query adds the weighted
postings of its components to one score per row, and the best rows of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.llm.vectors import whole_vectors
from erawise.session import materialize

# Rows or queries in a block, about. With 64 components, 16 MB to 32 MB in memory.
BLOCK_ROWS = 65_536


def _weights(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, component and value of everything in ``vectors`` that isn't zero."""
    vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = values != 0
    return rows[some], terms[some], values[some]


def _postings(vectors: pa.ChunkedArray, n: int, dtype: type) -> dict[int, tuple]:
    """For each component, the rows that have it and its values; all rows where most have it."""
    rows, terms, values = _weights(vectors)
    order = np.argsort(terms, kind="stable")
    rows, terms, values = rows[order], terms[order], values[order].astype(dtype)
    found, starts = np.unique(terms, return_index=True)
    postings = {}
    for term, start, end in zip(found.tolist(), starts, np.append(starts[1:], len(terms))):
        held, weights = rows[start:end], values[start:end]
        if len(held) > n // 4:
            every = np.zeros(n, dtype)
            every[held] = weights
            held, weights = slice(None), every
        postings[term] = held, weights
    return postings


def _largest(vectors: pa.ChunkedArray) -> int:
    values = pc.min_max(vectors.combine_chunks().flatten()).as_py()
    return max(abs(values["min"] or 0), abs(values["max"] or 0))


def search_block(queries: pa.Table, rows: pa.Table, top: int) -> pa.Table:
    """The ``top`` best rows of the block for every query, ties to the smaller id, apart from itself."""
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
    if not len(queries) or not len(rows):
        return schema.empty_table()
    rows = rows.sort_by("id")
    ids, n = rows["id"].to_numpy(), len(rows)
    longest = pc.max(pc.list_value_length(queries["x"])).as_py()
    small = _largest(queries["x"]) * _largest(rows["x"]) * longest < 1 << 31
    dtype = np.int32 if small else np.int64
    postings = _postings(rows["x"], n, dtype)
    of, terms, values = _weights(queries["x"])
    ends = np.searchsorted(of, np.arange(len(queries) + 1))
    scores, wanted, found = np.empty(n, dtype), min(top + 1, n), []
    for i, query_id in enumerate(queries["id"].to_pylist()):
        scores[:] = 0
        for term, value in zip(terms[ends[i]:ends[i + 1]].tolist(), values[ends[i]:ends[i + 1]].astype(dtype)):
            if term in postings:
                held, weights = postings[term]
                scores[held] += value * weights
        least = np.partition(scores, n - wanted)[n - wanted]
        best = np.flatnonzero(scores > least)
        best = np.concatenate([best, np.flatnonzero(scores == least)[:wanted - len(best)]])
        best = best[ids[best] != query_id]
        found.append((np.full(len(best), query_id), ids[best], scores[best].astype(np.int64)))
    return pa.table([np.concatenate(column) for column in zip(*found)], schema=schema)


def search(vectors: DataFrame, is_query: Column, top: int = 5, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each row with ``is_query``, the ``top`` other rows by inner product.

    Vectors count as whole numbers, see ``whole_vectors``, so scores are exact while they fit 64 bits.
    Equal scores rank by id. A shorter vector counts as zero where it ends. Rows without an id and
    unusable vectors take no part; if an id repeats, its greatest vector counts. ``is_query`` may only
    refer to ``id``.
    """
    rows = whole_vectors(vectors, id_col, vector_col).where("id IS NOT NULL")
    rows = materialize(rows.groupBy("id").agg(F.max("x").alias("x")), "vectors")
    queries = rows.where(is_query)
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(tasks, -(-rows.count() // BLOCK_ROWS))
    query_blocks = -(-queries.count() // BLOCK_ROWS) or 1
    dealt = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    rows = rows.select("id", "x", dealt(row_blocks).alias("block"), every(query_blocks).alias("meets"))
    queries = queries.select("id", "x", every(row_blocks).alias("to"), dealt(query_blocks).alias("part"))
    found = queries.groupBy("to", "part").cogroup(rows.groupBy("block", "meets")).applyInArrow(
        lambda few, many: search_block(few, many, top), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "id", "score")
