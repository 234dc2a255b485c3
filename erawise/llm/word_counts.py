"""Counts of words over all documents, and the most frequent of them for use in tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_words(counts: DataFrame, at_most: int, least: int = 1) -> pd.DataFrame:
    """``word, n`` of the words of ``counts`` above a count, the most frequent first.

    The count is the smallest, ``least`` or more, that leaves ``at_most`` words or fewer, so words
    of equal count are all in or all out. It is found from how many words have each count: a table
    with one row per different count, of which there are fewer than the square root of twice all
    occurrences. Only the chosen words reach the driver.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).where(F.col("n") >= least).toPandas()
    sizes = sizes.sort_values("n", ascending=False)
    fit = sizes.n[np.cumsum(sizes.words.to_numpy(np.int64)) <= at_most]
    if fit.empty:
        return pd.DataFrame({"word": [], "n": []})
    chosen = counts.where(F.col("n") >= int(fit.min())).select("word", "n").toPandas()
    return chosen.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
