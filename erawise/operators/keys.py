"""Joins against key tables that are small in practice (eras, rounds).

Era and round tables grow with time, not with rows: a weekly era adds one key a week. They
are still derived from the data, so their size is measured before they are broadcast: the key
table is counted first (a pass over the key columns only), and up to ``max_rows`` keys it is
broadcast, so the large side is not shuffled; beyond that the join is left to a shuffle join
planned by adaptive execution. Nothing is cached, so long-running streams hold no state here.

Rows to be grouped by a key with many values are dealt to tasks by their number (``dealt``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key table broadcast to every task; a million short keys is a few tens of MB.
MAX_BROADCAST_KEYS = 1_000_000
# Rows that one task groups by key; with 40 columns they take about 500 MB.
ROWS_A_TASK = 500_000


def sized_broadcast(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``keys`` marked for broadcast when it holds at most ``max_rows`` rows, else as it is."""
    if keys.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(keys)
    return keys


def join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi",
              max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Join ``df`` with the distinct ``on`` values of ``keys`` (semi or anti join)."""
    on = list(on)
    return df.join(sized_broadcast(keys.select(*on).distinct(), max_rows), on, how)


def dealt(df: DataFrame, on: Sequence[str], rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """``df`` with equal ``on`` values brought together, in as many partitions as its rows call for.

    Adaptive execution would merge partitions by their compressed size. Rows of small codes take many
    times that in memory, so a task that groups them would need more the larger the table is.
    """
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_a_task))
    return df.repartition(partitions, *on)
