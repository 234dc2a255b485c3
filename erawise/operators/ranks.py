"""Tie-averaged ranks within groups, exact and approximate, without one task per group.

A plain ``rank()`` window sends a whole group (an era) to one task, so the largest era bounds
the job. Here ranking works on the table of *distinct* values per group (hot tied values
collapse in map-side partial aggregation), and each group is cut into ranges at its own
quantiles. Rows are shuffled by ``(group, range)`` and ranked by a window over the same keys; the
range's offset comes from a small table of counts. Equal values always share a range, so the
result is exact wherever the cuts lie, and an extreme value only widens the outermost range.

The approximate variant skips the distinct-value shuffle entirely: one mergeable quantile
sketch per group, then each row reads its position off the sketch's cut points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.operators.keys import sized_broadcast
from erawise.session import materialize

# Ranges per group for exact ranking. A group of N distinct values is ranked in window
# partitions of about N / RANK_BUCKETS values.
RANK_BUCKETS = 16
# Cut points per group for approximate ranking; the rank error is at most about n / (2 * cuts).
APPROX_CUTS = 200


def with_ranges(vals: DataFrame, rows: DataFrame, group_cols: list[str], value_col: str,
                 buckets: int) -> DataFrame:
    """``vals`` with ``_bucket``, the range of the value, and shuffled by group and range.

    The cuts are quantiles of ``rows``, from a sketch whose result may depend on the order in which
    its parts are merged. They are stored, so that every branch of a plan and every repeated task
    sees the same ones. A task gets them by broadcast, unless there are very many groups.
    """
    if buckets <= 1:
        return vals.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = rows.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, fractions, 50 * buckets).alias("_cuts"))
    cuts = materialize(cuts, "rank-cuts")
    above = " + ".join(f"CAST(_cuts[{i}] < `{value_col}` AS INT)" for i in range(buckets - 1))
    return (vals.join(sized_broadcast(cuts), group_cols)
            .withColumn("_bucket", F.expr(above))
            .drop("_cuts")
            .repartition(*group_cols, "_bucket"))


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                extra_aggs: Sequence[Column] = (), buckets: int = RANK_BUCKETS) -> DataFrame:
    """One row per group and distinct non-NULL value, with its tie-averaged rank.

    Columns: the group columns, ``value_col``, ``ties`` (rows holding the value),
    ``avg_rank`` (1-based, ties share the mean of their positions), ``n`` (non-NULL rows in the
    group) and any ``extra_aggs`` computed over the rows of each (group, value).
    """
    group = list(group_cols)
    rows = df.where(F.col(value_col).isNotNull())
    vals = rows.groupBy(*group, value_col).agg(F.count(F.lit(1)).alias("ties"), *extra_aggs)
    vals = with_ranges(vals, rows, group, value_col, buckets)
    below = (Window.partitionBy(*group, "_bucket").orderBy(value_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    vals = vals.withColumn("_below", F.coalesce(F.sum("ties").over(below), F.lit(0)))
    sizes = vals.groupBy(*group, "_bucket").agg(F.sum("ties").alias("_size"))
    earlier = (Window.partitionBy(*group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(
        *group, "_bucket",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*group)).alias("n"))
    extra_names = [c for c in vals.columns
                   if c not in {*group, value_col, "ties", "_bucket", "_below"}]
    return (vals.join(sizes, [*group, "_bucket"])
            .select(*group, value_col, "ties",
                    (F.col("_offset") + F.col("_below") + (F.col("ties") + 1) / 2.0)
                    .cast("double").alias("avg_rank"),
                    "n", *extra_names))


def tied_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
               rank_col: str = "avg_rank", count_col: str = "n",
               buckets: int = RANK_BUCKETS) -> DataFrame:
    """Rows with a non-NULL ``value_col``, plus their tie-averaged rank and group size."""
    group = list(group_cols)
    ranks = (value_ranks(df, group, value_col, buckets=buckets)
             .select(*group, value_col, F.col("avg_rank").alias(rank_col),
                     F.col("n").alias(count_col)))
    return df.where(F.col(value_col).isNotNull()).join(ranks, [*group, value_col])


def approximate_uniform(df: DataFrame, group_cols: Sequence[str], value_col: str,
                        u_col: str = "u", count_col: str = "n",
                        cuts: int = APPROX_CUTS) -> DataFrame:
    """Rows with a non-NULL value plus an approximate ``(avg_rank - 0.5) / n``.

    For a value v the exact quantity is the midpoint of F(v-) and F(v), the group's empirical
    distribution just below and at v. Both are read off ``cuts - 1`` quantile cut points of a
    mergeable sketch, so the error is at most about ``1 / (2 * cuts)`` plus the sketch's own
    relative error; groups of at most ``cuts`` rows come out exact. Equal values get equal
    results, and the order of values is kept.
    """
    group = list(group_cols)
    rows = df.where(F.col(value_col).isNotNull())
    fractions = [i / cuts for i in range(1, cuts)]
    sketch = rows.groupBy(*group).agg(
        F.percentile_approx(value_col, fractions, 50 * cuts).alias("_cuts"),
        F.count(F.lit(1)).alias(count_col))
    v = F.col(value_col)
    lower = F.size(F.filter("_cuts", lambda c: c < v))
    upper = F.size(F.filter("_cuts", lambda c: c <= v))
    n = F.col(count_col).cast("double")
    # A group with no more rows than cut points is held exactly by the sketch; its counts below
    # and at v are then whole numbers recovered from the cut positions.
    below = F.ceil(F.col("_lo") * n / F.lit(float(cuts)) - F.lit(1e-9))
    at_or_below = F.ceil(F.col("_hi") * n / F.lit(float(cuts)) - F.lit(1e-9))
    exact_small = (below + at_or_below) / (F.lit(2.0) * n)
    coarse = (F.col("_lo") + F.col("_hi") + 1) / F.lit(2.0 * cuts)
    return (rows.join(sketch, group)
            .withColumn("_lo", lower).withColumn("_hi", upper)
            .withColumn(u_col, F.when(n <= F.lit(float(cuts)), exact_small)
                        .otherwise(coarse).cast("double"))
            .drop("_cuts", "_lo", "_hi"))
