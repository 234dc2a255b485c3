"""Profiling operators: pairwise correlation, missing values and value counts.

All of them are single-pass aggregations with map-side combining; none emits row pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _pair_aggregates(a: str, b: str, tag: str) -> list[Column]:
    both = f"({_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL)"
    x = f"(CASE WHEN {both} THEN CAST({_q(a)} AS DOUBLE) END)"
    y = f"(CASE WHEN {both} THEN CAST({_q(b)} AS DOUBLE) END)"
    parts = {"n": f"count({x})", "cov": f"covar_pop({x}, {y})", "dx": f"stddev_pop({x})", "dy": f"stddev_pop({y})",
             "xmin": f"min({x})", "xmax": f"max({x})", "ymin": f"min({y})", "ymax": f"max({y})"}
    return [F.expr(f"{sql} AS {tag}_{key}") for key, sql in parts.items()]


def _pair_corr_sql(tag: str, diagonal: bool) -> str:
    defined = (f"({tag}_n >= 2 AND {tag}_xmin < {tag}_xmax AND {tag}_ymin < {tag}_ymax)")
    if diagonal:
        return f"CASE WHEN {defined} THEN 1.0D END"
    return (f"CASE WHEN {defined} THEN "
            f"least(1.0D, greatest(-1.0D, try_divide({tag}_cov, {tag}_dx * {tag}_dy))) END")


def correlation_matrix(df: DataFrame, columns: Sequence[str],
                       name_a: str = "col_a", name_b: str = "col_b") -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over pairwise-complete rows.

    One aggregation pass computes co-moments for each unordered pair; the result is mirrored to
    both orders. ``corr`` is NULL when fewer than two rows are complete or a side is constant
    on them, and exactly 1 on the diagonal where defined. Output: ``name_a, name_b, corr, n_rows``.
    The expressions are written as SQL text so that building the plan costs a handful of calls
    whatever the number of pairs.
    """
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [agg for (i, j) in pairs for agg in _pair_aggregates(cols[i], cols[j], f"p{i}_{j}")]
    moments = df.agg(*aggs)
    entries = []
    for (i, j) in pairs:
        corr = _pair_corr_sql(f"p{i}_{j}", diagonal=i == j)
        n = f"CAST(p{i}_{j}_n AS BIGINT)"
        a, b = cols[i].replace("'", "\\'"), cols[j].replace("'", "\\'")
        entries.append(f"'{a}', '{b}', {corr}, {n}")
        if i != j:
            entries.append(f"'{b}', '{a}', {corr}, {n}")
    stacked = f"stack({len(entries)}, {', '.join(entries)}) AS ({name_a}, {name_b}, corr, n_rows)"
    return moments.selectExpr(stacked)


def correlation_pairs(rows: DataFrame, names: DataFrame, on: str, name: str, value: str,
                      name_a: str = "col_a", name_b: str = "col_b") -> DataFrame:
    """``correlation_matrix`` for long rows ``on, name, value`` and any number of ``names``.

    Every two values of an ``on`` are paired and combined map-side by their names, so neither the
    plan nor the driver holds a list of names. ``on`` and ``name`` together identify a row.
    """
    known = rows.where(F.col(value).isNotNull())
    side = lambda n, v: known.select(F.col(on), F.col(name).alias(n), F.col(value).alias(v))
    moments = (side("_low", "_x").join(side("_high", "_y"), on).where("_low <= _high")
               .groupBy("_low", "_high").agg(*_pair_aggregates("_x", "_y", "p")))
    every = names.select(F.col(name).alias(name_a)).crossJoin(names.select(F.col(name).alias(name_b)))
    every = every.withColumns({"_low": F.least(name_a, name_b), "_high": F.greatest(name_a, name_b)})
    corr = F.when(F.col(name_a) == F.col(name_b), F.expr(_pair_corr_sql("p", diagonal=True))).otherwise(
        F.expr(_pair_corr_sql("p", diagonal=False)))
    return every.join(moments, ["_low", "_high"], "left").select(
        name_a, name_b, corr.alias("corr"), F.coalesce("p_n", F.lit(0)).cast("long").alias("n_rows"))


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(column).isNull() | F.isnan(F.col(column))
    return F.col(column).isNull()


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column in one pass: ``column_index, column_name, n_missing, n_rows``."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(i).alias("column_index"), F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(cols)]
    return (counts.select(F.explode(F.array(*entries)).alias("e"), "_n")
            .select("e.column_index", "e.column_name", "e.n_missing",
                    F.col("_n").alias("n_rows")))


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                 name_col: str = "feature", value_col: str = "code") -> DataFrame:
    """Rows per ``by`` group, column and value (NULL is its own value), for many columns at once.

    Columns are unpivoted to long form and counted in one partial aggregation, so a frequent
    value is combined map-side before any shuffle.
    """
    long = df.select(*by, *columns).unpivot(list(by), list(columns), name_col, value_col)
    return long.groupBy(name_col, *by, value_col).agg(F.count(F.lit(1)).alias("n_rows"))


def code_drift(rows: DataFrame, by: str, baseline: DataFrame, features: Sequence[str]) -> DataFrame:
    """How each feature's codes are distributed in every ``by`` group, against ``baseline``.

    Output: ``by, feature, n_rows, null_share, train_null_share, drift``. ``drift`` is half the sum of
    the absolute differences between the codes' shares of the non-NULL values, codes that only one
    side has included: 0 for equal distributions, 1 for disjoint ones, NULL if a side has no value.
    Codes of the baseline that a group lacks add their share, which is what the others leave of 1.
    """
    known = F.sum(F.when(F.col("code").isNotNull(), F.col("n_rows")))
    share = lambda of: F.try_divide("n_rows", known.over(Window.partitionBy(*of)))
    then = value_counts(baseline, features)
    null_shares = then.groupBy("feature").agg(
        (F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("n_rows"))), F.lit(0)) / F.sum("n_rows"))
        .alias("train_null_share"), known.alias("_known"))
    then = then.select("feature", "code", share(["feature"]).alias("_then")).where("code IS NOT NULL")
    now = (value_counts(rows, features, by=[by]).withColumn("_now", share([by, "feature"]))
           .join(then, ["feature", "code"], "left").withColumn("_then", F.coalesce("_then", F.lit(0.0))))
    coded = F.col("code").isNotNull()
    summed = now.groupBy(by, "feature").agg(
        F.sum("n_rows").alias("n"), F.sum(F.when(~coded, F.col("n_rows"))).alias("_nulls"),
        F.sum(F.when(coded, F.abs(F.col("_now") - F.col("_then")))).alias("_apart"),
        F.sum(F.when(coded, F.col("_then"))).alias("_shared"))
    drift = F.least(F.lit(1.0), (F.col("_apart") + F.greatest(F.lit(0.0), 1 - F.col("_shared"))) / 2)
    return summed.join(null_shares, "feature", "left").select(
        by, "feature", F.col("n").alias("n_rows"), (F.coalesce("_nulls", F.lit(0)) / F.col("n")).alias("null_share"),
        "train_null_share", F.when(F.col("_apart").isNotNull() & (F.col("_known") > 0), drift).alias("drift"))
