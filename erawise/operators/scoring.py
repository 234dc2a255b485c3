"""Per-era scoring and its summaries.

Scores are kept in long form, one row per ``(group..., era)``, so a single code path serves any
number of models, metrics or features. Everything after the per-era step has one row per era.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.functions.normal import rank_to_uniform, signed_power, with_inverse_normal_cdf
from erawise.operators.ranks import RANK_BUCKETS, approximate_uniform, value_ranks
from erawise.session import materialize

CORR_POWER = 1.5
MMC_TARGET_SCALE = 4.0


def _pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                       sxy: Column) -> Column:
    cov = sxy - sx * sy / n
    var_x = sxx - sx * sx / n
    var_y = syy - sy * sy / n
    return F.try_divide(cov, F.sqrt(var_x * var_y))


def centered_target_rows(rows: DataFrame, group_cols: Sequence[str], target_col: str = "target",
                         power: float = CORR_POWER) -> tuple[DataFrame, DataFrame]:
    """Per-group target means and the rows with ``_st = signed_power(target - mean)``.

    Returns ``(groups, rows)``: one row per group of ``rows`` (every group, also those
    without a complete row), and the input rows with the tail-weighted centred target.
    """
    group = list(group_cols)
    target = F.col(target_col)
    groups = rows.groupBy(*group).agg(F.avg(target).alias("_target_mean"))
    centred = (rows.join(groups, group)
               .withColumn("_st", signed_power(target - F.col("_target_mean"), power))
               .drop("_target_mean"))
    return groups.select(*group), centred


def correlation_from_centered(centred: DataFrame, groups: DataFrame, group_cols: Sequence[str],
                              value_col: str, target_col: str = "target",
                              power: float = CORR_POWER,
                              buckets: int = RANK_BUCKETS) -> DataFrame:
    """The contest correlation from rows that already carry ``_st`` (see
    ``centered_target_rows``); ``groups`` lists every group to report."""
    group = list(group_cols)
    value, target = F.col(value_col), F.col(target_col)
    kept = centred.where(value.isNotNull() & target.isNotNull())
    ranked = value_ranks(
        kept, group, value_col,
        extra_aggs=[F.sum("_st").alias("_sum_st"),
                    F.sum(F.col("_st") * F.col("_st")).alias("_sum_st2"),
                    F.min(target_col).alias("_tmin"), F.max(target_col).alias("_tmax")],
        buckets=buckets)
    ranked = with_inverse_normal_cdf(
        ranked.withColumn("_u", rank_to_uniform(F.col("avg_rank"), F.col("n"))), "_u", "_g")
    ties = F.col("ties")
    sums = (ranked.withColumn("_sg", signed_power(F.col("_g"), power))
            .groupBy(*group)
            .agg(F.sum(ties).alias("n_rows"),
                 F.count(F.lit(1)).alias("_distinct"),
                 F.sum(ties * F.col("_sg")).alias("_sx"),
                 F.sum(ties * F.col("_sg") * F.col("_sg")).alias("_sxx"),
                 F.sum(F.col("_sg") * F.col("_sum_st")).alias("_sxy"),
                 F.sum("_sum_st").alias("_sy"),
                 F.sum("_sum_st2").alias("_syy"),
                 F.min("_tmin").alias("_tmin"), F.max("_tmax").alias("_tmax")))
    n = F.col("n_rows").cast("double")
    defined = (F.col("n_rows") >= 2) & (F.col("_distinct") > 1) & (F.col("_tmin") < F.col("_tmax"))
    score = F.when(defined, _pearson_from_sums(n, F.col("_sx"), F.col("_sy"), F.col("_sxx"),
                                               F.col("_syy"), F.col("_sxy")))
    return (groups.join(sums, group, "left")
            .select(*group, score.alias("score"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def era_correlation(rows: DataFrame, group_cols: Sequence[str], value_col: str,
                    target_col: str = "target", power: float = CORR_POWER,
                    buckets: int = RANK_BUCKETS) -> DataFrame:
    """The contest correlation of ``value_col`` with the target within each group.

    Per group: ``t`` is the target minus the mean of all the group's non-NULL targets; the
    ``n`` rows with both value and target are kept; the value's tie-averaged rank gives
    ``g = inverse_normal_cdf((rank - 0.5) / n)``; the score is Pearson's correlation of
    ``signed_power(g)`` and ``signed_power(t)``. It is NULL when n < 2 or a side is constant.

    Output: the group columns, ``score`` and ``n_rows`` (= n), one row per group of ``rows``.
    The work is done on distinct values per group, so heavily tied values cost little.
    """
    groups, centred = centered_target_rows(rows, group_cols, target_col, power)
    return correlation_from_centered(centred, groups, group_cols, value_col, target_col, power,
                                     buckets)


def approximate_era_correlation(rows: DataFrame, group_cols: Sequence[str], value_col: str,
                                target_col: str = "target", power: float = CORR_POWER,
                                cuts: int = 200) -> DataFrame:
    """``era_correlation`` with ranks read off a per-group quantile sketch.

    No shuffle carries row-level data: the target means, the sketches and the final sums are
    all partial aggregations, joined back through one-row-per-group tables. Constant sides and
    ``n`` are still detected exactly, so NULL scores match the exact version.
    """
    group = list(group_cols)
    value, target = F.col(value_col), F.col(target_col)
    groups = rows.groupBy(*group).agg(F.avg(target).alias("_target_mean"))
    kept = (rows.where(value.isNotNull() & target.isNotNull())
            .join(groups, group)
            .withColumn("_st", signed_power(target - F.col("_target_mean"), power)))
    placed = with_inverse_normal_cdf(approximate_uniform(kept, group, value_col, cuts=cuts),
                                     "u", "_g")
    sums = (placed.withColumn("_sg", signed_power(F.col("_g"), power))
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(value).alias("_vmin"), F.max(value).alias("_vmax"),
                 F.sum("_sg").alias("_sx"), F.sum(F.col("_sg") * F.col("_sg")).alias("_sxx"),
                 F.sum(F.col("_sg") * F.col("_st")).alias("_sxy"),
                 F.sum("_st").alias("_sy"), F.sum(F.col("_st") * F.col("_st")).alias("_syy"),
                 F.min(target).alias("_tmin"), F.max(target).alias("_tmax")))
    n = F.col("n_rows").cast("double")
    defined = ((F.col("n_rows") >= 2) & (F.col("_vmin") < F.col("_vmax"))
               & (F.col("_tmin") < F.col("_tmax")))
    score = F.when(defined, _pearson_from_sums(n, F.col("_sx"), F.col("_sy"), F.col("_sxx"),
                                               F.col("_syy"), F.col("_sxy")))
    return (groups.select(*group)
            .join(sums, group, "left")
            .select(*group, score.alias("score"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))


def era_contribution(rows: DataFrame, group_cols: Sequence[str], prediction_col: str = "prediction",
                     meta_col: str = "meta_model", target_col: str = "target",
                     target_scale: float = MMC_TARGET_SCALE,
                     buckets: int = RANK_BUCKETS) -> DataFrame:
    """Contribution beyond the meta model within each group.

    ``rows`` must already be the complete cases. With ``p`` and ``m`` the normal scores of the
    tie-averaged ranks of prediction and meta model and ``t = scale * (target - mean target)``:
    ``score = (sum(t*p) - sum(p*m) / sum(m*m) * sum(t*m)) / n``, NULL when ``sum(m*m) = 0``.
    The target mean enters through ``sum(t*x) = scale * (sum(target*x) - mean * sum(x))``, so no
    per-group statistic is joined back to the rows.
    """
    group = list(group_cols)
    kept = rows.where(F.col(prediction_col).isNotNull() & F.col(meta_col).isNotNull()
                      & F.col(target_col).isNotNull())
    ranks = [value_ranks(kept, group, c, buckets=buckets)
             .select(*group, c, F.col("avg_rank").alias(f"_{side}_rank"), F.col("n").alias(f"_n_{side}"))
             for c, side in ((prediction_col, "p"), (meta_col, "m"))]
    kept = kept.join(ranks[0], [*group, prediction_col]).join(ranks[1], [*group, meta_col])
    kept = kept.select(*group, F.col(target_col).alias("_y"),
                       rank_to_uniform(F.col("_p_rank"), F.col("_n_p")).alias("_pu"),
                       rank_to_uniform(F.col("_m_rank"), F.col("_n_m")).alias("_mu"))
    kept = with_inverse_normal_cdf(with_inverse_normal_cdf(kept, "_pu", "_p"), "_mu", "_m")
    sums = (kept
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("_y").alias("_sy"),
                 F.sum("_p").alias("_sp"), F.sum("_m").alias("_sm"),
                 F.sum(F.col("_y") * F.col("_p")).alias("_syp"),
                 F.sum(F.col("_y") * F.col("_m")).alias("_sym"),
                 F.sum(F.col("_p") * F.col("_m")).alias("_spm"),
                 F.sum(F.col("_m") * F.col("_m")).alias("_smm")))
    n = F.col("n_rows").cast("double")
    mean_y = F.col("_sy") / n
    stp = F.lit(target_scale) * (F.col("_syp") - mean_y * F.col("_sp"))
    stm = F.lit(target_scale) * (F.col("_sym") - mean_y * F.col("_sm"))
    score = F.when(F.col("_smm") != 0, (stp - F.col("_spm") / F.col("_smm") * stm) / n)
    return sums.select(*group, score.alias("score"), F.col("n_rows").cast("long").alias("n_rows"))


def drawdown_series(scores: DataFrame, group_cols: Sequence[str], era_col: str = "era",
                    score_col: str = "score") -> DataFrame:
    """Running sum, running peak and drawdown of a score series in era order.

    NULL scores are dropped first. The peak starts at the first cumulative value, so a loss in
    the first era is no drawdown. One window partition per series: a series has one row per
    era, so partitions stay small however large the panel is.
    """
    group = list(group_cols)
    upto = (Window.partitionBy(*group).orderBy(era_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (scores.where(F.col(score_col).isNotNull())
            .withColumn("cumulative", F.sum(score_col).over(upto))
            .withColumn("peak", F.max("cumulative").over(upto))
            .withColumn("drawdown", F.col("peak") - F.col("cumulative")))


def score_summary(scores: DataFrame, group_cols: Sequence[str], era_col: str = "era",
                  score_col: str = "score") -> DataFrame:
    """Mean, population deviation, Sharpe ratio and maximum drawdown per series.

    Eras weigh equally; Sharpe is mean / std and NULL when std is 0.
    """
    group = list(group_cols)
    series = drawdown_series(scores, group, era_col, score_col)
    stats = series.groupBy(*group).agg(
        F.avg(score_col).alias("mean"),
        F.stddev_pop(score_col).alias("std"),
        F.max("drawdown").alias("max_drawdown"),
        F.count(F.lit(1)).alias("n_eras"))
    return stats.select(*group, "mean", "std",
                        F.when(F.col("std") != 0, F.try_divide(F.col("mean"), F.col("std")))
                        .alias("sharpe"),
                        "max_drawdown", "n_eras")


def metric_scores(corr: DataFrame, mmc: DataFrame) -> DataFrame:
    """Union per-era correlation and contribution scores under a ``metric`` column."""
    return (corr.withColumn("metric", F.lit("corr"))
            .unionByName(mmc.withColumn("metric", F.lit("mmc"))))


DEGRADE_WHEN_LOWER = ("mean", "sharpe")
DEGRADE_WHEN_HIGHER = ("std", "max_drawdown")


def degradation_check(old_summary: DataFrame, new_summary: DataFrame,
                      keys: Sequence[str] = ("metric",), tolerance: float = 0.01) -> DataFrame:
    """Compare two statistics reports stat by stat.

    ``mean`` and ``sharpe`` degrade when the new value is lower by more than ``tolerance``;
    ``std`` and ``max_drawdown`` when it is higher by more. A NULL on either side is not a
    degradation. ``retrain`` is true on every row when any row degraded.
    """
    key = list(keys)
    stats = [*DEGRADE_WHEN_LOWER, *DEGRADE_WHEN_HIGHER]

    def long_form(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, *[F.col(s).cast("double") for s in stats]).unpivot(
            key, stats, "stat", name)

    both = long_form(old_summary, "old_value").join(
        long_form(new_summary, "new_value"), [*key, "stat"], "full")
    worse = (F.when(F.col("stat").isin(*DEGRADE_WHEN_LOWER),
                    F.col("old_value") - F.col("new_value") > tolerance)
             .otherwise(F.col("new_value") - F.col("old_value") > tolerance))
    flagged = both.withColumn("degraded", F.coalesce(worse, F.lit(False)))
    return flagged.withColumn("retrain", F.max(F.col("degraded").cast("int")).over(
        Window.partitionBy()) == 1)


def single_model_report(scored: DataFrame, features: Sequence[str],
                        era_col: str = "era") -> DataFrame:
    """Correlation and contribution statistics of one set of predictions.

    ``scored`` holds ``era, prediction, target, meta_model`` and ``features``; contribution
    uses the rows complete in all of them. One row per metric: ``metric, mean, std, sharpe,
    max_drawdown, n_eras``.
    """
    # Ranks and sums read the rows about ten times: the joins behind them run once.
    scored = materialize(scored.select(era_col, "prediction", "target", "meta_model", *features), "scored")
    corr = era_correlation(scored, [era_col], "prediction")
    complete = scored.dropna(subset=["prediction", "target", "meta_model", *features])
    mmc = era_contribution(complete, [era_col])
    return score_summary(metric_scores(corr, mmc), ["metric"], era_col).select(
        "metric", "mean", "std", "sharpe", "max_drawdown", "n_eras")


def max_drawdown(scores: DataFrame, group_cols: Sequence[str], era_col: str = "era",
                 score_col: str = "score") -> DataFrame:
    """Largest fall of the cumulative score from its running peak, per series."""
    return (drawdown_series(scores, group_cols, era_col, score_col)
            .groupBy(*group_cols).agg(F.max("drawdown").alias("max_drawdown")))


def rmse(scored: DataFrame, group_cols: Sequence[str] = (), prediction_col: str = "prediction",
         target_col: str = "target") -> DataFrame:
    """Root mean squared error over rows with both prediction and target, per group."""
    rows = scored.where(F.col(prediction_col).isNotNull() & F.col(target_col).isNotNull())
    return rows.groupBy(*group_cols).agg(
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col(target_col), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("n_rows"))
