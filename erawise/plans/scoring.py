"""Evaluation jobs over submitted predictions: per-era scores, reports and comparisons.

Each job takes the session and the folder holding the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.functions.eras import era_number
from erawise.functions.normal import rank_to_uniform, with_inverse_normal_cdf
from erawise.operators.exposure import feature_exposure, linear_residuals
from erawise.operators.predictions import align_scores, latest_predictions
from erawise.operators.profile import correlation_matrix, correlation_pairs
from erawise.operators.ranks import tied_ranks, value_ranks
from erawise.operators.scoring import (
    approximate_era_correlation, degradation_check, drawdown_series, era_contribution,
    era_correlation, metric_scores, rmse, score_summary)
from erawise.session import materialize
from erawise.sources.tables import (
    PREDICTIONS, feature_columns, read_feature_set, read_meta_model, read_table, scan_panel)

MODEL_KEYS = ("model_name",)
DEPLOYED_MODEL = "gbt_small_v1"
NEW_MODEL = "gbt_small_v2"
COMPLETE_CASE_FEATURE_SET = "small"
# Models that are correlated as columns of one table, at most; the plan grows with their pairs.
PIVOTED_MODELS = 30


def scoring_frame(spark: SparkSession, root: str, features: Sequence[str] = (),
                  split: str = "validation", ids: DataFrame | None = None,
                  models: Sequence[str] | None = None) -> DataFrame:
    """Each model's current predictions aligned with one split's targets and the meta model.

    One row per model and distinct panel id of ``split`` that the model submitted:
    ``model_name, id, era, prediction, target, meta_model`` plus ``features``. ``ids`` (a frame
    with an ``id`` column) optionally restricts the panel rows first, ``models`` the predictions read.
    """
    panel = scan_panel(spark, root, columns=["id", "era", "target", *features], splits=[split])
    if ids is not None:
        panel = panel.join(ids.select("id"), "id", "left_semi")
    predictions = read_table(spark, root, PREDICTIONS)
    if models is not None:
        predictions = predictions.where(F.col("model_name").isin(list(models)))
    latest = latest_predictions(predictions)
    aligned = align_scores(latest.select("model_name", "id", "prediction"), panel,
                           read_meta_model(spark, root))
    return aligned.select("model_name", "id", "era", "prediction", "target", "meta_model",
                          *features)


def _corr_scores(frame: DataFrame) -> DataFrame:
    return era_correlation(frame, ["model_name", "era"], "prediction")


def _mmc_scores(frame: DataFrame, features: Sequence[str]) -> DataFrame:
    complete = frame.dropna(subset=["prediction", "target", "meta_model", *features])
    return era_contribution(complete, ["model_name", "era"])


def _small_features(spark: SparkSession, root: str) -> list[str]:
    return read_feature_set(spark, root, COMPLETE_CASE_FEATURE_SET)


def _era_scores(spark: SparkSession, root: str, ids: DataFrame | None = None,
                models: Sequence[str] | None = None) -> DataFrame:
    features = _small_features(spark, root)
    frame = materialize(scoring_frame(spark, root, features, ids=ids, models=models))
    return metric_scores(_corr_scores(frame), _mmc_scores(frame, features))


def scored_validation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current predictions of every model beside validation targets and the meta model."""
    return scoring_frame(spark, root)


def validation_with_meta_model(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test rows with the meta model attached by id (NULL where it is absent)."""
    panel = scan_panel(spark, root, columns=["id", "era", "data_type", "target"],
                       splits=["validation", "test"])
    return panel.join(read_meta_model(spark, root), "id", "left")


def per_era_corr_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per model and validation era: the rank-based, tail-weighted correlation with the target."""
    return _corr_scores(materialize(scoring_frame(spark, root))).select(
        "model_name", "era", "score", "n_rows")


def per_era_mmc_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per model and validation era: the contribution beyond the meta model."""
    features = _small_features(spark, root)
    return _mmc_scores(materialize(scoring_frame(spark, root, features)), features).select(
        "model_name", "era", "score", "n_rows")


def model_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, Sharpe ratio and maximum drawdown of both metrics for every model."""
    return score_summary(_era_scores(spark, root), ["model_name", "metric"])


def score_drawdown_series(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative score, running peak and drawdown per model, metric and era."""
    series = drawdown_series(_era_scores(spark, root), ["model_name", "metric"])
    return series.select("model_name", "metric", "era", "score", "cumulative", "peak",
                         "drawdown")


def gaussianized_era_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Tie-averaged rank, uniform position and normal score of every current prediction."""
    ranked = tied_ranks(materialize(scoring_frame(spark, root)), ["model_name", "era"],
                        "prediction")
    ranked = ranked.withColumn("u", rank_to_uniform(F.col("avg_rank"), F.col("n")))
    return with_inverse_normal_cdf(ranked, "u", "gauss").select(
        "model_name", "id", "era", "avg_rank", "u", "gauss")


def prediction_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Root mean squared error of every model's current predictions on validation rows."""
    return rmse(scoring_frame(spark, root), ["model_name"])


def _two_model_scores(spark: SparkSession, root: str, old: str, new: str) -> DataFrame:
    """Per-era scores of two models side by side: ``metric, era, old_score, new_score``."""
    scores = _era_scores(spark, root, models=[old, new])
    return (scores.groupBy("metric", "era")
            .agg(F.max(F.when(F.col("model_name") == old, F.col("score"))).alias("old_score"),
                 F.max(F.when(F.col("model_name") == new, F.col("score"))).alias("new_score")))


def compare_deployed_and_new(spark: SparkSession, root: str, old: str = DEPLOYED_MODEL,
                             new: str = NEW_MODEL) -> DataFrame:
    """The deployed and the new model's per-era scores beside each other, with the difference."""
    both = _two_model_scores(spark, root, old, new)
    return both.select("metric", "era", "old_score", "new_score",
                       (F.col("new_score") - F.col("old_score")).alias("difference"))


def model_degradation_check(spark: SparkSession, root: str, old: str = DEPLOYED_MODEL,
                            new: str = NEW_MODEL, tolerance: float = 0.01) -> DataFrame:
    """Whether the new model is worse than the deployed one on the eras both are scored on."""
    shared = (_two_model_scores(spark, root, old, new)
              .where(F.col("old_score").isNotNull() & F.col("new_score").isNotNull()))
    old_summary = score_summary(shared.select("metric", "era", F.col("old_score").alias("score")),
                                ["metric"])
    new_summary = score_summary(shared.select("metric", "era", F.col("new_score").alias("score")),
                                ["metric"])
    return degradation_check(old_summary, new_summary, ["metric"], tolerance).select(
        "metric", "stat", "old_value", "new_value", "degraded", "retrain")


def meta_model_corr_scores(spark: SparkSession, root: str) -> DataFrame:
    """The meta model's own per-era correlation on validation rows, the baseline to beat."""
    panel = scan_panel(spark, root, columns=["id", "era", "target"], splits=["validation"])
    rows = materialize(panel.join(read_meta_model(spark, root), "id"))
    return era_correlation(rows, ["era"], "meta_model").select("era", "score", "n_rows")


def model_prediction_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of models' current validation predictions.

    The predictions of a few models are pivoted to one column per model, and all pairs correlated in
    one aggregation pass without per-id row pairs. More models are paired by id, however many.
    """
    names = read_table(spark, root, PREDICTIONS, ["model_name"]).distinct()
    models = sorted(r[0] for r in names.take(PIVOTED_MODELS + 1))
    ids = scan_panel(spark, root, columns=["id"], splits=["validation"])
    latest = (latest_predictions(read_table(spark, root, PREDICTIONS))
              .join(ids, "id", "left_semi"))
    if len(models) > PIVOTED_MODELS:
        return correlation_pairs(materialize(latest), materialize(names), "id", "model_name", "prediction",
                                 "model_a", "model_b")
    wide = (latest.groupBy("id").pivot("model_name", models)
            .agg(F.first("prediction", ignorenulls=True)))
    return correlation_matrix(wide, models, "model_a", "model_b")


def embargoed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Statistics report of the submitted predictions on the prepared, embargoed validation eras."""
    from erawise.plans.preparation import prepared_splits
    ids = prepared_splits(spark, root).where(F.col("split") == "validation").select("id")
    return score_summary(_era_scores(spark, root, ids=ids), ["model_name", "metric"])


def leak_free_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """The same report after the leak-free embargo: validation eras strided by position, then
    the four eras after the last (unstrided) training era removed, so no validation target
    overlaps the training period's four-era target horizon."""
    from erawise.operators.prepare import era_positions, keep_eras, stride_and_embargo

    panel = scan_panel(spark, root, columns=["id", "era", "data_type"],
                       splits=["train", "validation"], distinct=False)
    eras = stride_and_embargo(era_positions(panel, ["data_type"]), offset=1,
                              last_from_strided=False)
    ids = keep_eras(panel.where(F.col("data_type") == "validation"),
                    eras.where(F.col("data_type") == "validation").select("era")).select("id")
    return score_summary(_era_scores(spark, root, ids=ids), ["model_name", "metric"])


def approx_per_era_corr(spark: SparkSession, root: str) -> DataFrame:
    """Per-era correlation with sketch-based ranks: no row-level shuffle, small bounded error."""
    return approximate_era_correlation(materialize(scoring_frame(spark, root)),
                                       ["model_name", "era"], "prediction").select(
        "model_name", "era", "score", "n_rows")


def approx_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """The statistics report built from approximate per-era correlations and exact contributions."""
    features = _small_features(spark, root)
    frame = materialize(scoring_frame(spark, root, features))
    corr = approximate_era_correlation(frame, ["model_name", "era"], "prediction")
    scores = metric_scores(corr, _mmc_scores(frame, features))
    return score_summary(scores, ["model_name", "metric"])


def feature_target_era_corr(spark: SparkSession, root: str) -> DataFrame:
    """Every feature's per-era correlation with the target on train and validation rows.

    The target is centred per era on the wide rows, before the 32 features are unpivoted, so
    the per-era join touches one row per panel row rather than one per feature value.
    """
    from erawise.operators.scoring import centered_target_rows, correlation_from_centered

    panel = read_table(spark, root, "panel_rows")
    features = [c for c in panel.columns if c.startswith("feature_")]
    rows = scan_panel(spark, root, columns=["id", "era", "target", *features],
                      splits=["train", "validation"])
    eras, centred = centered_target_rows(rows, ["era"])
    centred = materialize(centred)
    long = centred.unpivot(["era", "target", "_st"], features, "feature", "code").select(
        "feature", "era", "target", "_st", F.col("code").cast("double").alias("code"))
    groups = eras.select("era", F.explode(F.array(*[F.lit(f) for f in features]))
                         .alias("feature"))
    # An era has a handful of codes, so its distinct values need no further cuts.
    return correlation_from_centered(long, groups, ["feature", "era"], "code", buckets=1).select(
        "feature", "era", "score", "n_rows")


def feature_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each model leans on a single feature, per era of the whole panel.

    High values warn that a model stands or falls with one feature. Rows whose current prediction
    is missing or infinite are left out.
    """
    panel = scan_panel(spark, root)
    features = feature_columns(panel)
    latest = latest_predictions(read_table(spark, root, PREDICTIONS)).select("model_name", "id", "prediction")
    rows = latest.where(F.abs("prediction") < float("inf")).join(panel.select("id", "era", *features), "id")
    return feature_exposure(rows, ["model_name", "era"], "prediction", features)


# A fit on eight features and a constant leaves nothing to score in smaller eras.
LEAST_NEUTRAL_ROWS = 10


def feature_neutral_scores(spark: SparkSession, root: str) -> DataFrame:
    """What each model adds beyond a linear use of the small features, per validation era.

    The normal scores of the predictions' ranks lose their linear part in the features; the rest is
    correlated with the target. The score is NULL in eras of fewer than ten complete rows, and where
    the target is constant or nothing is left.
    """
    features, keys = _small_features(spark, root), ["model_name", "era"]
    rows = materialize(scoring_frame(spark, root, features).drop("meta_model")
                       .dropna(subset=["prediction", "target", *features]))
    ranked = tied_ranks(rows, keys, "prediction").withColumn("u", rank_to_uniform(F.col("avg_rank"), F.col("n")))
    normal = materialize(with_inverse_normal_cdf(ranked, "u", "gauss"))
    sums = linear_residuals(normal, keys, "gauss", features).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.abs("residual")).alias("_most"),
        F.covar_pop("residual", "target").alias("_cov"), F.stddev_pop("residual").alias("_left"),
        F.stddev_pop("target").alias("_target"))
    defined = (F.col("n_rows") >= LEAST_NEUTRAL_ROWS) & (F.col("_most") > 1e-9)
    score = F.when(defined, F.try_divide("_cov", F.col("_left") * F.col("_target")))
    return sums.select(*keys, score.alias("score"), "n_rows")


def apply_per_era(frame: DataFrame, metrics: Mapping[str, Column],
                  group_cols: Sequence[str] = ("model_name", "era")) -> DataFrame:
    """Caller-supplied metrics of every group: its columns, ``metric``, ``value`` and ``n_rows``.

    A metric is an aggregate expression over the rows with both prediction and target. It can use their
    columns and ``prediction_rank`` and ``target_rank``, the tie-averaged ranks in the group. As Spark adds
    up partial results, an era never has to fit into one task. A group without such rows gets NULL.
    """
    group, sides = list(group_cols), ("prediction", "target")
    frame = materialize(frame)
    complete = ranked = frame.dropna(subset=list(sides))
    for side in sides:
        ranks = value_ranks(complete, group, side).select(*group, side, F.col("avg_rank").alias(f"{side}_rank"))
        ranked = ranked.join(ranks, [*group, side])
    named = [metric.cast("double").alias(f"_{i}") for i, metric in enumerate(metrics.values())]
    values = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), *named)
    results = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(f"_{i}").alias("value"))
                                  for i, name in enumerate(metrics)]))
    return (frame.select(*group).distinct().join(values, group, "left")
            .select(*group, results.alias("_m"), F.coalesce("_n", F.lit(0)).alias("n_rows"))
            .select(*group, "_m.metric", "_m.value", "n_rows"))


def rank_correlation() -> Column:
    """Spearman's correlation of prediction and target, for ``apply_per_era``; NULL if either is constant."""
    a, b = "prediction_rank", "target_rank"
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def per_era_user_metric(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation per model and era, as an example of a caller's own metric."""
    frame = scoring_frame(spark, root).select("model_name", "era", "prediction", "target")
    return apply_per_era(frame, {"spearman": rank_correlation()})


# Eras ahead that a target looks; those of eras less than this apart overlap.
TARGET_ERAS = 4


def model_difference_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether one model really beats another: mean score difference, its standard error and their ratio.

    One row per metric and two models, over the eras in which both have a score. Overlapping targets make
    the differences of nearby eras alike; their products enter the error with a weight that falls with
    the distance. The error and the ratio are NULL for a single era, the ratio also without any error.
    """
    scores = materialize(_era_scores(spark, root).where("score IS NOT NULL"))
    side = lambda name: scores.select("metric", "era", F.col("model_name").alias(f"model_{name}"),
                                      F.col("score").alias(f"_{name}"))
    keys = ["metric", "model_a", "model_b"]
    both = side("a").join(side("b"), ["metric", "era"]).where("model_a < model_b")
    both = both.withColumns({"_d": F.col("_b") - F.col("_a"), "_no": era_number(F.col("era"))})
    both = both.withColumn("_e", F.col("_d") - F.avg("_d").over(Window.partitionBy(*keys)))
    eras = Window.partitionBy(*keys).orderBy("_no")
    later = [F.coalesce(F.sum("_e").over(eras.rangeBetween(k, k)), F.lit(0.0)) * (1 - k / TARGET_ERAS)
             for k in range(1, TARGET_ERAS)]
    summed = both.withColumn("_s", F.col("_e") * (F.col("_e") + 2 * sum(later))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_eras"), F.avg("_d").alias("mean_diff"), F.sum("_s").alias("_s"))
    error = F.sqrt(F.greatest(F.col("_s"), F.lit(0.0))) / F.col("n_eras")
    error = F.when(F.col("n_eras") > 1, F.when(error < 1e-12, 0.0).otherwise(error))
    return summed.withColumn("std_error", error).select(
        *keys, "n_eras", "mean_diff", "std_error",
        F.when(F.col("std_error") > 0, F.try_divide("mean_diff", "std_error")).alias("t_stat"))


def prepared_validation_report(panel: DataFrame, predictions: DataFrame, meta: DataFrame,
                               features: Sequence[str]) -> DataFrame:
    """Statistics of fixed predictions on a panel's prepared (strided, embargoed) validation.

    ``panel`` has ``id, era, data_type, target`` and ``features``; ``predictions`` is
    ``(id, prediction)``; ``meta`` is ``(id, meta_model)``. One row per metric.
    """
    from erawise.operators.scoring import single_model_report
    from erawise.plans.preparation import prepare_splits

    validation = prepare_splits(panel, list(features)).where(F.col("split") == "validation")
    scored = (validation.join(predictions.select("id", "prediction"), "id")
              .join(meta.select("id", "meta_model"), "id", "left"))
    return single_model_report(scored, features)
