"""Live-round jobs: landing, scanning, auditing and building round submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.functions.normal import normal_cdf, rank_to_uniform, with_inverse_normal_cdf
from erawise.operators.exposure import fill_with_group_mean, linear_residuals
from erawise.operators.live import (
    current_live_state, land_rounds, read_landed, restrict_rounds, round_inventory)
from erawise.operators.predictions import latest_predictions, upsert_predictions
from erawise.operators.profile import code_drift
from erawise.operators.ranks import tied_ranks
from erawise.session import materialize, scratch_path
from erawise.sources.files import (
    read_round_predictions, write_partitioned, write_round_predictions)
from erawise.sources.tables import (
    LIVE_ROWS, PANEL, PREDICTIONS, feature_columns, read_feature_set, read_table, scan_panel)

SUBMITTING_MODEL = "gbt_small_v1"


def _live(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LIVE_ROWS)


def land_live_round(spark: SparkSession, root: str, out: str | None = None,
                    round_no: int | None = None, every_round: bool = True) -> DataFrame:
    """Land live rounds into a round-partitioned table and return the stored table.

    ``round_no`` lands one round (the newest when ``None`` and ``every_round`` is false);
    by default every round present in the input is landed in one job, which equals landing
    them one at a time in any order.
    """
    out = out or scratch_path(spark, "landed")
    rows = _live(spark, root)
    if every_round and round_no is None:
        land_rounds(spark, rows, out, all_rounds=True)
    else:
        land_rounds(spark, rows, out, rounds=round_no)
    return read_landed(spark, out, rows.columns)


def scan_current_round(spark: SparkSession, root: str, round_no: int | None = None) -> DataFrame:
    """The newest (or the given) round in its current state: ``round, id`` and the features."""
    rows = restrict_rounds(_live(spark, root), round_no)
    return current_live_state(rows).drop("landed_at")


def live_round_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per round: how often it landed, when, how many ids, late ids and corrected ids."""
    return round_inventory(_live(spark, root))


def _round_submissions(spark: SparkSession, root: str, model: str) -> DataFrame:
    ids = current_live_state(_live(spark, root).select("round", "id", "landed_at"))
    preds = latest_predictions(
        read_table(spark, root, PREDICTIONS).where(F.col("model_name") == model))
    return (ids.join(preds.where(F.col("prediction").isNotNull()), "id")
            .select("round", "id", "prediction"))


def round_submission(spark: SparkSession, root: str, model: str = SUBMITTING_MODEL,
                     out: str | None = None) -> DataFrame:
    """A model's submission for every live round, stored as one CSV per round."""
    out = out or scratch_path(spark, "submissions")
    write_round_predictions(_round_submissions(spark, root, model), out)
    return read_round_predictions(spark, out)


def submission_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per model and live round: live ids, predicted, missing and resubmitted ids.

    Rounds a model skipped appear with zero predictions: the grid of models and rounds is
    built by exploding the distinct model names onto the per-round table.
    """
    live = current_live_state(_live(spark, root).select("round", "id", "landed_at"))
    per_round = live.groupBy("round").agg(F.count(F.lit(1)).alias("n_live"))
    history = latest_predictions(read_table(spark, root, PREDICTIONS), with_history=True)
    stats = (live.join(history, "id")
             .groupBy("model_name", "round")
             .agg(F.count("prediction").alias("n_predicted"),
                  F.count_if(F.col("n_submissions") > 1).alias("n_resubmitted")))
    models = read_table(spark, root, PREDICTIONS, ["model_name"]).agg(F.collect_set("model_name"))
    grid = per_round.select("round", "n_live", models.scalar().alias("models"))
    grid = grid.select("round", "n_live", F.explode("models").alias("model_name"))
    joined = grid.join(stats, ["model_name", "round"], "left")
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0))
    return joined.select("model_name", "round", "n_live", n_pred.alias("n_predicted"),
                         (F.col("n_live") - n_pred).alias("n_missing"),
                         F.coalesce(F.col("n_resubmitted"), F.lit(0)).alias("n_resubmitted"))


def orphan_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predictions whose id is in neither the panel nor the live rows, stored as a table."""
    known = (read_table(spark, root, PANEL, ["id"])
             .unionByName(read_table(spark, root, LIVE_ROWS, ["id"])))
    preds = read_table(spark, root, PREDICTIONS, ["model_name", "id", "submitted_at"])
    orphans = (preds.join(known, "id", "left_anti")
               .groupBy("model_name", "id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.max("submitted_at").alias("last_submitted_at")))
    out = out or scratch_path(spark, "orphans")
    orphans.write.parquet(out)
    return spark.read.parquet(out)


def latest_model_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert all submissions into a stored current-prediction table and return it."""
    out = out or scratch_path(spark, "latest-predictions")
    return upsert_predictions(spark, read_table(spark, root, PREDICTIONS), out)


def live_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each live round's features have moved from the training rows, before it is scored.

    Shows inputs that arrive shifted, empty or with new codes, one row per round and feature.
    """
    live, train = _live(spark, root), scan_panel(spark, root, splits=["train"])
    return code_drift(current_live_state(live), "round", train, feature_columns(live))


def _ranked_live_predictions(spark: SparkSession, root: str, features: list[str]) -> DataFrame:
    """Every model's current predictions of live ids with ``u``, their place in (0, 1) by round."""
    live = current_live_state(_live(spark, root).select("round", "id", "landed_at", *features))
    latest = latest_predictions(read_table(spark, root, PREDICTIONS)).where(F.col("prediction").isNotNull())
    rows = materialize(live.drop("landed_at").join(latest.select("model_name", "id", "prediction"), "id"))
    ranked = tied_ranks(rows, ["model_name", "round"], "prediction")
    return ranked.withColumn("u", rank_to_uniform(F.col("avg_rank"), F.col("n")))


def blended_live_submission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One submission per round from all models, stored as one CSV per round.

    A model's predictions count by their rank among its predictions of the round, so models on
    different scales weigh the same. An id gets the mean over the models that predicted it; ids that
    none predicted are absent. ``n_models`` is returned beside the stored columns.
    """
    ranked = _ranked_live_predictions(spark, root, [])
    blended = materialize(ranked.groupBy("round", "id").agg(
        F.avg("u").alias("prediction"), F.count(F.lit(1)).alias("n_models")))
    write_round_predictions(blended, out or scratch_path(spark, "blended"))
    return blended


def neutral_live_submission(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each model's live submissions without the part that is linear in the small features.

    Ranks become normal scores, a fit per model and round removes the features' part, and the rest is
    mapped back into (0, 1). A missing feature counts as its mean among the ranked ids. Stored as one
    CSV per model and round.
    """
    features, keys = read_feature_set(spark, root, "small"), ["model_name", "round"]
    normal = with_inverse_normal_cdf(_ranked_live_predictions(spark, root, features), "u", "gauss")
    filled = materialize(fill_with_group_mean(materialize(normal), keys, features))
    neutral = linear_residuals(filled, keys, "gauss", features).select(
        *keys, "id", normal_cdf(F.col("residual")).alias("prediction"))
    neutral = materialize(neutral)
    write_partitioned(neutral.repartition(*keys), out or scratch_path(spark, "neutral"), keys, fmt="csv")
    return neutral
