"""Submitted predictions: resolving resubmissions and aligning them with panel rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erawise.operators.keys import dealt


def clean_double(c: Column) -> Column:
    """NaN becomes NULL, so aggregates skip it the way they skip NULL."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def latest_predictions(predictions: DataFrame, with_history: bool = False) -> DataFrame:
    """One current prediction per ``(model_name, id)``: the row with the latest ``submitted_at``.

    Rows that share model, id and submission time are exact double posts, so the choice is
    deterministic. ``max_by`` keeps a fixed-width buffer, so this is a hash aggregation with a
    map-side partial step: a pair submitted many times never gathers its rows in one place.
    ``with_history`` adds ``n_submissions``, the number of distinct submission times.
    """
    prediction = clean_double(F.col("prediction"))
    if not with_history:
        return predictions.groupBy("model_name", "id").agg(
            F.max_by(prediction, F.col("submitted_at")).alias("prediction"),
            F.max("submitted_at").alias("submitted_at"))
    per_time = (predictions.groupBy("model_name", "id", "submitted_at")
                .agg(F.max(prediction).alias("prediction")))
    return per_time.groupBy("model_name", "id").agg(
        F.max_by("prediction", "submitted_at").alias("prediction"),
        F.max("submitted_at").alias("submitted_at"),
        F.count(F.lit(1)).alias("n_submissions"))


def attach_meta_model(df: DataFrame, meta: DataFrame, on: str = "id") -> DataFrame:
    """Left join of the meta model by id: unmatched rows get NULL, extra meta rows vanish."""
    return df.join(meta, on, "left")


def align_scores(latest: DataFrame, panel: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Pair each model's current predictions with panel rows by id (inner join).

    ``panel`` must hold one row per id. Both sides are hash-partitioned on ``id`` once and the
    optional meta-model join reuses that partitioning.
    """
    aligned = latest.join(panel, "id")
    if meta is not None:
        aligned = attach_meta_model(aligned, meta)
    return aligned


# Hash buckets of the stored prediction table; an upsert rewrites only the buckets it touches.
UPSERT_BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64("model_name", "id"), F.lit(UPSERT_BUCKETS)).cast("int")


def upsert_predictions(spark, rows: DataFrame, out: str) -> DataFrame:
    """Merge submissions into a stored table of current predictions keyed by model and id.

    Two tables live under ``out``, both partitioned by a hash bucket of ``(model_name, id)``:
    ``log`` keeps each distinct submission once, ``current`` the latest prediction per pair and
    its number of distinct submission times. Only buckets that receive rows are rewritten
    (dynamic partition overwrite). Applying the same rows twice changes nothing, and an older
    submission never replaces a newer one, because ``current`` is always derived from the log.
    """
    from erawise.operators.live import path_exists
    from erawise.session import checkpoint_root

    log_path, current_path = f"{out}/log", f"{out}/current"
    incoming = (rows.select("model_name", "id", "submitted_at",
                            clean_double(F.col("prediction")).alias("prediction"))
                .withColumn("bucket", _bucket()))
    exists = path_exists(spark, log_path)
    if exists:
        touched = incoming.select("bucket").distinct()  # at most UPSERT_BUCKETS rows
        stored = (spark.read.parquet(log_path)
                  .join(F.broadcast(touched), "bucket", "left_semi")
                  .select(*incoming.columns))
        incoming = incoming.unionByName(stored)
    log = dealt(incoming, ["model_name", "id"]).dropDuplicates(["model_name", "id", "submitted_at"])
    if exists:
        checkpoint_root(spark)
        log = log.checkpoint(eager=True)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    log.write.mode("overwrite").options(**dynamic).partitionBy("bucket").parquet(log_path)
    current = latest_predictions(log, with_history=True).withColumn("bucket", _bucket())
    current.write.mode("overwrite").options(**dynamic).partitionBy("bucket").parquet(current_path)
    return spark.read.parquet(current_path).select(
        "model_name", "id", "prediction", "submitted_at", "n_submissions")
