"""Bulk scoring jobs: encode requests, decode an outside scorer's replies, audit, join back."""

from __future__ import annotations

import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.operators.batches import (
    decode_json_batches, encode_csv_batches, replied_predictions, reply_audit, score_batches)
from erawise.operators.prepare import row_count
from erawise.session import materialize, scratch_path
from erawise.sources.files import write_scored
from erawise.sources.tables import PANEL, SCORING_REPLIES, feature_columns, read_table, scan_panel


def encode_scoring_requests(spark: SparkSession, root: str) -> DataFrame:
    """Test rows' features as headerless CSV requests of at most 100 rows, ids alongside."""
    test = scan_panel(spark, root, splits=["test"])
    return encode_csv_batches(test, feature_columns(test))


def decode_scoring_replies(spark: SparkSession, root: str) -> DataFrame:
    """Each counted reply's values paired with its rows; short replies pad with NULL."""
    return decode_json_batches(read_table(spark, root, SCORING_REPLIES))


def scoring_reply_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: attempts, reply times, rows, rows predicted and the final outcome."""
    return reply_audit(read_table(spark, root, SCORING_REPLIES))


# Called once per task; returns what turns a frame of features into one number per row, in order.
ScorerFactory = Callable[[], Callable[[pd.DataFrame], pd.Series]]


def bulk_batch_scoring(spark: SparkSession, root: str, out: str | None = None,
                       make_scorer: ScorerFactory | None = None) -> DataFrame:
    """Every test row with all its columns plus the prediction the outside scorer returned.

    With ``make_scorer``, each row is sent to it once, in requests of at most 100 rows; otherwise the
    recorded replies count. The input rows are counted first, the result is written as fully quoted
    CSV to its own folder, and the stored copy is read back with the result's schema.
    """
    test = scan_panel(spark, root, splits=["test"])
    n_input = row_count(test).first()["n_rows"]
    logging.getLogger(__name__).info("bulk scoring %d input rows", n_input)
    if make_scorer:
        scored = score_batches(test, make_scorer, feature_columns(test))
    else:
        scored = test.join(replied_predictions(read_table(spark, root, SCORING_REPLIES)), "id", "left")
    columns = read_table(spark, root, PANEL).columns
    scored = scored.select(*columns, "prediction")
    out = out or scratch_path(spark, "bulk-scored")
    write_scored(scored, out)
    return (spark.read.schema(scored.schema).option("header", True).option("quote", '"')
            .option("escape", '"').csv(out))


def mean_code_scorer() -> Callable[[pd.DataFrame], pd.Series]:
    """A stand-in for an outside model: the mean of a row's features on a scale of 0 to 1, or 0.5 without any."""
    return lambda features: (features.mean(axis=1) / 4).fillna(0.5)


def retry_missing_scores(spark: SparkSession, root: str,
                         make_scorer: ScorerFactory = mean_code_scorer) -> DataFrame:
    """Complete a bulk scoring run: only test rows without a recorded prediction are sent again.

    Each goes to the scorer once, in requests of at most 100 rows. The new replies are stored before they
    are merged, so no later use of the result asks the scorer again. ``source`` tells both kinds apart.
    """
    test = scan_panel(spark, root, splits=["test"])
    recorded = replied_predictions(read_table(spark, root, SCORING_REPLIES)).where("prediction IS NOT NULL")
    missing = materialize(test.join(recorded, "id", "left_anti"), "unscored")
    replies = materialize(score_batches(missing, make_scorer, feature_columns(test)).select("id", "prediction"), "replies")
    kept = recorded.join(test.select("id"), "id", "left_semi")
    return (kept.withColumn("source", F.lit("recorded"))
            .unionByName(replies.withColumn("source", F.lit("retry"))).select("id", "prediction", "source"))
