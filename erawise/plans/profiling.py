"""Data-quality and profiling jobs over the panel and the meta model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.operators.prepare import era_positions, keep_eras, stride_mask
from erawise.operators.profile import correlation_matrix, missing_counts, value_counts
from erawise.sources.tables import (
    PANEL, feature_columns, read_feature_set, read_meta_model, read_table, scan_panel)

PROFILE_FEATURE_SET = "small"


def feature_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) in every panel column, over distinct rows."""
    return missing_counts(scan_panel(spark, root))


def feature_correlation_matrix(spark: SparkSession, root: str, stride: int = 4) -> DataFrame:
    """Pairwise correlation of the target and the small features on strided validation rows."""
    features = read_feature_set(spark, root, PROFILE_FEATURE_SET)
    rows = scan_panel(spark, root, columns=["id", "era", "target", *features],
                      splits=["validation"], distinct=False)
    kept = era_positions(rows).where(stride_mask(F.col("era_position"), stride))
    strided = keep_eras(rows, kept).distinct()
    return correlation_matrix(strided, ["target", *features])


def panel_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per era and split: stored and distinct rows, repeats, missing targets and features.

    Copies of a row share its id, so the first aggregation (per id, map-side combined)
    collapses them, and the second counts per era and split.
    """
    panel = read_table(spark, root, PANEL)
    features = feature_columns(panel)
    any_feature_null = F.greatest(*[F.col(f).isNull() for f in features])
    per_id = panel.groupBy("era", "data_type", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("target").isNull()).alias("target_null"),
        F.max(any_feature_null).alias("feature_null"))
    return (per_id.groupBy("era", "data_type")
            .agg(F.sum("copies").alias("n_stored"),
                 F.count(F.lit(1)).alias("n_ids"),
                 F.count_if("target_null").alias("n_target_null"),
                 F.count_if("feature_null").alias("n_feature_null"))
            .select("era", "data_type", "n_stored", "n_ids",
                    (F.col("n_stored") - F.col("n_ids")).alias("n_repeated"),
                    "n_target_null", "n_feature_null"))


def target_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows per split and target level (NULL included) with each level's share."""
    rows = scan_panel(spark, root, columns=["id", "data_type", "target"])
    counts = rows.groupBy("data_type", "target").agg(F.count(F.lit(1)).alias("n_rows"))
    per_split = F.sum("n_rows").over(Window.partitionBy("data_type"))
    return counts.select("data_type", "target", "n_rows",
                         (F.col("n_rows") / per_split).alias("share"))


def feature_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feature, split and code (NULL included) over distinct panel rows."""
    panel = scan_panel(spark, root)
    features = feature_columns(panel)
    return value_counts(panel, features, by=["data_type"]).select(
        "feature", "data_type", "code", "n_rows")


def meta_model_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per era: validation and test ids, how many have a meta model, and unmatched meta rows."""
    panel_vt = scan_panel(spark, root, columns=["id", "era"], splits=["validation", "test"])
    meta = read_table(spark, root, "meta_model", ["id", "era"])
    covered = (panel_vt.join(meta.select("id", F.lit(1).alias("_has")), "id", "left")
               .groupBy("era")
               .agg(F.count(F.lit(1)).alias("n_panel_ids"),
                    F.count("_has").alias("n_with_meta")))
    all_ids = read_table(spark, root, PANEL, ["id"])
    unmatched = (meta.join(all_ids, "id", "left_anti")
                 .groupBy("era").agg(F.count(F.lit(1)).alias("n_meta_unmatched")))
    meta_eras = meta.select("era").distinct()
    eras = covered.select("era").unionByName(meta_eras).distinct()
    joined = eras.join(covered, "era", "left").join(unmatched, "era", "left")
    n_panel = F.coalesce(F.col("n_panel_ids"), F.lit(0))
    return joined.select(
        "era", n_panel.alias("n_panel_ids"),
        F.coalesce(F.col("n_with_meta"), F.lit(0)).alias("n_with_meta"),
        F.coalesce(F.col("n_meta_unmatched"), F.lit(0)).alias("n_meta_unmatched"),
        F.when(n_panel > 0, F.col("n_with_meta") / n_panel).alias("share_covered"))
