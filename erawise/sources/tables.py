"""Reading the panel, the meta model, live rounds, predictions and the feature manifest.

Every reader takes the folder that holds the tables and projects columns at the scan, so that
Parquet column pruning and predicate pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erawise.operators.keys import dealt

PANEL = "panel_rows"
META_MODEL = "meta_model"
LIVE_ROWS = "live_rows"
PREDICTIONS = "model_predictions"
SCORING_REPLIES = "scoring_replies"
UPLOAD_LINES = "upload_lines"
FEATURE_SETS = "feature_sets"

# The panel's fixed, non-feature columns in table order.
PANEL_KEYS = ("id", "era", "data_type", "target", "target_aux")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def feature_columns(df: DataFrame) -> list[str]:
    """Feature columns of a panel-like frame, in table order."""
    return [c for c in df.columns if c.startswith("feature_")]


def scan_panel(spark: SparkSession, root: str, columns: Sequence[str] | None = None,
               splits: Sequence[str] | None = None, distinct: bool = True) -> DataFrame:
    """Read the panel, optionally projected and restricted to some ``data_type`` values.

    Repeated deliveries of a row are exact copies that share the ``id``; ``distinct=True``
    keeps one of them. The split filter is pushed down to the Parquet scan.
    """
    df = read_table(spark, root, PANEL)
    if splits is not None:
        df = df.where(F.col("data_type").isin(list(splits)))
    if columns:
        df = df.select(*columns)
    return unique_panel_rows(df) if distinct else df


def unique_panel_rows(df: DataFrame) -> DataFrame:
    """One row per ``id``.

    Repeated deliveries are exact copies, so distinct rows are distinct ids. ``distinct``
    groups on the columns themselves (a hash aggregation), where ``dropDuplicates(["id"])``
    would need a sort-based ``first()`` of every other column. Rows are brought together by id
    first: few repeat, so combining them before would only hold whole file splits in memory.
    """
    return dealt(df, ["id"]).distinct()


def read_feature_set(spark: SparkSession, root: str, name: str) -> list[str]:
    """Feature names of one manifest entry, in the manifest's order.

    The manifest is a handful of fixed rows, so the one matching row is fetched to the driver
    as configuration for the projections that follow.
    """
    rows = (read_table(spark, root, FEATURE_SETS)
            .where(F.col("set_name") == name)
            .select("features")
            .take(2))
    if not rows:
        raise KeyError(f"feature set {name!r} is not in the manifest")
    if len(rows) > 1:
        raise ValueError(f"feature set {name!r} appears more than once in the manifest")
    return list(rows[0]["features"])


def scan_feature_set(spark: SparkSession, root: str, name: str,
                     keys: Sequence[str] = ("id", "era", "data_type", "target"),
                     splits: Sequence[str] | None = None) -> DataFrame:
    """Panel projected to ``keys`` plus the named feature set, one row per id.

    Names in the manifest that the panel lacks raise, rather than silently shrinking the
    model inputs; ``feature_manifest_check`` reports them.
    """
    features = read_feature_set(spark, root, name)
    available = set(read_table(spark, root, PANEL).columns)
    missing = [f for f in features if f not in available]
    if missing:
        raise KeyError(f"feature set {name!r} names columns the panel lacks: {missing}")
    return scan_panel(spark, root, columns=[*keys, *features], splits=splits)


def read_meta_model(spark: SparkSession, root: str) -> DataFrame:
    """The crowd's combined prediction, ``(id, meta_model)``; ids are unique."""
    return read_table(spark, root, META_MODEL, ["id", "meta_model"])
