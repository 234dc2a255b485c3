"""Jobs that load the raw CSV exports: parse, quarantine, coerce and deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erawise.operators.uploads import (
    coerce_records, latest_records, parse_records, quarantine_lines)
from erawise.session import scratch_path
from erawise.sources.tables import UPLOAD_LINES, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOAD_LINES, ["file_name", "line_no", "line"])


def parse_upload_csv(spark: SparkSession, root: str) -> DataFrame:
    """Eleven-field records as text, headers and blank lines skipped."""
    return parse_records(_lines(spark, root))


def quarantine_upload_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lines without the export's eleven fields, with the reason, stored as their own table."""
    out = out or scratch_path(spark, "upload-quarantine")
    quarantine_lines(_lines(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def coerce_upload_values(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records with numeric fields as doubles and eras zero-padded."""
    return coerce_records(parse_records(_lines(spark, root)))


def load_upload_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean row per id from all exports; malformed lines are quarantined beside it."""
    out = out or scratch_path(spark, "upload-load")
    lines = _lines(spark, root)
    quarantine_lines(lines).write.parquet(f"{out}/quarantine")
    latest_records(coerce_records(parse_records(lines))).write.parquet(f"{out}/loaded")
    return spark.read.parquet(f"{out}/loaded")
