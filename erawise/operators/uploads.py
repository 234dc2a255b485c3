"""Raw CSV exports held one text line per row: cleaning, splitting, quarantine and coercion.

Everything is a ``Column`` expression over the line, so parsing runs inside whole-stage codegen
on whatever partitioning the lines arrive in, with no shuffle until duplicates are resolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The export's header line and its eleven fields, in file order.
EXPORT_FIELDS = ("id", "era", "target", "feature_00", "feature_01", "feature_02", "feature_03",
                 "feature_04", "feature_05", "feature_06", "feature_07")
EXPORT_HEADER = ",".join(EXPORT_FIELDS)
# A comma and the field behind it. Quotes are followed from the left; one that is never closed
# holds the rest of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
# ASCII decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INFINITY = r"^[+-]?(inf|infinity)\z"
_ERA_DIGITS = r"^[0-9]{1,4}\z"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), "^\ufeff", "")


def split_fields(clean: Column) -> Column:
    """Split at commas outside double quotes, keeping empty trailing fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A quoted field loses its quotes and a doubled quote stands for one; empty is NULL."""
    quoted = field.rlike(r'(?s)\A".*"\z')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` (blank, header, record or malformed), ``n_fields`` and ``fields``."""
    clean = clean_line(F.col(line_col))
    fields = split_fields(clean)
    n_fields = F.size(fields)
    kind = (F.when(F.trim(clean) == "", F.lit("blank"))
            .when(clean == EXPORT_HEADER, F.lit("header"))
            .when(n_fields == len(EXPORT_FIELDS), F.lit("record"))
            .otherwise(F.lit("malformed")))
    return lines.withColumn("fields", fields).withColumn("n_fields", n_fields.cast("int")) \
        .withColumn("kind", kind)


def parse_records(lines: DataFrame) -> DataFrame:
    """Records with exactly eleven fields as text: ``file_name, line_no`` then the fields."""
    classified = classify_lines(lines).where(F.col("kind") == "record")
    return classified.select("file_name", "line_no",
                             *[unquote(F.get(F.col("fields"), i)).alias(name)
                               for i, name in enumerate(EXPORT_FIELDS)])


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Non-blank, non-header lines without eleven fields, with the reason."""
    classified = classify_lines(lines).where(F.col("kind") == "malformed")
    reason = F.when(F.col("n_fields") < len(EXPORT_FIELDS), F.lit("too_few_fields")) \
        .otherwise(F.lit("too_many_fields"))
    return classified.select("file_name", "line_no", "line", "n_fields", reason.alias("reason"))


def coerce_numeric(value: Column) -> Column:
    """Strict text to double: ASCII decimals (signs, fractions, exponents) and infinities.

    Anything else is NULL, including 'NaN', hexadecimal, type suffixes such as '1d' or '1f'
    that a plain cast would accept, thousands separators and non-ASCII digits.
    """
    t = F.trim(value)
    lowered = F.lower(t)
    infinity = F.when(F.substring(t, 1, 1) == "-", F.lit(float("-inf"))).otherwise(
        F.lit(float("inf")))
    return (F.when(t.rlike(_DECIMAL), t.try_cast("double"))
            .when(lowered.rlike(_INFINITY), infinity)
            .otherwise(F.lit(None).cast("double")))


def normalize_era(value: Column, width: int = 4) -> Column:
    """One to ``width`` ASCII digits after trimming, zero-padded; otherwise NULL."""
    t = F.trim(value)
    return F.when(t.rlike(_ERA_DIGITS), F.lpad(t, width, "0"))


def coerce_records(records: DataFrame) -> DataFrame:
    """Parsed text records as numbers: trimmed id, normalised era, doubles elsewhere."""
    numeric = [c for c in EXPORT_FIELDS if c not in ("id", "era")]
    return records.select("file_name", "line_no", F.trim(F.col("id")).alias("id"),
                          normalize_era(F.col("era")).alias("era"),
                          *[coerce_numeric(F.col(c)).alias(c) for c in numeric])


def latest_records(coerced: DataFrame) -> DataFrame:
    """One row per id: the line with the greatest ``(file_name, line_no)`` wins."""
    rest = [c for c in EXPORT_FIELDS if c != "id"]
    kept = coerced.where(F.col("id").isNotNull() & F.col("era").isNotNull())
    packed = F.struct("file_name", "line_no", *rest)
    return (kept.groupBy("id").agg(F.max(packed).alias("_r"))
            .select("id", *[F.col(f"_r.{c}").alias(c) for c in rest]))


def coerce_columns(df: DataFrame, columns, keep_others: bool = True) -> DataFrame:
    """``coerce_numeric`` applied to several text columns in one projection."""
    wanted = set(columns)
    return df.select(*[coerce_numeric(F.col(c)).alias(c) if c in wanted else F.col(c)
                       for c in df.columns if keep_others or c in wanted])
