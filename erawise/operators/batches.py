"""Batch scoring through an outside scorer: request encoding, reply decoding, batch scoring.

Requests carry up to ``batch_size`` rows as headerless CSV; replies are JSON arrays matched to
the request's rows by position. Batches are formed inside partitions (no global ordering), so
encoding needs one bounded shuffle, and decoding explodes each reply into at most
``batch_size`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_BATCH_SIZE = 100
_RECORD_BITS = 33
JSON_CONTENT_TYPE = "application/json"
# A JSON array, and an element that is a JSON number (RFC 8259 grammar). Elements are matched one by
# one, since a repeated group would need stack space for each of them.
_JSON_ARRAY = r"(?s)\A\s*\[(.*)\]\s*\z"
_JSON_NUMBER = r"\A\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"


def csv_line(features: Sequence[str]) -> Column:
    """Feature values joined by commas, NULL as an empty field."""
    return F.concat_ws(",", *[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in features])


def encode_csv_batches(df: DataFrame, features: Sequence[str], id_col: str = "id",
                       batch_size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """Serialise rows into headerless CSV requests of at most ``batch_size`` rows.

    Rows are numbered within their partition after a local sort by id, and each run of
    ``batch_size`` consecutive rows of a partition forms a batch whose id is the number of its
    first row. Output: ``batch_id, row_ids, request_body, n_rows``; each body line ends with a
    line feed and lines follow ``row_ids``.
    """
    seq = F.monotonically_increasing_id()
    numbered = (df.sortWithinPartitions(id_col)
                .select(F.col(id_col).alias("_id"), csv_line(features).alias("_line"),
                        seq.alias("_seq")))
    within = F.col("_seq").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    batch = F.col("_seq") - F.pmod(within, F.lit(batch_size))
    grouped = (numbered.withColumn("batch_id", batch)
               .groupBy("batch_id")
               .agg(F.array_sort(F.collect_list(F.struct("_seq", "_id", "_line"))).alias("_rows")))
    return grouped.select(
        "batch_id",
        F.transform("_rows", lambda r: r["_id"]).alias("row_ids"),
        F.concat(F.array_join(F.transform("_rows", lambda r: r["_line"]), "\n"),
                 F.lit("\n")).alias("request_body"),
        F.size("_rows").alias("n_rows"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """The counted reply of each batch: the one with the latest ``replied_at``."""
    rest = [c for c in replies.columns if c not in ("batch_id", "replied_at")]
    latest = replies.groupBy("batch_id").agg(
        F.max(F.struct("replied_at", *rest)).alias("_r"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.min("replied_at").alias("first_replied_at"))
    return latest.select("batch_id", "n_attempts", "first_replied_at",
                         F.col("_r.replied_at").alias("last_replied_at"),
                         *[F.col(f"_r.{c}").alias(c) for c in rest])


def accepted_reply(reply_type: Column, body: Column) -> Column:
    """JSON content type (any case, spaces ignored) and a body that is an array of numbers."""
    is_json = F.lower(F.trim(reply_type)) == JSON_CONTENT_TYPE
    elements = F.regexp_extract(body, _JSON_ARRAY, 1)
    numbers = F.forall(F.split(elements, ","), lambda e: e.rlike(_JSON_NUMBER))
    is_array = body.rlike(_JSON_ARRAY) & (elements.rlike(r"\A\s*\z") | numbers)
    return F.coalesce(is_json & is_array, F.lit(False))


def decoded_batches(replies: DataFrame) -> DataFrame:
    """Per batch: the counted reply, whether it is accepted and its values."""
    latest = latest_replies(replies)
    accepted = accepted_reply(F.col("reply_type"), F.col("reply_body"))
    values = F.when(accepted, F.from_json("reply_body", T.ArrayType(T.DoubleType())))
    return latest.withColumn("accepted", accepted).withColumn("values", values)


def decode_json_batches(replies: DataFrame, with_time: bool = False) -> DataFrame:
    """Pair each counted reply's values with its rows by position.

    Output: ``batch_id, row_index, id, prediction, status`` where status is ``ok``,
    ``missing`` (accepted but too short; prediction NULL) or ``rejected``.
    """
    batches = decoded_batches(replies)
    rows = batches.select("batch_id", "last_replied_at", "accepted", "values",
                          F.posexplode("row_ids").alias("row_index", "id"))
    in_range = F.col("row_index") < F.size("values")
    prediction = F.when(F.col("accepted") & in_range, F.get(F.col("values"), F.col("row_index")))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(in_range, F.lit("ok")).otherwise(F.lit("missing")))
    cols = [F.col("batch_id"), F.col("row_index").cast("int"), F.col("id"),
            prediction.alias("prediction"), status.alias("status")]
    if with_time:
        cols.append(F.col("last_replied_at"))
    return rows.select(*cols)


def reply_audit(replies: DataFrame) -> DataFrame:
    """Per batch: attempts, first and last reply, rows, rows predicted and the final status."""
    batches = decoded_batches(replies)
    n_rows = F.size("row_ids")
    returned = F.coalesce(F.size("values"), F.lit(0))
    n_predicted = F.when(F.col("accepted"), F.least(returned, n_rows)).otherwise(F.lit(0))
    status = (F.when(~F.col("accepted"), F.lit("rejected"))
              .when(returned >= n_rows, F.lit("ok")).otherwise(F.lit("short")))
    return batches.select("batch_id", "n_attempts", "first_replied_at", "last_replied_at",
                          n_rows.cast("int").alias("n_rows"),
                          n_predicted.cast("long").alias("n_predicted"),
                          status.alias("final_status"))


def replied_predictions(replies: DataFrame) -> DataFrame:
    """One prediction per id; when an id is in several batches the latest counted reply wins."""
    decoded = decode_json_batches(replies, with_time=True)
    return (decoded.groupBy("id")
            .agg(F.max(F.struct("last_replied_at", "batch_id", "prediction")).alias("_p"))
            .select("id", F.col("_p.prediction").alias("prediction")))


def score_batches(df: DataFrame, make_scorer: Callable[[], Callable[[pd.DataFrame], Sequence]],
                  features: Sequence[str], batch_size: int = REQUEST_BATCH_SIZE,
                  prediction_col: str = "prediction") -> DataFrame:
    """Score every row once through a caller-supplied scorer, ``batch_size`` rows at a time.

    ``make_scorer`` is called once per task (open a client, load a model) and returns a
    function from a frame of feature columns to a sequence of predictions. A reply shorter
    than its batch leaves the remaining predictions NULL; extra values are ignored. All input
    columns are kept and batches are yielded as they are scored, so memory stays bounded.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(prediction_col, T.DoubleType())])
    feature_list = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()
        for frame in batches:
            for start in range(0, len(frame), batch_size):
                chunk = frame.iloc[start:start + batch_size].copy()
                values = list(scorer(chunk[feature_list]))[:len(chunk)]
                values += [None] * (len(chunk) - len(values))
                chunk[prediction_col] = pd.array(values, dtype="Float64")
                yield chunk

    return df.mapInPandas(run, schema)
