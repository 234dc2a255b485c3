"""Bulk scoring: reference SQL for decoding, plus properties of encoding and batch scoring."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from erawise.operators.batches import accepted_reply, score_batches
from erawise.plans import batch_scoring, batch_scoring_sql
from tests.oracle import assert_same

CASES = [
    (batch_scoring.decode_scoring_replies, batch_scoring_sql.DECODE_SCORING_REPLIES_SQL,
     ["batch_id", "row_index"]),
    (batch_scoring.scoring_reply_audit, batch_scoring_sql.SCORING_REPLY_AUDIT_SQL, ["batch_id"]),
    (batch_scoring.bulk_batch_scoring, batch_scoring_sql.BULK_BATCH_SCORING_SQL, ["id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), sf001, sql, keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql, keys):
    assert_same(job(spark, odd), odd, sql, keys)


def test_encode_covers_every_test_row_once(spark, sf001):
    batches = batch_scoring.encode_scoring_requests(spark, sf001).toPandas()
    panel = pd.read_parquet(f"{sf001}/panel_rows.parquet")
    test = panel[panel.data_type == "test"].drop_duplicates("id").set_index("id")
    ids = [i for ids in batches.row_ids for i in ids]
    assert sorted(ids) == sorted(test.index)
    assert batches.batch_id.is_unique
    assert (batches.n_rows == batches.row_ids.map(len)).all()
    assert batches.n_rows.between(1, 100).all()
    features = [f"feature_{i:02d}" for i in range(32)]
    for row_ids, body in zip(batches.row_ids, batches.request_body):
        lines = body.split("\n")
        assert lines[-1] == "" and len(lines) == len(row_ids) + 1
        for rid, line in zip(row_ids, lines):
            want = ",".join("" if pd.isna(v) else str(int(v)) for v in test.loc[rid, features])
            assert line == want


def test_score_batches_every_row_once_and_pads_short_replies(spark):
    df = spark.range(250).select(F.col("id").cast("string").alias("id"),
                                 (F.col("id") * 1.0).alias("x")).repartition(1)

    def make_scorer():
        def scorer(frame):
            values = list(frame["x"] * 2)
            return values[:-1] if len(values) == 50 else values
        return scorer

    out = score_batches(df, make_scorer, ["x"], batch_size=100).toPandas()
    assert len(out) == 250 and out.id.is_unique
    assert out.prediction.isna().sum() == 1
    scored = out.dropna()
    assert (scored.prediction == scored.x * 2).all()


def test_short_reply_leaves_last_prediction_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "id string, x double")
    out = score_batches(df.coalesce(1), lambda: (lambda f: [10.0, 20.0]), ["x"]).toPandas()
    assert out.sort_values("id").prediction.isna().tolist() == [False, False, True]


@pytest.mark.parametrize("ctype,body,ok", [
    ("application/json", "[1, 2.5, -3e2]", True), (" Application/JSON ", "[]", True),
    ("application/json", "[1, 2", False), ("application/json", '[1, "a"]', False),
    ("text/csv", "1\n2", False), ("text/html", "<html></html>", False),
    ("application/json", None, False)])
def test_reply_acceptance(spark, ctype, body, ok):
    df = spark.createDataFrame([(ctype, body)], "t string, b string")
    assert df.select(accepted_reply(F.col("t"), F.col("b")).alias("a")).first().a is ok
