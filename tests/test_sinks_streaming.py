"""Round trips and reruns of the sinks, and stop/restart of the streaming jobs."""

import os
import random

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from erawise.operators.predictions import upsert_predictions


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_upsert_twice_changes_nothing(spark, sf001, scratch):
    preds = spark.read.parquet(f"{sf001}/model_predictions.parquet")
    first = _sorted(upsert_predictions(spark, preds, scratch), ["model_name", "id"])
    second = _sorted(upsert_predictions(spark, preds, scratch), ["model_name", "id"])
    pd.testing.assert_frame_equal(first, second)
    stale = preds.withColumn("submitted_at", F.col("submitted_at") - F.expr("INTERVAL 365 DAYS")) \
        .withColumn("prediction", F.lit(-1.0))
    third = upsert_predictions(spark, stale, scratch)
    assert third.where(F.col("prediction") == -1.0).count() == 0


def _split_live_files(sf001, folder, parts=4):
    table = pq.read_table(f"{sf001}/live_rows.parquet")
    order = list(range(table.num_rows))
    random.Random(1).shuffle(order)
    chunks = [table.take(order[i::parts]) for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    return chunks


def _write_chunk(chunk, folder, i):
    pq.write_table(chunk, os.path.join(folder, f"live_rows_{i:03d}.parquet"))
