"""Backtests, deployment, live scoring and completed bulk runs: what models may see, and what is stored."""

import os

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from erawise.plans import batch_scoring


@pytest.fixture(scope="module")
def panel(sf0001):
    return pd.read_parquet(os.path.join(sf0001, "panel_rows.parquet")).drop_duplicates("id")


def _counting(folder):
    """A scorer that leaves a file with the number of rows for each request."""
    def make():
        def scorer(features):
            with open(os.path.join(folder, os.urandom(8).hex()), "w") as f:
                f.write(str(len(features)))
            return batch_scoring.mean_code_scorer()(features)
        return scorer
    return make


def test_retry_sends_each_missing_row_once(spark, odd, scratch):
    recorded = batch_scoring.bulk_batch_scoring(spark, odd).toPandas().set_index("id")
    found = batch_scoring.retry_missing_scores(spark, odd, _counting(scratch))
    got = found.toPandas().set_index("id")
    assert found.count() == len(got)  # a second use of the result
    requests = [int(open(os.path.join(scratch, f)).read()) for f in os.listdir(scratch)]
    missing = recorded["prediction"].isna()
    assert missing.any() and sum(requests) == missing.sum() and max(requests) <= 100
    assert got.index.is_unique and set(got.index) == set(recorded.index)
    features = [c for c in recorded if c.startswith("feature_")]
    expected = recorded["prediction"].fillna((recorded[features].astype(float).mean(axis=1) / 4).fillna(0.5))
    assert np.allclose(got["prediction"], expected[got.index])
    assert ((got["source"] == "retry") == missing[got.index]).all()


def test_bulk_scoring_sends_every_row_to_the_given_scorer(spark, sf0001, panel, scratch):
    os.makedirs(f"{scratch}/requests")
    got = batch_scoring.bulk_batch_scoring(spark, sf0001, f"{scratch}/out", _counting(f"{scratch}/requests"))
    assert got.where("prediction IS NOT NULL").count() == (panel["data_type"] == "test").sum()
