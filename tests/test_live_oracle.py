"""Live-round jobs against reference SQL over the sf0.01 and odd tables."""

import pytest

from erawise.plans import live, live_sql
from tests.oracle import assert_same

CASES = [
    (live.land_live_round, live_sql.LAND_LIVE_ROUND_SQL, ["round", "id"]),
    (live.scan_current_round, live_sql.SCAN_CURRENT_ROUND_SQL, ["id"]),
    (live.live_round_inventory, live_sql.LIVE_ROUND_INVENTORY_SQL, ["round"]),
    (live.round_submission, live_sql.ROUND_SUBMISSION_SQL, ["round", "id"]),
    (live.submission_coverage, live_sql.SUBMISSION_COVERAGE_SQL, ["model_name", "round"]),
    (live.orphan_predictions, live_sql.ORPHAN_PREDICTIONS_SQL, ["model_name", "id"]),
    (live.latest_model_predictions, live_sql.LATEST_MODEL_PREDICTIONS_SQL, ["model_name", "id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, keys):
    assert_same(job(spark, sf001), sf001, sql, keys)


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql, keys):
    assert_same(job(spark, odd), odd, sql, keys)


def test_coverage_of_many_models(spark, sf001, tmp_path):
    """More than a thousand models, made up for the test, each appear in every round."""
    rows = spark.read.parquet(f"{sf001}/live_rows.parquet")
    rows.write.parquet(str(tmp_path / "live_rows.parquet"))
    one = spark.read.parquet(f"{sf001}/model_predictions.parquet").limit(1).drop("model_name")
    names = spark.range(1001).selectExpr("concat('model_', id) as model_name")
    one.join(names, how="cross").write.parquet(str(tmp_path / "model_predictions.parquet"))
    coverage = live.submission_coverage(spark, str(tmp_path))
    assert coverage.count() == 1001 * rows.select("round").distinct().count()
