"""Scoring jobs against reference SQL over the sf0.01 tables."""

import pytest

from erawise.plans import scoring, scoring_sql
from tests.oracle import assert_same

CASES = [
    ("scored_validation_rows", scoring_sql.SCORED_VALIDATION_ROWS_SQL, ["model_name", "id"]),
    ("validation_with_meta_model", scoring_sql.VALIDATION_WITH_META_MODEL_SQL, ["id"]),
    ("per_era_corr_scores", scoring_sql.PER_ERA_CORR_SCORES_SQL, ["model_name", "era"]),
    ("per_era_mmc_scores", scoring_sql.PER_ERA_MMC_SCORES_SQL, ["model_name", "era"]),
    ("model_metrics_report", scoring_sql.MODEL_METRICS_REPORT_SQL, ["model_name", "metric"]),
    ("score_drawdown_series", scoring_sql.SCORE_DRAWDOWN_SERIES_SQL,
     ["model_name", "metric", "era"]),
    ("gaussianized_era_ranks", scoring_sql.GAUSSIANIZED_ERA_RANKS_SQL, ["model_name", "id"]),
    ("prediction_rmse", scoring_sql.PREDICTION_RMSE_SQL, ["model_name"]),
    ("compare_deployed_and_new", scoring_sql.COMPARE_DEPLOYED_AND_NEW_SQL, ["metric", "era"]),
    ("model_degradation_check", scoring_sql.MODEL_DEGRADATION_CHECK_SQL, ["metric", "stat"]),
    ("meta_model_corr_scores", scoring_sql.META_MODEL_CORR_SCORES_SQL, ["era"]),
    ("feature_target_era_corr", scoring_sql.FEATURE_TARGET_ERA_CORR_SQL, ["feature", "era"]),
    ("embargoed_validation_report", scoring_sql.EMBARGOED_VALIDATION_REPORT_SQL,
     ["model_name", "metric"]),
    ("leak_free_validation_report", scoring_sql.LEAK_FREE_VALIDATION_REPORT_SQL,
     ["model_name", "metric"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql, keys):
    assert_same(getattr(scoring, name)(spark, sf001), sf001, sql, keys)


@pytest.mark.parametrize("name,sql,keys", CASES[2:5], ids=[c[0] for c in CASES[2:5]])
def test_odd_tables(spark, odd, name, sql, keys):
    assert_same(getattr(scoring, name)(spark, odd), odd, sql, keys)


def test_prediction_correlation_of_a_thousand_models(spark, sf001, tmp_path):
    """More than a thousand models, made up for the test, predict three ids in turn up and down."""
    panel = spark.read.parquet(f"{sf001}/panel_rows.parquet")
    panel.write.parquet(str(tmp_path / "panel_rows.parquet"))
    ids = [r.id for r in panel.where("data_type = 'validation'").select("id").distinct().orderBy("id").take(3)]
    one = spark.read.parquet(f"{sf001}/model_predictions.parquet").limit(1).drop("model_name", "id", "prediction")
    rows = spark.createDataFrame([*zip(ids, (0.1, 0.2, 0.4))], "id string, up double").crossJoin(spark.range(1001).toDF("m"))
    rows = rows.selectExpr("id", "concat('model_', m) as model_name", "if(m % 2 = 0, up, 1 - up) as prediction")
    one.join(rows, how="cross").write.parquet(str(tmp_path / "model_predictions.parquet"))
    got = scoring.model_prediction_correlation(spark, str(tmp_path))
    alike = "substr(model_a, 7) % 2 = substr(model_b, 7) % 2"
    right = got.where(f"n_rows = 3 and abs(corr - if({alike}, 1, -1)) < 1e-9")
    assert got.count() == right.count() == 1001 ** 2


def test_paired_and_pivoted_correlations_agree(spark, sf001, monkeypatch):
    pivoted = scoring.model_prediction_correlation(spark, sf001).toPandas()
    monkeypatch.setattr(scoring, "PIVOTED_MODELS", 1)
    paired = scoring.model_prediction_correlation(spark, sf001).toPandas()
    both = pivoted.merge(paired, on=["model_a", "model_b"])
    assert len(both) == len(pivoted) == len(paired) and (both.n_rows_x == both.n_rows_y).all()
    assert (both.corr_x.isna() == both.corr_y.isna()).all() and ((both.corr_x - both.corr_y).abs().fillna(0) < 1e-9).all()
