"""Exposure, neutral scores, drift and blends against brute force on the given tables."""

import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from erawise.functions.normal import normal_cdf
from erawise.operators.profile import code_drift
from erawise.plans import live, scoring

SMALL = "small"


@pytest.fixture(scope="module")
def tables(odd):
    read = lambda name: pd.read_parquet(os.path.join(odd, f"{name}.parquet"))
    latest = read("model_predictions").sort_values("submitted_at").groupby(["model_name", "id"]).tail(1)
    latest = latest.drop_duplicates(["model_name", "id"])[["model_name", "id", "prediction"]]
    panel = read("panel_rows").drop_duplicates("id")
    landed = read("live_rows")
    current = landed.sort_values("landed_at").drop_duplicates(["round", "id"], keep="last")
    sets = read("feature_sets").set_index("set_name")["features"]
    return {"latest": latest, "panel": panel, "live": current, "small": list(sets[SMALL]),
            "all": [c for c in panel if c.startswith("feature_")]}


def _gauss(values: pd.Series) -> np.ndarray:
    return np.array([NormalDist().inv_cdf(u) for u in (values.rank() - 0.5) / len(values)])


def _left_over(values: np.ndarray, features: pd.DataFrame) -> np.ndarray:
    x = np.column_stack([np.ones(len(values)), features.to_numpy(float)])
    return values - x @ np.linalg.lstsq(x, values, rcond=None)[0]


def test_normal_cdf_matches_stdlib(spark):
    points = [-40.0, -9.0, -7.1, -7.0, -3.0, -0.5, 0.0, 1e-9, 0.7, 2.5, 7.0, 7.2, 30.0]
    got = spark.createDataFrame([(p,) for p in points], "x double").select(normal_cdf(F.col("x")).alias("p")).collect()
    assert [r.p for r in got] == pytest.approx([NormalDist().cdf(p) for p in points], rel=1e-9, abs=1e-14)


def test_feature_neutral_scores_match_a_fit_per_era(spark, odd, tables):
    rows = tables["latest"].merge(tables["panel"].query("data_type == 'validation'"), on="id")
    rows = rows.dropna(subset=["prediction", "target", *tables["small"]])
    expected = {}
    for key, era in rows.groupby(["model_name", "era"]):
        left = _left_over(_gauss(era["prediction"]), era[tables["small"]])
        flat = len(era) < 10 or era["target"].nunique() < 2 or np.abs(left).max() <= 1e-9
        expected[key] = (None if flat else np.corrcoef(left, era["target"])[0, 1], len(era))
    got = {(r.model_name, r.era): (r.score, r.n_rows) for r in scoring.feature_neutral_scores(spark, odd).collect()}
    assert got.keys() == expected.keys() and any(v[0] is not None for v in expected.values())
    for key, (score, n) in expected.items():
        assert got[key][1] == n and got[key][0] == (score if score is None else pytest.approx(score, abs=1e-6)), key


def test_feature_exposure_matches_brute_force(spark, odd, tables):
    rows = tables["latest"].merge(tables["panel"], on="id")
    rows = rows[np.isfinite(rows["prediction"])]
    got = {(r.model_name, r.era): r for r in scoring.feature_exposure_report(spark, odd).collect()}
    assert len(got) == rows.groupby(["model_name", "era"]).ngroups
    for key, era in rows.groupby(["model_name", "era"]):
        found = {}
        for f in tables["all"]:
            both = era[["prediction", f]].dropna().astype(float)
            if both["prediction"].nunique() > 1 and both[f].nunique() > 1:
                found[f] = abs(np.corrcoef(both["prediction"], both[f])[0, 1])
        assert got[key].n_rows == len(era)
        if found:
            assert got[key].max_exposure == pytest.approx(max(found.values()), abs=1e-9)
            assert found[got[key].max_feature] == pytest.approx(max(found.values()), abs=1e-9)
        else:
            assert got[key].max_exposure is None and got[key].max_feature is None


def test_live_feature_drift_matches_brute_force(spark, odd, tables):
    train = tables["panel"].query("data_type == 'train'")
    got = {(r["round"], r.feature): r for r in live.live_feature_drift(spark, odd).collect()}
    assert len(got) == tables["live"]["round"].nunique() * len(tables["all"])
    for no, rows in tables["live"].groupby("round"):
        for f in tables["all"]:
            shares = pd.concat([rows[f].value_counts(normalize=True), train[f].value_counts(normalize=True)], axis=1).fillna(0)
            row = got[no, f]
            assert (row.n_rows, row.null_share) == (len(rows), pytest.approx(rows[f].isna().mean()))
            assert row.train_null_share == pytest.approx(train[f].isna().mean())
            empty = rows[f].isna().all() or train[f].isna().all()
            assert row.drift == (None if empty else pytest.approx((shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2))


def test_drift_of_equal_disjoint_and_missing_codes(spark):
    frame = lambda rows: spark.createDataFrame(rows, "round int, equal int, apart int, gone int")
    found = code_drift(frame([(1, 0, 0, None), (1, 1, 1, None)]), "round",
                       frame([(0, 0, 2, 1), (0, 1, 3, 1)]), ["equal", "apart", "gone"]).collect()
    assert {r.feature: r.drift for r in found} == {"equal": 0.0, "apart": 1.0, "gone": None}


def _live_ranks(tables):
    rows = tables["live"].merge(tables["latest"].dropna(subset=["prediction"]), on="id")
    by = rows.groupby(["model_name", "round"])["prediction"]
    return rows.assign(u=(by.rank() - 0.5) / by.transform("size"))


def test_blended_submission_averages_ranks(spark, odd, tables, scratch):
    expected = _live_ranks(tables).groupby(["round", "id"])["u"].agg(["mean", "size"])
    for _ in range(2):
        got = live.blended_live_submission(spark, odd, scratch).toPandas().set_index(["round", "id"])
        assert got.index.is_unique and len(got) == len(expected)
        got = got.loc[expected.index]
        assert np.allclose(got["prediction"], expected["mean"]) and (got["n_models"] == expected["size"]).all()
        stored = spark.read.option("header", True).csv(scratch)
        assert stored.columns == ["id", "prediction", "round"] and stored.count() == len(expected)


def test_neutral_submission_matches_a_fit_per_round(spark, odd, tables, scratch):
    got = live.neutral_live_submission(spark, odd, scratch).toPandas().set_index(["model_name", "round", "id"])["prediction"]
    rows = _live_ranks(tables)
    assert len(got) == len(rows) and spark.read.option("header", True).csv(scratch).count() == len(rows)
    for key, part in rows.groupby(["model_name", "round"]):
        features = part[tables["small"]].astype(float)
        left = _left_over(_gauss(part["prediction"]), features.fillna(features.mean()).fillna(0))
        expected = [NormalDist().cdf(x) for x in left]
        assert np.allclose(got.loc[[(*key, i) for i in part["id"]]], expected, atol=1e-8), key


def test_user_metric_is_spearman_per_era(spark, odd, tables):
    rows = tables["latest"].merge(tables["panel"].query("data_type == 'validation'"), on="id")
    got = {(r.model_name, r.era): r for r in scoring.per_era_user_metric(spark, odd).collect()}
    assert len(got) == rows.groupby(["model_name", "era"]).ngroups
    for key, era in rows.groupby(["model_name", "era"]):
        both = era[["prediction", "target"]].dropna().rank()
        flat = len(both) < 2 or both.nunique().min() < 2
        expected = None if flat else pytest.approx(np.corrcoef(both["prediction"], both["target"])[0, 1], abs=1e-9)
        assert (got[key].metric, got[key].n_rows, got[key].value) == ("spearman", len(both), expected), key


def test_model_differences_allow_for_overlapping_targets(spark, odd):
    scores = pd.concat([scoring.per_era_corr_scores(spark, odd).toPandas().assign(metric="corr"),
                        scoring.per_era_mmc_scores(spark, odd).toPandas().assign(metric="mmc")]).dropna(subset=["score"])
    expected = {}
    for metric, part in scores.groupby("metric"):
        wide = part.pivot(index="era", columns="model_name", values="score")
        for a in wide:
            for b in wide:
                d = (wide[b] - wide[a]).dropna()
                if a < b and len(d):
                    e = {int(era): v for era, v in (d - d.mean()).items()}
                    s = sum(v * v for v in e.values()) + 2 * sum(
                        (1 - k / 4) * v * e.get(i + k, 0) for k in (1, 2, 3) for i, v in e.items())
                    error = np.sqrt(max(s, 0)) / len(d) if len(d) > 1 else None
                    error = 0.0 if error is not None and error < 1e-12 else error
                    expected[metric, a, b] = (len(d), d.mean(), error, d.mean() / error if error else None)
    got = {(r[0], r[1], r[2]): r[3:] for r in scoring.model_difference_significance(spark, odd).collect()}
    assert got.keys() == expected.keys() and expected
    for key, row in expected.items():
        assert [x if x is None else pytest.approx(x, abs=1e-9) for x in row] == list(got[key]), key
