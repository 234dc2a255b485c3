"""Ranking, normal scores and per-era scoring: hand-sized cases, laws and an independent check."""

import math
import random
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from erawise.functions.normal import inverse_normal_cdf, with_inverse_normal_cdf
from erawise.operators.ranks import approximate_uniform, tied_ranks, value_ranks, with_ranges
from erawise.operators.scoring import (
    approximate_era_correlation, era_contribution, era_correlation, score_summary, single_model_report)
from erawise.plans import scoring

ND = NormalDist()


def test_inverse_normal_cdf_matches_stdlib(spark):
    points = [1e-300, 1e-20, 1e-8, 0.001, 0.02425, 0.075, 0.3, 0.425, 0.5, 0.5 + 1e-12, 0.8,
              0.925, 0.975, 0.999999, 1 - 1e-15]
    df = spark.createDataFrame([(p,) for p in points], "u double")
    got_inline = [r.g for r in df.select(inverse_normal_cdf(F.col("u")).alias("g")).collect()]
    got_staged = [r.g for r in with_inverse_normal_cdf(df, "u", "g").select("g").collect()]
    for p, a, b in zip(points, got_inline, got_staged):
        assert a == pytest.approx(ND.inv_cdf(p), abs=1e-12)
        assert b == pytest.approx(ND.inv_cdf(p), abs=1e-12)
    edge = spark.createDataFrame([(0.0,), (1.0,), (None,)], "u double")
    assert [r.g for r in with_inverse_normal_cdf(edge, "u", "g").collect()] == [None] * 3


# One era with a tie (hand-computed): prediction, target, meta_model.
TIE_ERA = [(0.1, 0.00, 0.2), (0.4, 0.50, 0.1), (0.4, 0.25, 0.6), (0.7, 1.00, 0.5),
           (0.9, 0.75, 0.8)]


def _tie_frame(spark):
    return spark.createDataFrame([("m", "0001", p, t, mm) for p, t, mm in TIE_ERA],
                                 "model_name string, era string, prediction double, "
                                 "target double, meta_model double")


def test_hand_sized_tie_era(spark):
    df = _tie_frame(spark)
    ranks = sorted((r.prediction, r.avg_rank) for r in
                   tied_ranks(df, ["era"], "prediction").collect())
    assert ranks == [(0.1, 1.0), (0.4, 2.5), (0.4, 2.5), (0.7, 4.0), (0.9, 5.0)]
    corr = era_correlation(df, ["era"], "prediction").first()
    mmc = era_contribution(df, ["era"]).first()
    assert corr.score == pytest.approx(0.760585, abs=1e-6) and corr.n_rows == 5
    assert mmc.score == pytest.approx(0.793300, abs=1e-6) and mmc.n_rows == 5


def _reference_corr(pdf: pd.DataFrame) -> float | None:
    t = pdf["target"] - pdf["target"].mean()
    kept = pdf.assign(t=t).dropna(subset=["prediction", "target"])
    n = len(kept)
    if n < 2:
        return None
    u = (kept["prediction"].rank() - 0.5) / n
    g = u.map(ND.inv_cdf)
    x = g.map(lambda v: math.copysign(abs(v) ** 1.5, v))
    y = kept["t"].map(lambda v: math.copysign(abs(v) ** 1.5, v))
    if x.nunique() < 2 or y.nunique() < 2:
        return None
    return float(x.corr(y))


def test_corr_matches_pandas_with_buckets_and_skew(spark):
    rng = random.Random(7)
    rows = []
    for era in range(6):
        size = 3000 if era == 3 else rng.randint(1, 40)   # era 3 is a hot era
        for i in range(size):
            pred = None if rng.random() < 0.05 else round(rng.gauss(0, 1), 1 if era % 2 else 4)
            target = None if rng.random() < 0.05 else rng.choice([0.0, 0.25, 0.5, 0.75, 1.0])
            rows.append(("m", f"{era:04d}", pred, target))
    df = spark.createDataFrame(rows, "model_name string, era string, prediction double, "
                                     "target double").repartition(5)
    pdf = pd.DataFrame(rows, columns=["model_name", "era", "prediction", "target"])
    want = {e: _reference_corr(g) for e, g in pdf.groupby("era")}
    for buckets in (1, 3, 64):
        got = {r.era: r.score for r in
               era_correlation(df, ["model_name", "era"], "prediction", buckets=buckets).collect()}
        assert set(got) == set(want)
        for era, value in want.items():
            if value is None:
                assert got[era] is None
            else:
                assert got[era] == pytest.approx(value, abs=1e-9)


def test_ranks_identical_for_any_bucket_count(spark):
    rng = random.Random(3)
    rows = [("g", float(rng.randint(0, 50))) for _ in range(2000)] + [("h", 1.0)] * 5
    df = spark.createDataFrame(rows, "k string, v double")
    base = {(r.k, r.v): r.avg_rank for r in value_ranks(df, ["k"], "v", buckets=1).collect()}
    for buckets in (2, 7, 128):
        other = {(r.k, r.v): r.avg_rank for r in value_ranks(df, ["k"], "v", buckets=buckets).collect()}
        assert other == base
    assert base[("h", 1.0)] == 3.0


def test_scores_ignore_increasing_transforms_and_row_order(spark, sf001):
    frame = scoring.scoring_frame(spark, sf001, ["feature_00"]).where(
        F.col("model_name") == "gbt_small_v1").cache()
    base_corr = {r.era: r.score for r in era_correlation(frame, ["era"], "prediction").collect()}
    shifted = frame.withColumn("prediction", F.exp(F.col("prediction") * 3) + 7).repartition(3)
    new_corr = {r.era: r.score for r in era_correlation(shifted, ["era"], "prediction").collect()}
    assert base_corr.keys() == new_corr.keys()
    for era, v in base_corr.items():
        assert (v is None and new_corr[era] is None) or new_corr[era] == pytest.approx(v, abs=1e-9)
    complete = frame.dropna(subset=["prediction", "target", "meta_model"])
    base_mmc = {r.era: r.score for r in era_contribution(complete, ["era"]).collect()}
    new_mmc = {r.era: r.score for r in era_contribution(
        complete.withColumn("prediction", F.col("prediction") * 2 - 1), ["era"]).collect()}
    for era, v in base_mmc.items():
        assert (v is None and new_mmc[era] is None) or new_mmc[era] == pytest.approx(v, abs=1e-9)
    same = complete.withColumn("prediction", F.col("meta_model"))
    for r in era_contribution(same, ["era"]).collect():
        assert r.score is None or abs(r.score) < 1e-9


def test_degenerate_eras(spark):
    rows = [("m", "0001", 0.5, 0.25, 0.1), ("m", "0001", 0.5, 0.75, 0.3),   # constant prediction
            ("m", "0002", 0.1, 0.5, 0.2),                                   # one row
            ("m", "0003", 0.3, None, None), ("m", "0003", None, 0.5, 0.4)]  # no complete row
    df = spark.createDataFrame(rows, "model_name string, era string, prediction double, "
                                     "target double, meta_model double")
    corr = {r.era: (r.score, r.n_rows) for r in era_correlation(df, ["era"], "prediction").collect()}
    assert corr == {"0001": (None, 2), "0002": (None, 1), "0003": (None, 0)}
    mmc = {r.era: (r.score, r.n_rows) for r in era_contribution(df, ["era"]).collect()}
    assert set(mmc) == {"0001", "0002"} and mmc["0002"] == (None, 1)


@pytest.mark.parametrize("scores,mean,std,sharpe,mdd", [
    ([0.02, -0.01, -0.03, 0.05, -0.02], 0.002, 0.029257, 0.068359, 0.04),
    ([-0.05, 0.01, 0.02], -0.006667, 0.030912, -0.215666, 0.0),
    ([0.02, None, -0.01], 0.005, 0.015, 0.333333, 0.01),
])
def test_score_series_summary(spark, scores, mean, std, sharpe, mdd):
    df = spark.createDataFrame([("m", f"{i:04d}", s) for i, s in enumerate(scores)],
                               "model string, era string, score double")
    r = score_summary(df, ["model"]).first()
    assert r.mean == pytest.approx(mean, abs=1e-6)
    assert r.std == pytest.approx(std, abs=1e-6)
    assert r.sharpe == pytest.approx(sharpe, abs=1e-6)
    assert r.max_drawdown == pytest.approx(mdd, abs=1e-9)


def test_sharpe_null_when_std_zero(spark):
    df = spark.createDataFrame([("m", "0001", 0.1)], "model string, era string, score double")
    r = score_summary(df, ["model"]).first()
    assert r.std == 0 and r.sharpe is None and r.max_drawdown == 0


def test_approximate_corr_within_bound(spark, sf001):
    exact = {(r.model_name, r.era): r for r in scoring.per_era_corr_scores(spark, sf001).collect()}
    approx = {(r.model_name, r.era): r for r in scoring.approx_per_era_corr(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.n_rows == e.n_rows
        assert (a.score is None) == (e.score is None)
        if e.score is not None:
            assert abs(a.score - e.score) <= 0.01


def test_approximate_uniform_on_a_large_group(spark):
    df = spark.range(50_000).select(F.lit("g").alias("k"), (F.col("id") % 997).cast("double").alias("v"))
    got = approximate_uniform(df, ["k"], "v").agg(F.max(F.abs(
        F.col("u") - ((F.col("v") + 0.5) / 997)))).first()[0]
    assert got < 0.01


def test_an_era_is_ranked_in_even_ranges_in_spite_of_extremes(spark):
    rows = spark.range(4000).select(F.lit("0001").alias("era"), F.when(F.col("id") == 7, 1e300)
                                    .otherwise(F.exp(F.col("id") / 100.0)).alias("v"))
    ranges = with_ranges(rows, rows, ["era"], "v", 16).groupBy("_bucket").count().collect()
    assert len(ranges) == 16 and max(r["count"] for r in ranges) < 300


def test_rows_are_shuffled_by_era_and_range_before_ranking(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(100).select(F.format_string("000%d", F.col("id") % 2).alias("era"), F.col("id").cast("double").alias("v"))
        ranked = value_ranks(rows, ["era"], "v")
        plan = ranked._jdf.queryExecution().executedPlan().toString().splitlines()
        window = next(i for i, line in enumerate(plan) if "Window [" in line and "_bucket" in line and "v#" in line)
        exchange = next(line for line in plan[window + 1:] if "Exchange" in line)
        assert "hashpartitioning(era" in exchange and "_bucket" in exchange
        assert ranked.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_report_computes_the_scored_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)
    value = F.udf(lambda i: computed.add(1) or (i * 37 % 101) / 101, "double")
    scored = spark.range(200).select(
        F.format_string("%04d", F.col("id") % 2).alias("era"), value("id").alias("prediction"), (F.col("id") % 5 / 4).alias("target"),
        (F.col("id") % 7 / 7).alias("meta_model"), F.lit(1).alias("f"))
    report = {r.metric: r.n_eras for r in single_model_report(scored, ["f"]).collect()}
    assert report == {"corr": 2, "mmc": 2} and computed.value == 200
