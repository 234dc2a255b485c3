"""Jobs that train again as eras pass: backtests, promotion, live scoring and ensembles.

Targets look a few eras ahead. At the start of era F, those of eras up to ``F - KNOWN_AFTER`` are known;
no model here is fitted on a later one than it could have seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erawise.functions.eras import era_number
from erawise.models.deployment import deploy_model, make_current, score_live, store_model
from erawise.models.gbt import MANAGED, at_once, predict, save_model, train_gbt, training_rows
from erawise.operators.keys import sized_broadcast
from erawise.operators.prepare import downsample_eras, era_positions, select_features
from erawise.operators.scoring import (
    degradation_check, era_contribution, era_correlation, metric_scores, score_summary)
from erawise.session import materialize, scratch_path
from erawise.sources.files import write_round_predictions
from erawise.sources.tables import (
    LIVE_ROWS, PANEL_KEYS, read_feature_set, read_meta_model, read_table, scan_panel)

KNOWN_AFTER = 5
ERAS_A_YEAR = 52


def _rows(spark: SparkSession, root: str, features: list[str], splits: list[str]) -> DataFrame:
    columns = ["id", "era", "data_type", "target", *features]
    return materialize(scan_panel(spark, root, columns=columns, splits=splits), "panel")


def known_rows(rows: DataFrame, first_era: str) -> DataFrame:
    """Rows with a target that was known when ``first_era`` began."""
    return training_rows(rows).where(era_number(F.col("era")) <= int(first_era) - KNOWN_AFTER)


def _fitted_on(rows: DataFrame) -> tuple[str, int]:
    """The last era and the number of ``rows``."""
    return tuple(rows.agg(F.max("era"), F.count(F.lit(1))).first())


def walk_forward_backtest(spark: SparkSession, root: str, eras_a_block: int = ERAS_A_YEAR) -> DataFrame:
    """What yearly retraining would have scored in every validation era.

    Each block of eras is predicted by a model fitted on all targets that were known when it began, so
    later blocks have more to learn from. One row per era: ``era, last_train_era, n_train, score, n_rows``.
    """
    features = read_feature_set(spark, root, "small")
    rows = _rows(spark, root, features, ["train", "validation"])
    validation = rows.where("data_type = 'validation'")
    eras = sorted(r.era for r in validation.select("era").distinct().collect())  # a calendar, 52 a year
    predicted = []
    for start in range(0, len(eras), eras_a_block):
        block = eras[start:start + eras_a_block]
        known = known_rows(rows, block[0])
        last_era, n_train = _fitted_on(known)
        model = train_gbt(known, features, MANAGED)
        held_out = validation.where(F.col("era").between(block[0], block[-1]))
        predicted.append(predict(held_out, model, ["era", "target"]).withColumns(
            {"last_train_era": F.lit(last_era), "n_train": F.lit(n_train).cast("long")}))
    scored = materialize(reduce(DataFrame.unionByName, predicted))
    return era_correlation(scored, ["era", "last_train_era", "n_train"], "prediction").select(
        "era", "last_train_era", "n_train", "score", "n_rows")


def current_model_live_scoring(spark: SparkSession, root: str, registry: str | None = None,
                               out: str | None = None) -> DataFrame:
    """Deploy two models in turn and score the newest live round with the one deployed last.

    The first is fitted on every fourth training era, the second on all. The scoring step is given only
    the registry. Predictions are also stored as CSV under their round.
    """
    registry = registry or scratch_path(spark, "registry")
    train = materialize(scan_panel(spark, root, splits=["train"]), "panel")
    features = select_features(train, exclude=PANEL_KEYS).columns
    for name, rows in (("first", downsample_eras(train)), ("second", train)):
        deploy_model(spark, train_gbt(rows, features, MANAGED), registry, name)
    scored = materialize(score_live(read_table(spark, root, LIVE_ROWS), registry))
    write_round_predictions(scored, out or scratch_path(spark, "live-predictions"))
    return scored


def retrain_and_promote(spark: SparkSession, root: str, registry: str | None = None) -> DataFrame:
    """Retrain with the targets known since, and deploy the new model unless a statistic degrades.

    Both models are scored on the latest year of eras that have targets, which neither has seen. One row
    per model and metric, with what it was fitted on, its statistics and whether the new one was promoted.
    """
    registry = registry or scratch_path(spark, "registry")
    features = read_feature_set(spark, root, "small")
    rows = _rows(spark, root, features, ["train", "validation"])
    resolved = rows.where("data_type = 'validation' AND target IS NOT NULL").select("era").distinct()
    latest = sorted(r.era for r in resolved.collect())[-ERAS_A_YEAR:]
    check = rows.where("data_type = 'validation'").where(F.col("era").isin(latest))
    known = known_rows(rows, latest[0])
    fitted, predicted = {}, []
    for name, chosen in (("deployed", known.where("data_type = 'train'")), ("retrained", known)):
        model = train_gbt(chosen, features, MANAGED)
        fitted[name] = *_fitted_on(chosen), store_model(model, registry)
        predicted.append(predict(check, model).withColumn("model", F.lit(name)))
    make_current(spark, registry, "deployed", fitted["deployed"][2])

    scored = materialize(reduce(DataFrame.unionByName, predicted).join(read_meta_model(spark, root), "id", "left"))
    complete = scored.dropna(subset=["prediction", "target", "meta_model", *features])
    scores = metric_scores(era_correlation(scored, ["model", "era"], "prediction"), era_contribution(complete, ["model", "era"]))
    shared = F.count("score").over(Window.partitionBy("metric", "era")) == 2
    scores = materialize(scores.withColumn("_both", shared).where("_both"))
    report = materialize(score_summary(scores, ["model", "metric"]))
    of = lambda name: report.where(F.col("model") == name)
    degraded = degradation_check(of("deployed"), of("retrained"), ["metric"]).where("degraded").count()
    if not degraded:
        make_current(spark, registry, "retrained", fitted["retrained"][2])
    facts = spark.createDataFrame([(name, era, n) for name, (era, n, _) in fitted.items()],
                                  "model string, last_train_era string, n_train long")
    return report.join(facts, "model").select(
        "model", "metric", "last_train_era", "n_train", "mean", "std", "sharpe", "max_drawdown",
        F.lit(not degraded).alias("promoted"))


def offset_ensemble(spark: SparkSession, root: str, stride: int = 4, out: str | None = None) -> DataFrame:
    """Predict with the mean of ``stride`` models, each fitted on every ``stride``-th training era.

    Together they use all eras, and no fit holds more than its share of the rows. Returns every model's
    prediction of each validation and test row beside their mean; the models are stored under ``out``.
    """
    out = out or scratch_path(spark, "offset-ensemble")
    features = read_feature_set(spark, root, "small")
    train = _rows(spark, root, features, ["train"])
    train = train.join(sized_broadcast(era_positions(train).select("era", "era_position")), "era")
    scored = scan_panel(spark, root, columns=["id", "era", "data_type", *features], splits=["validation", "test"])
    names = [f"model_{k}" for k in range(stride)]
    for k, name in enumerate(names):
        model = train_gbt(train.where(F.col("era_position") % stride == k), features, MANAGED)
        save_model(model, f"{out}/{name}")
        scored = predict(scored, model).withColumnRenamed("prediction", name)
    mean = sum(F.col(name) for name in names) / stride
    return scored.select("id", "era", "data_type", *names, mean.alias("prediction"))


def training_data_tradeoff(spark: SparkSession, root: str, feature_sets: Sequence[str] = ("small", "medium", "all"),
                           strides: Sequence[int] = (1, 4)) -> DataFrame:
    """What fewer training eras and fewer features cost in accuracy.

    One model per feature set and stride, all scored on the validation eras whose targets don't overlap
    those of training. One row each, with the size of its training data and the statistics of its scores.
    """
    sets = {name: read_feature_set(spark, root, name) for name in feature_sets}
    rows = _rows(spark, root, sorted(set().union(*sets.values())), ["train", "validation"])
    train = rows.where("data_type = 'train'")
    last = int(train.agg(F.max("era")).first()[0])
    held_out = rows.where("data_type = 'validation'").where(era_number(F.col("era")) >= last + KNOWN_AFTER)
    kept = {stride: training_rows(downsample_eras(train, stride) if stride > 1 else train) for stride in strides}
    sizes = {stride: kept[stride].agg(F.count_distinct("era"), F.count(F.lit(1))).first() for stride in strides}
    choices = [(name, stride) for stride in strides for name in sets]
    models = at_once(spark, lambda choice: train_gbt(kept[choice[1]], sets[choice[0]], MANAGED), choices)
    predicted = [predict(held_out, model, ["era", "target"]).withColumns(
        {"feature_set": F.lit(name), "stride": F.lit(stride)}) for (name, stride), model in zip(choices, models)]
    facts = [(name, stride, len(sets[name]), *sizes[stride]) for name, stride in choices]
    keys = ["feature_set", "stride"]
    scores = era_correlation(materialize(reduce(DataFrame.unionByName, predicted)), [*keys, "era"], "prediction")
    facts = spark.createDataFrame(facts, "feature_set string, stride int, n_features int, n_train_eras long, n_train_rows long")
    return facts.join(score_summary(scores, keys), keys, "left").select(
        *facts.columns, "mean", "std", "sharpe", F.coalesce("n_eras", F.lit(0)).alias("n_eras"))
