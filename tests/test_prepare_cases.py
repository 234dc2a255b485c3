"""Striding and embargo on hand-sized era lists."""

import pytest
from pyspark.sql import functions as F

from erawise.functions.eras import shift_era
from erawise.operators.prepare import (
    downsample_eras, embargo_eras, era_positions, exclude_eras, stride_and_embargo)
from erawise.sources.tables import unique_panel_rows


def _eras(spark, split, numbers):
    return [(f"{split[0]}{n}", f"{n:04d}", split) for n in numbers]


def test_stride_by_position_not_number(spark):
    rows = _eras(spark, "validation", [1, 2, 4, 7, 8, 9, 12, 13, 20])
    df = spark.createDataFrame(rows, "id string, era string, data_type string")
    kept = sorted(r.era for r in downsample_eras(df, 4).collect())
    assert kept == ["0001", "0008", "0020"]


@pytest.mark.parametrize("train,valid,strides,offset,kept", [
    (range(1, 11), range(11, 27), (4, 4), 0, [15, 19, 23]),
    (range(1, 13), range(13, 29), (4, 4), 0, [13, 17, 21, 25]),
    (range(1, 13), range(13, 29), (1, 4), 0, [17, 21, 25]),
    (range(1, 11), range(11, 17), (1, 1), 0, [14, 15, 16]),
    (range(1, 11), range(11, 17), (1, 1), 1, [15, 16]),
])
def test_embargo_cases(spark, train, valid, strides, offset, kept):
    rows = _eras(spark, "train", train) + _eras(spark, "validation", valid)
    df = spark.createDataFrame(rows, "id string, era string, data_type string")
    t = df.where("data_type = 'train'")
    v = df.where("data_type = 'validation'")
    t = downsample_eras(t, strides[0]) if strides[0] > 1 else t
    v = downsample_eras(v, strides[1]) if strides[1] > 1 else v
    got = sorted(int(r.era) for r in embargo_eras(v, t, 4, offset).collect())
    assert got == kept
    if strides[0] == strides[1]:
        eras = stride_and_embargo(era_positions(df, ["data_type"]), strides[0], 4, offset)
        table = sorted(int(r.era) for r in eras.where("data_type = 'validation'").collect())
        assert table == kept


def test_anti_join_keeps_null_eras(spark):
    df = spark.createDataFrame([("a", "0001"), ("b", None)], "id string, era string")
    eras = spark.createDataFrame([("0001",)], "era string")
    assert [r.id for r in exclude_eras(df, eras).collect()] == ["b"]


def test_shift_era_pads_and_never_truncates(spark):
    df = spark.createDataFrame([("0361",), ("9999",), ("x",)], "era string")
    got = [r.e for r in df.select(shift_era(F.col("era"), 3).alias("e")).collect()]
    assert got == ["0364", "10002", None]


def test_coerce_columns(spark):
    from erawise.operators.uploads import coerce_columns

    df = spark.createDataFrame([("a", " 2 ", "x")], "id string, v string, w string")
    assert coerce_columns(df, ["v", "w"]).first() == ("a", 2.0, None)


@pytest.mark.parametrize("resolve", [unique_panel_rows])
def test_rows_are_dealt_by_key_before_they_are_compared(spark, resolve):
    rows = spark.range(6).selectExpr("cast(id % 3 as string) id", "id % 3 round", "id landed_at", "'x' feature_a")
    found = resolve(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]
    assert {r.id for r in found.collect()} == {"0", "1", "2"}
