"""Size-checked key joins: the same rows whether the key table is broadcast or shuffled."""

import pytest

from erawise.operators.keys import dealt, join_keys, sized_broadcast


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("max_rows", [1, 100])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_join_keys_same_rows_either_way(spark, how, max_rows):
    rows = spark.createDataFrame(
        [("a", "0001"), ("b", "0002"), ("c", "0002"), ("d", None), ("e", "0003")],
        "id string, era string")
    keys = spark.createDataFrame([("0002",), ("0002",), ("0003",), (None,)], "era string")
    got = sorted(r.id for r in join_keys(rows, keys, ["era"], how, max_rows).collect())
    # NULL eras never match, so the anti join keeps them and the semi join drops them.
    assert got == (["b", "c", "e"] if how == "left_semi" else ["a", "d"])


def test_broadcast_only_within_bound(spark):
    rows = spark.range(1000).selectExpr("id", "id % 10 AS k")
    small = spark.range(5).selectExpr("id AS k")
    joined = rows.join(sized_broadcast(small, max_rows=5), "k", "left_semi")
    assert "BroadcastHashJoin" in _plan(joined)
    assert joined.count() == 500
    assert sized_broadcast(small, max_rows=4) is small


def test_dealt_rows_get_partitions_by_their_number(spark):
    rows = spark.range(3000).selectExpr("id % 1000 as id")
    found = dealt(rows, ["id"], rows_a_task=100).distinct()
    assert found.rdd.getNumPartitions() == 30 and found.count() == 1000
    assert dealt(rows, ["id"]).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
