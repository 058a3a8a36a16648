"""Small lookup tables that the planner can size."""

from tarmac.operators.lookup import landed_lookup
from tests.conftest import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_table_is_broadcast_with_the_same_rows(spark):
    big = spark.range(1000).selectExpr("id", "CAST(id % 24 AS INT) AS hour")
    means = big.groupBy("hour").agg({"id": "avg"})
    small = landed_lookup(means)
    assert rows_of(small) == rows_of(means)
    joined = big.join(small, "hour", "left")
    assert "BroadcastHashJoin" in _plan(joined)
    assert joined.count() == 1000


def test_large_table_is_not_broadcast(spark):
    keys = spark.range(2_000_000).selectExpr("id", "xxhash64(id) AS value")
    assert "SortMergeJoin" in _plan(spark.range(10**8).join(landed_lookup(keys), "id"))


def test_empty_table(spark):
    assert landed_lookup(spark.range(0).selectExpr("CAST(id AS INT) AS hour")).count() == 0
