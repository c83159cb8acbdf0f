"""A dimension side is broadcast only when its measured size allows."""

from __future__ import annotations

from feedhouse.operators.joins import join_small


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan(join_small(big, small, "k", limit=10))
        assert "BroadcastHashJoin" not in plan(join_small(big, small, "k", limit=9))
        assert join_small(big, small, "k", "inner", limit=9).count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
