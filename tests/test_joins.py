"""Lookup joins choose their strategy by measured size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tokoshield.operators.joins import join_few, keys_missing, keys_present, lookup_join


@pytest.mark.parametrize("threshold, broadcast", [("10m", True), ("-1", False)])
def test_strategy_follows_the_measured_size(spark, threshold, broadcast):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        big = spark.range(10_000).withColumnRenamed("id", "k")
        small = spark.range(50).withColumnRenamed("id", "k")
        joined = lookup_join(big, small, "k")
        assert joined.count() == 10_000
        assert ("BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()) == broadcast
        assert sorted(r.k for r in keys_present(big, small, "k").collect()) == list(range(50))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_few_rows_join_without_a_shuffle(spark, monkeypatch):
    big, table = spark.range(2_000).withColumnRenamed("id", "k"), spark.range(1_990).withColumnRenamed("id", "k")
    missing = keys_missing(table, big.union(big).union(spark.createDataFrame([(None,)], "k long")), "k")
    assert sorted(r.k for r in missing.collect()) == list(range(1_990, 2_000))
    few = missing.select(F.col("k").alias("other"))
    for most, shuffled in ((10, False), (9, True)):
        monkeypatch.setattr("tokoshield.operators.joins.FEW_ROWS", most)
        joined = join_few(big, few, F.col("k") == F.col("other"), 10)
        assert joined.count() == 2_000 and joined.filter("other IS NOT NULL").count() == 10
        assert joined._jdf.queryExecution().sparkPlan().toString().startswith("SortMergeJoin" if shuffled else "BroadcastHashJoin")
