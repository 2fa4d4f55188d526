"""Joins that keep hot keys spread.  All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeload.operators.sizing import join_dimension


def test_hot_keys_stay_spread_and_no_row_is_lost(spark):
    # Key 1 has half of the rows, some have none, and some have a key without a match.
    facts = spark.range(0, 4000, 1, 8).select(
        "id", F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 7 != 0, F.col("id") % 900).cast("long").alias("key")
    )
    dimension = spark.range(0, 800).select(F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name"))
    expected = {(i, k): None if k is None or k >= 800 else f"n{k}" for i, k in facts.collect()}
    for limit in (1 << 20, 0):
        joined = join_dimension(facts, dimension, "key", 16, limit)
        rows = joined.select("id", "key", "name", F.spark_partition_id().alias("task")).collect()
        assert len(rows) == 4000 and {(r["id"], r["key"]): r["name"] for r in rows} == expected
        assert len({r["task"] for r in rows if r["key"] == 1}) == 8
