"""Consecutive keys and ntile buckets against brute-force numbering."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeload.operators.keys import assign_surrogate_keys, ntile_by_position


def _rows():
    rnd = random.Random(5)
    rows = []
    # A hot leading value holds a third of the rows, as a skewed key would.
    for i in range(900):
        lead = 1 if i % 3 == 0 else rnd.randint(2, 60)
        rows.append((i, lead, rnd.randint(-5, 5)))
    rows.append((5000, None, 0))  # a NULL in the leading column
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_are_positions_whatever_the_partitioning(spark, partitions):
    df = spark.createDataFrame(_rows(), "id long, lead long, other int").repartition(partitions)
    got = {
        r["id"]: r["k"]
        for r in assign_surrogate_keys(df, "k", ["lead", "other", "id"]).collect()
    }
    ordered = sorted(_rows(), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(ordered)}
    assert got == want


def test_keys_start_after_offset(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "id long")
    got = sorted(r["k"] for r in assign_surrogate_keys(df, "k", ["id"], start=101).collect())
    assert got == list(range(101, 111))


@pytest.mark.parametrize("n", [1, 4, 5, 6, 23, 100])
def test_ntile_by_position_matches_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    got = df.select("pos", ntile_by_position(F.col("pos"), F.lit(n), 5).alias("b"))
    want = df.select("pos", F.ntile(5).over(Window.orderBy("pos")).alias("b"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_next_in_order_matches_window_lead_with_hot_group(spark):
    rnd = random.Random(11)
    # One group holds a third of the rows; order ties are broken by id.
    rows = [(i, 1 if i % 3 == 0 else rnd.randint(2, 40), rnd.randint(0, 20)) for i in range(600)]
    rows += [(1000, None, 1), (1001, None, 2)]
    df = spark.createDataFrame(rows, "id long, g long, t int").repartition(7)
    from lakeload.operators.keys import next_in_order

    got = next_in_order(df, "g", ["t", "id"], ["t", "id"])
    want = df.select(
        "id", "g", "t",
        F.lead("t").over(Window.partitionBy("g").orderBy("t", "id")).alias("next_t"),
        F.lead("id").over(Window.partitionBy("g").orderBy("t", "id")).alias("next_id"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_table_load_creates_and_numbers_after_largest_key(spark, scratch_dir):
    import uuid

    from lakeload.operators.keys import table_load
    from lakeload.spec import specs_from_rows

    spec = specs_from_rows(
        [
            dict(table_name="t", position=1, column_name="id", source_type="INT", lake_type="INT", nullable=False,
                 max_length=None, constraint_kind="primary", ref_table=None, ref_column=None),
            dict(table_name="t", position=2, column_name="label", source_type="VARCHAR(9)", lake_type="STRING",
                 nullable=True, max_length=9, constraint_kind=None, ref_table=None, ref_column=None),
        ]
    )["t"]
    target = f"default.t_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([("b", 2), ("a", 1), (None, 3)], "label string, seq int")
    out = table_load(spark, first, target, spec, f"{scratch_dir}/t", ["seq"])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "a"), (2, "b"), (3, None)], key=repr)
    second = spark.createDataFrame([("d", 9), ("c", 5)], "label string, seq int")
    out = table_load(spark, second, target, spec, f"{scratch_dir}/t", ["seq"])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "a"), (2, "b"), (3, None), (4, "c"), (5, "d")], key=repr
    )
    assert spark.table(target).schema["id"].dataType.simpleString() == "bigint"
