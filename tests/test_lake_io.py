"""Snapshots, registration, JDBC extraction and migration behaviour."""

from __future__ import annotations

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from lakeload.sources import catalog, delimited, storage
from lakeload.spec import ESCAPED, PLAIN

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
    ]
)


def _rows(spark, n, tag):
    return spark.createDataFrame(
        [(i, f"{tag}{i}", Decimal(i)) for i in range(n)] + [(None, None, None), (n, "a,b\\c", None)],
        SCHEMA,
    )


def test_failed_write_keeps_previous_snapshot(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    first = delimited.snapshot_overwrite(_rows(spark, 5, "old"), root, ESCAPED)
    bad = _rows(spark, 5, "new").withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        delimited.snapshot_overwrite(bad, root, ESCAPED)
    assert storage.current_version(spark, root) == first.path
    back = delimited.delimited_scan(spark, delimited.current_snapshot(spark, root), SCHEMA, ESCAPED)
    assert sorted(r["label"] or "" for r in back.collect()) == sorted(["", "a,b\\c"] + [f"old{i}" for i in range(5)])


def test_rerun_replaces_and_never_duplicates(spark, scratch_dir):
    root = f"{scratch_dir}/t"
    db = "lake_" + uuid.uuid4().hex[:8]
    delimited.snapshot_overwrite(_rows(spark, 5, "a"), root, ESCAPED)
    table = catalog.external_table(spark, db, "t", SCHEMA, root, ESCAPED)
    assert table.count() == 7
    delimited.snapshot_overwrite(_rows(spark, 3, "b"), root, ESCAPED)
    table = catalog.external_table(spark, db, "t", SCHEMA, root, ESCAPED)
    assert sorted(r["label"] or "" for r in table.collect()) == sorted(["", "a,b\\c", "b0", "b1", "b2"])


def test_registration_conflicts_raise(spark, scratch_dir):
    db = "lake_" + uuid.uuid4().hex[:8]
    delimited.snapshot_overwrite(_rows(spark, 2, "a"), f"{scratch_dir}/one", ESCAPED)
    delimited.snapshot_overwrite(_rows(spark, 2, "a"), f"{scratch_dir}/two", ESCAPED)
    catalog.external_table(spark, db, "t", SCHEMA, f"{scratch_dir}/one", ESCAPED)
    with pytest.raises(ValueError):
        catalog.external_table(spark, db, "t", SCHEMA, f"{scratch_dir}/two", ESCAPED)
    other = T.StructType(SCHEMA.fields[:2])
    with pytest.raises(ValueError):
        catalog.external_table(spark, db, "t", other, f"{scratch_dir}/one", ESCAPED)


def test_registration_finds_roots_that_spark_hides(spark, scratch_dir):
    db = f"lake_{uuid.uuid4().hex[:8]}"
    # A made-up folder name with a word that makes Spark hide a property's value.
    root = f"{scratch_dir}/password_resets"
    for _ in range(2):
        delimited.snapshot_overwrite(spark.range(3).select("id", F.lit("x").alias("name")), root, ESCAPED)
        assert catalog.external_table(spark, db, "t", SCHEMA, root, ESCAPED).count() == 3
    delimited.snapshot_overwrite(spark.range(3).select("id", F.lit("x").alias("name")), f"{root}_2", ESCAPED)
    with pytest.raises(ValueError):
        catalog.external_table(spark, db, "t", SCHEMA, f"{root}_2", ESCAPED)


def test_registered_view_matches_column_reader(spark, scratch_dir):
    # Made-up landed lines covering the reader's odd cases.
    lines = ["1,,1.005", "2,\\N,\\N", "3,a,b,9.99", "4,short", "x,bad,1", "6,a\\,b,2", "", "10,tail\\", "11,\\\\N,3"]
    folder = f"{scratch_dir}/lines"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    db = "lake_" + uuid.uuid4().hex[:8]
    view = catalog.external_table(spark, db, "t", SCHEMA, folder, PLAIN, versioned=False)
    direct = delimited.delimited_scan(spark, folder, SCHEMA, PLAIN)
    assert sorted(map(tuple, view.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_compressed_snapshot_reads_back(spark, scratch_dir):
    from lakeload.spec import TextFormat

    fmt = TextFormat(compression="bzip2")
    written = delimited.snapshot_overwrite(_rows(spark, 50, "z"), f"{scratch_dir}/c", fmt)
    back = delimited.delimited_scan(spark, written.path, SCHEMA, fmt)
    assert written.rows == 52 and back.count() == 52
    db = "lake_" + uuid.uuid4().hex[:8]
    table = catalog.external_table(spark, db, "c", SCHEMA, f"{scratch_dir}/c", fmt)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(map(tuple, back.collect()), key=repr)


def test_month_partitions_prune_on_read(spark, scratch_dir):
    import datetime as dt

    rows = [(i, dt.datetime(2024, 1 + i % 3, 1 + i % 27), Decimal(i)) for i in range(90)] + [(999, None, None)]
    receipts = spark.createDataFrame(rows, "receipt_id long, sold_at timestamp_ntz, total_amount decimal(10,2)")
    staged = receipts.withColumn("sale_month", F.date_format("sold_at", "yyyy-MM"))
    path = delimited.partitioned_snapshot(staged, f"{scratch_dir}/m", "sale_month", "receipt_id", ESCAPED)
    back = spark.read.schema("value string, sale_month string").text(path)
    counts = {r[0]: r[1] for r in back.groupBy("sale_month").count().collect()}
    assert counts == {"2024-01": 30, "2024-02": 30, "2024-03": 30, None: 1}
    one = back.where(F.col("sale_month") == "2024-02")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan and one.count() == 30


def test_inventory_advises_expiry(spark, scratch_dir):
    db = "lake_" + uuid.uuid4().hex[:8]
    root = f"{scratch_dir}/t"
    old = delimited.snapshot_overwrite(_rows(spark, 3, "a"), root, ESCAPED)
    new = delimited.snapshot_overwrite(_rows(spark, 3, "b"), root, ESCAPED)
    catalog.external_table(spark, db, "t", SCHEMA, root, ESCAPED)
    partial = storage.new_version_path(root)
    spark.range(3).selectExpr("'junk' AS value").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).text(partial)
    in_use = {catalog.registered_location(spark, db, "t")}
    rows = {r["version"]: r for r in storage.inventory(spark, {"t": root}, keep=1, in_use=in_use).collect()}
    name = lambda p: p.rsplit("/", 1)[-1]
    assert rows[name(new.path)]["current"] and not rows[name(new.path)]["expire"]
    assert rows[name(new.path)]["registered"]
    assert rows[name(old.path)]["expire"] and not rows[name(old.path)]["current"]
    assert rows[name(partial)]["expire"] and not rows[name(partial)]["committed"]
    assert storage.exists(spark, old.path)  # advice only: nothing was removed
