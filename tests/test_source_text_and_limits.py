"""SQL text for sources, declared decimals, previews, error texts and repeated imports."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeload.operators import constraints, landed
from lakeload.operators.changes import apply_changes
from lakeload.plans import jobs
from lakeload.sources import catalog, delimited, storage
from lakeload.spec import ColumnSpec, TableSpec, TextFormat, specs_from_rows


def column(name: str, lake_type: str, source_type: str | None = None) -> dict:
    """Declaration of a plain column of table t."""
    return dict(table_name="t", position=1, column_name=name, source_type=source_type or lake_type, lake_type=lake_type,
                nullable=True, max_length=None, constraint_kind=None, ref_table=None, ref_column=None)


def test_decimals_are_held_to_their_declared_size(spark):
    row = column("amount", "DECIMAL(6,2)")
    amounts = spark.createDataFrame([(Decimal(a),) for a in ("9999.99", "-10000.00", "10000.00")], "amount decimal(12,2)")
    assert constraints.check_domains({"t": amounts}, specs_from_rows([row])).first()["bad_values"] == 2


def test_preview_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "table_name string, file_path string, line_no long, line string")
    assert landed.preview_landed(empty).collect() == []


def test_import_continues_after_a_crash_at_any_step(spark, scratch_dir):
    rows = spark.range(1, 51).select("id", F.lit("x").alias("v"))
    first = rows.where("id <= 20")
    assert jobs.incremental_import(spark, first, scratch_dir, "id") == 20
    # An interrupted write leaves a folder without a commit marker.
    rows.select("v").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).text(f"{storage.new_version_path(scratch_dir + '/data')}_through_50")
    assert jobs.last_imported(spark, scratch_dir) == 20
    assert jobs.incremental_import(spark, rows, scratch_dir, "id") == 50
    assert jobs.incremental_import(spark, rows, scratch_dir, "id") == 50
    committed = [p for p, ok in storage.versions(spark, f"{scratch_dir}/data") if ok]
    assert len(committed) == 2 and spark.read.text(committed).count() == 50


def test_imported_batches_are_one_table(spark, scratch_dir):
    spec = specs_from_rows([column("id", "INT"), column("v", "STRING")])["t"]
    rows = spark.range(1, 51).select("id", F.lit("a,b").alias("v"))
    database = f"lake_{uuid.uuid4().hex[:8]}"
    assert jobs.imported_table(spark, scratch_dir, spec, database).count() == 0
    for last in (20, 50):
        jobs.incremental_import(spark, rows.where(F.col("id") <= last), scratch_dir, "id")
        jobs.imported_table(spark, scratch_dir, spec, database)
        found = spark.sql(f"SELECT count(DISTINCT id), count(*), max(v) FROM {database}.t").first()
        assert tuple(found) == (last, last, "a,b")


@pytest.mark.parametrize("other", ["\\D", ""])
def test_separate_null_tokens_read_back(spark, scratch_dir, other):
    fmt = TextFormat(null_string="\\N", null_non_string=other)
    # Made-up rows whose texts look like the tokens.
    texts = [(1, None), (None, "\\N"), (3, "\\D"), (4, "NULL"), (5, ""), (None, ""), (None, None)]
    rows = spark.createDataFrame(texts, "id int, v string")
    root, database = f"{scratch_dir}/t", f"lake_{uuid.uuid4().hex[:8]}"
    written = delimited.snapshot_overwrite(rows, root, fmt)
    expected = sorted(map(tuple, rows.collect()), key=str)
    for back in (
        delimited.delimited_scan(spark, written.path, rows.schema, fmt),
        catalog.external_table(spark, database, "t", rows.schema, root, fmt),
    ):
        assert sorted(map(tuple, back.collect()), key=str) == expected


@pytest.mark.parametrize("token", ["NULL", "", "\\\\", "\\", "a,\\N"])
def test_null_tokens_that_text_could_equal_are_refused(token):
    with pytest.raises(ValueError, match="NULL token"):
        TextFormat(null_string=token)
    TextFormat(null_string=token, mode="plain")


@pytest.mark.parametrize("token", ["0", "2024-01-01", ","])
def test_null_tokens_that_other_values_could_equal_are_refused(token):
    with pytest.raises(ValueError, match="NULL token"):
        TextFormat(null_non_string=token)


def test_dates_kept_as_text_take_the_token_of_dates(spark, scratch_dir):
    spec = TableSpec("t", (ColumnSpec("day", "DATE", "STRING"), ColumnSpec("note", "VARCHAR(9)", "STRING")))
    fmt = TextFormat(null_non_string="")
    # Made-up rows.
    rows = spark.sql("SELECT * FROM VALUES (DATE '2024-02-29', ''), (NULL, 'a,b'), (NULL, NULL) AS t(day, note)")
    root, database = f"{scratch_dir}/t", f"lake_{uuid.uuid4().hex[:8]}"
    delimited.snapshot_overwrite(rows, root, fmt)
    back = catalog.external_table(spark, database, "t", spec.lake_schema(), root, fmt, line_column="line")
    assert sorted(map(tuple, back.collect()), key=str) == [
        ("2024-02-29", "", "2024-02-29,"), (None, "a,b", ",a\\,b"), (None, None, ",\\N")
    ]
    with pytest.raises(ValueError, match="another format"):
        catalog.external_table(spark, database, "t", spec.lake_schema(), root, TextFormat())


def test_a_small_feed_leaves_the_snapshot_unshuffled(spark):
    image = "shopper_id long, sold_at timestamp_ntz, total_amount decimal(10,2)"
    snapshot = spark.range(1000).selectExpr("id receipt_id", "1L shopper_id", "timestamp_ntz'2024-01-01' sold_at", "1.00 total_amount")
    changes = spark.createDataFrame(
        [(1, 5, "D", None, None, None), (2, 7, "U", 9, None, None)], f"change_id long, receipt_id long, op string, {image}"
    ).withColumn("committed_at", F.expr("timestamp_ntz'2025-01-01'"))
    merged = apply_changes(snapshot, changes)
    assert merged.count() == 999 and merged.where("receipt_id = 7").first()["shopper_id"] == 9
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
