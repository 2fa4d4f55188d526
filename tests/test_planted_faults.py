"""Every check finds a fault planted in small made-up tables.

An empty result on clean data proves nothing, so each check gets input
with one known defect and must report exactly it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from lakeload.operators import constraints, reconcile
from lakeload.sources.delimited import render_lines
from lakeload.spec import PLAIN, specs_from_rows


def _specs():
    rows = [
        dict(table_name="parent", position=1, column_name="pid", source_type="INT", lake_type="INT",
             nullable=False, max_length=None, constraint_kind="primary", ref_table=None, ref_column=None),
        dict(table_name="parent", position=2, column_name="name", source_type="VARCHAR(5)", lake_type="STRING",
             nullable=False, max_length=5, constraint_kind="unique", ref_table=None, ref_column=None),
        dict(table_name="child", position=1, column_name="cid", source_type="INT", lake_type="INT",
             nullable=False, max_length=None, constraint_kind="primary", ref_table=None, ref_column=None),
        dict(table_name="child", position=2, column_name="pid", source_type="INT", lake_type="INT",
             nullable=True, max_length=None, constraint_kind="foreign", ref_table="parent", ref_column="pid"),
        dict(table_name="child", position=3, column_name="amount", source_type="DECIMAL(12,2)",
             lake_type="DECIMAL(12,2)", nullable=False, max_length=None, constraint_kind=None,
             ref_table=None, ref_column=None),
        dict(table_name="child", position=4, column_name="day", source_type="DATE", lake_type="STRING",
             nullable=True, max_length=None, constraint_kind=None, ref_table=None, ref_column=None),
    ]
    return specs_from_rows(rows)


def _tables(spark):
    # Made-up rows: parent 2 repeats key 1, "Éva"/"eva" collide, "toolong" breaks VARCHAR(5);
    # child 12 refers to missing parent 9, has a NULL amount, an oversized amount and year 999.
    parent = spark.createDataFrame(
        [(1, "ann"), (1, "bob"), (3, "Éva"), (4, "eva"), (5, "toolong"), (None, "x")], "pid long, name string"
    )
    child = spark.createDataFrame(
        [
            (10, 1, Decimal("5.00"), dt.date(2020, 1, 1)),
            (11, None, Decimal("10000000000.00"), dt.date(999, 1, 1)),
            (12, 9, None, None),
        ],
        "cid long, pid long, amount decimal(14,2), day date",
    )
    return {"parent": parent, "child": child}


def test_primary_key(spark):
    got = {tuple(r) for r in constraints.check_primary_key(_tables(spark)["parent"], ["pid"]).collect()}
    assert got == {(1, 2), (None, 1)}


def test_unique_blind_to_case_and_accents(spark):
    got = [tuple(r) for r in constraints.check_unique(_tables(spark)["parent"], "name", "pid").collect()]
    assert got == [("eva", 2, [3, 4])]


def test_not_null(spark):
    got = {(r[0], r[1]): r[2] for r in constraints.check_not_null(_tables(spark), _specs()).collect()}
    assert got[("child", "amount")] == 1 and got[("parent", "pid")] == 1
    assert got[("parent", "name")] == 0 and ("child", "pid") not in got


def test_foreign_key(spark):
    got = [tuple(r) for r in constraints.check_foreign_keys(_tables(spark), _specs()).collect()]
    assert got == [("child", "pid", 12, 9)]


def test_domains(spark):
    got = {(r[0], r[1]): r[3] for r in constraints.check_domains(_tables(spark), _specs()).collect()}
    assert got[("parent", "name")] == 1
    assert got[("child", "amount")] == 1
    assert got[("child", "day")] == 1
    assert got[("parent", "pid")] == 0


def test_constraint_report(spark):
    got = {(r[0], r[1], r[2]): r[3] for r in constraints.constraint_report(_tables(spark), _specs()).collect()}
    assert got[("parent", "pid", "primary_key")] == 3
    assert got[("parent", "name", "unique")] == 2
    assert got[("child", "pid", "foreign_key")] == 1
    assert got[("child", "amount", "not_null")] == 1


def test_reconciliation_finds_damaged_copy(spark):
    child = _tables(spark)["child"]
    expected = render_lines(child, PLAIN)
    lines = [r["line"] for r in expected.collect()]
    # The copy loses one line, repeats one, damages one and gains a blank line.
    damaged = [lines[0], lines[0], lines[2] + "x", ""]
    landed = spark.createDataFrame([("child", x) for x in damaged], "table_name string, line string")
    counts = reconcile.reconcile_counts({"child": child}, landed).first()
    assert (counts["source_rows"], counts["landed_lines"], counts["difference"]) == (3, 4, 1)
    sums = reconcile.reconcile_checksums({"child": child}, landed).first()
    assert sums["same"] is False
    rows = {(r["side"], r["line"]): r["copies"] for r in reconcile.reconcile_rows(expected, landed).collect()}
    assert rows == {
        ("extra", lines[0]): 1,
        ("missing", lines[1]): 1,
        ("missing", lines[2]): 1,
        ("extra", lines[2] + "x"): 1,
        ("extra", ""): 1,
    }


def test_audit_structure_finds_bad_lines(spark):
    specs = {"child": _specs()["child"]}
    landed = spark.createDataFrame(
        [("child", "10,1,5.00,2020-01-01"), ("child", "x,1,5.00,\\N"), ("child", "12,9,n/a"), ("child", "")],
        "table_name string, line string",
    )
    got = {(r[1]): (r[2], r[3]) for r in reconcile.audit_structure(landed, specs).collect()}
    # The blank line has one empty field at an integer position: a bad value.
    assert got == {4: (2, 1), 3: (1, 1), 1: (1, 1)}


def test_no_row_at_a_time_python_and_no_shuffle_when_landing(spark):
    child = _tables(spark)["child"]
    plan = render_lines(child, PLAIN)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    typed = reconcile.audit_structure(
        spark.createDataFrame([("child", "1,2,3,4")], "table_name string, line string"), {"child": _specs()["child"]}
    )
    assert "EvalPython" not in typed._jdf.queryExecution().executedPlan().toString()
