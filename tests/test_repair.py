"""Repairing a landed text copy.  All rows and damaged lines are made up for these tests."""

from __future__ import annotations

import os

from lakeload.operators import repair
from lakeload.sources import catalog
from lakeload.spec import ColumnSpec, TableSpec

SPEC = TableSpec("goods", (ColumnSpec("id", "INT", "INT", constraint="primary"), ColumnSpec("name", "TEXT", "STRING")))
ROWS = [(1, "a"), (2, "b, c"), (3, None), (4, "d\\e\n"), (5, "lost"), (6, "f"), (7, "")]
FILES = {
    "a/good": ["1,a", "7,"],
    "b/unescaped": ["2,b, c", "3,\\N", "3,\\N", "x6,f"],
    "b/repeated": ["6,f", ""],
    "c/again": ["6,f"],
    "d/bad": ["9,unknown"],
}


def test_only_faulty_files_are_written_anew(spark, scratch_dir):
    for name, lines in FILES.items():
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/part.txt", "w") as file:
            file.write("".join(f"{line}\n" for line in lines))
    catalog.ensure_database(spark, "repair_test", f"{scratch_dir}/_database")
    files = {name: f"{scratch_dir}/{name}" for name in FILES}
    before = catalog.table_of_files(spark, "repair_test", "goods", SPEC.lake_schema(), files)
    assert before.count() == 10
    source = spark.createDataFrame(ROWS, "id long, name string")
    report = repair.repair_table(spark, source, SPEC, "repair_test", f"{scratch_dir}/repaired")
    assert {tuple(r)[1:] for r in report.collect()} == {
        ("a/good", 2, 0, 0), ("b/unescaped", 1, 3, 0), ("b/repeated", 0, 2, 0), ("c/again", 1, 0, 0), ("d/bad", 0, 1, 0),
        (None, 0, 0, 3),
    }
    repaired = sorted(map(tuple, spark.table("repair_test.goods").collect()))
    assert repaired == sorted((i, n and n.replace("\n", "")) for i, n in ROWS)
    folders = {r["file"]: r["folder"] for r in catalog.file_lines(spark, "repair_test", "goods").collect()}
    assert folders["a/good"].endswith("/a/good") and folders["c/again"].endswith("/c/again")
    assert "/repaired/" in folders["b/unescaped"] and "d/bad" not in folders
    # Whoever still reads the old files finds them unchanged.
    assert before.count() == 10

    again = repair.repair_table(spark, source, SPEC, "repair_test", f"{scratch_dir}/repaired").collect()
    assert all(r["removed_lines"] == r["added_lines"] == 0 for r in again) and len(os.listdir(f"{scratch_dir}/repaired")) == 1


def test_a_copy_without_files_is_filled(spark, scratch_dir):
    catalog.ensure_database(spark, "repair_empty", f"{scratch_dir}/_database")
    catalog.table_of_files(spark, "repair_empty", "goods", SPEC.lake_schema(), {})
    source = spark.createDataFrame(ROWS, "id long, name string")
    assert repair.repair_table(spark, source, SPEC, "repair_empty", f"{scratch_dir}/r").collect()[0]["added_lines"] == 7
    assert spark.table("repair_empty.goods").count() == 7
