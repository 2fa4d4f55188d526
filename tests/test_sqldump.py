"""Importing tables from SQL dump scripts, however their rows are laid out.

The scripts and all values are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from lakeload.sources import sqldump
from lakeload.spec import ColumnSpec, TableSpec

SPECS = {
    "people": TableSpec(
        "people",
        (
            ColumnSpec("id", "INT", "INT", constraint="primary"),
            ColumnSpec("name", "VARCHAR(50)", "STRING"),
            ColumnSpec("joined", "DATE", "STRING"),
        ),
    ),
    "items": TableSpec(
        "items",
        (
            ColumnSpec("id", "INT", "INT", constraint="primary"),
            ColumnSpec("price", "DECIMAL(10,2)", "DECIMAL(10,2)"),
            ColumnSpec("sold", "DATETIME", "STRING"),
        ),
    ),
}
NAMES = ["O'Hara", "a, (b); c", "back\\slash\\", 'INSERT INTO people VALUES (1, "x");', "-- no # comment /* here", "two\nlines\r", "", None, "é日"]
PEOPLE = [(i, n, dt.date(2024, 1, 1 + i % 28)) for i, n in enumerate(NAMES * 6, 1)]
ITEMS = [(i, Decimal(i) / 4 if i % 5 else None, dt.datetime(2024, 2, 3, 4, i % 60)) for i in range(1, 60)]


def _literal(value):
    if value is None:
        return "NULL"
    if isinstance(value, (int, Decimal)):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r")
    return f"'{text}'"


def _script(rng: random.Random) -> list[str]:
    """Lines of a script whose rows are spread at random over statements and lines."""

    def gap():
        return rng.choice(["", " ", "\n", "\n  ", " /* it's (a) comment; */ ", " -- don't, stop;\n", "\n/* over\n 'two, lines; */\n"])

    out = ["-- A dump; with 'quotes\nCREATE TABLE people (id INT, name VARCHAR(50), KEY (id, name)) COMMENT='a;b', ENGINE=x;\n"]
    for table, names, rows in (("people", "id, name, joined", PEOPLE), ("`items`", "`id`,`price`, `sold`", ITEMS)):
        left = list(rows)
        while left:
            count = rng.randint(1, 12)
            part, left = left[:count], left[count:]
            values = [f"({gap()}" + f"{gap()},{gap()}".join(map(_literal, row)) + f"{gap()})" for row in part]
            out.append(f"INSERT INTO {table} ({names}){gap()}VALUES{gap()}" + f"{gap()},{gap()}".join(values) + f"{gap()};")
            out.append(rng.choice(["\n", " ", "\nLOCK TABLES a WRITE, b READ;\n"]))
    return "".join(out).split("\n")


def _write(folder: str, lines: list[str], files: int, rng: random.Random) -> str:
    cuts = sorted(rng.sample(range(1, len(lines)), files - 1))
    os.makedirs(folder)
    for n, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(lines)])):
        with open(f"{folder}/dump-{n:03}.sql", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for line in lines[start:end]))
    return folder


def _imported(spark, folder, tag):
    return sqldump.import_dump(spark, f"{folder}/script", SPECS, f"{folder}/lake", f"dump_{tag}_{os.path.basename(folder)[-6:]}".lower())


@pytest.mark.parametrize("seed, files, split_bytes", [(2, 9, 134217728), (3, 1, 1500)])
def test_layout_does_not_matter(spark, scratch_dir, seed, files, split_bytes):
    rng = random.Random(seed)
    _write(f"{scratch_dir}/script", _script(rng), files, rng)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        tables = _imported(spark, scratch_dir, seed)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, tables["people"].collect())) == PEOPLE
    assert sorted(map(tuple, tables["items"].collect())) == ITEMS


def test_cores_may_come_while_a_script_is_read(spark, scratch_dir, monkeypatch):
    rng = random.Random(5)
    folder = _write(f"{scratch_dir}/script", _script(rng), 3, rng)
    cores, start_states = "spark.sql.leafNodeDefaultParallelism", sqldump._start_states

    def then_more_cores(states):
        found = start_states(states)
        spark.conf.set(cores, "13")
        return found

    monkeypatch.setattr(sqldump, "_start_states", then_more_cores)
    opening = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    spark.conf.set(cores, "4")
    try:
        rows = sqldump.read_rows(spark, folder, f"{scratch_dir}/pieces")
        assert rows.count() == len(PEOPLE) + len(ITEMS)
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    finally:
        spark.conf.unset(cores)
        spark.conf.set("spark.sql.files.openCostInBytes", opening)


@pytest.mark.parametrize("within_row, cuts", [(False, 1), (True, 2)])
def test_script_is_cut_again_only_if_a_file_ends_within_a_row(spark, scratch_dir, monkeypatch, within_row, cuts):
    rows = [f"({i}, 'it''s (', '2024-01-01')" for i in range(1, 9)]
    lines = ["INSERT INTO people VALUES", *(r + "," for r in rows[:-1]), rows[-1] + ";"]
    if within_row:
        lines[4:5] = lines[4].split(" ", 1)
    os.makedirs(f"{scratch_dir}/script")
    for n, part in enumerate((lines[:5], lines[5:])):
        with open(f"{scratch_dir}/script/{n}.sql", "w", encoding="utf-8") as file:
            file.write("\n".join(part) + "\n")
    calls, pieces = [], sqldump._pieces
    monkeypatch.setattr(sqldump, "_pieces", lambda *a: calls.append(a) or pieces(*a))
    people = _imported(spark, scratch_dir, "again")["people"].collect()
    assert sorted((r["id"], r["name"]) for r in people) == [(i, "it's (") for i in range(1, 9)]
    assert len(calls) == cuts


def test_one_tables_rows_are_looked_up_in_the_files(spark, scratch_dir):
    rng = random.Random(6)
    folder = _write(f"{scratch_dir}/script", _script(rng), 4, rng)
    people = sqldump.read_rows(spark, folder, f"{scratch_dir}/pieces").where("table_name = 'people'")
    plan = people._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(table_name,people)" in plan
    # Statements are read once, not again for each table.
    assert "BatchEvalPython" not in plan
    assert people.count() == len(PEOPLE)


def test_rows_without_keys_are_numbered_in_order(spark, scratch_dir):
    lines = ["INSERT INTO people (name, joined) VALUES", "('b', '2024-01-02'),", "('a', NULL);", "INSERT INTO people VALUES (7, 'c', NULL);"]
    _write(f"{scratch_dir}/script", lines, 2, random.Random(0))
    tables = _imported(spark, scratch_dir, "keys")
    assert sorted((r["id"], r["name"]) for r in tables["people"].collect()) == [(7, "c"), (8, "b"), (9, "a")]
    assert tables["items"].count() == 0


@pytest.mark.parametrize(
    "script",
    [
        "INSERT INTO people VALUES (1, 'a');",
        "INSERT INTO people VALUES (1, 'a', NOW());",
        "INSERT INTO people VALUES (1, 'a', '2024-01-01')",
        "INSERT INTO people VALUES (1, 'a', '2024-01-01'),;",
        "INSERT INTO people VALUES (1, 'a', 'no date');",
        "INSERT INTO people SELECT * FROM others;",
        "INSERT INTO others VALUES (1);",
        "INSERT INTO people VALUES (1, 'a",
        "DELETE FROM people;",
    ],
)
def test_what_cannot_be_read_fails_the_run(spark, scratch_dir, script):
    _write(f"{scratch_dir}/script", [script], 1, random.Random(0))
    with pytest.raises(Exception):
        _imported(spark, scratch_dir, "bad")
    assert not os.path.exists(f"{scratch_dir}/lake/people/_SUCCESS")
