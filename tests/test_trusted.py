"""Trusted copies against row-by-row insertion.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeload.functions.unicode import fold_text
from lakeload.operators import trusted
from lakeload.plans import jobs
from lakeload.spec import ColumnSpec, TableSpec

SPECS = {
    "orders": TableSpec(
        "orders",
        (
            ColumnSpec("order_id", "INT", "INT", nullable=False, constraint="primary"),
            ColumnSpec("person_id", "INT", "INT", nullable=False, constraint="foreign", ref_table="people", ref_column="id"),
        ),
    ),
    "people": TableSpec(
        "people",
        (
            ColumnSpec("id", "INT", "INT", nullable=False, constraint="primary"),
            ColumnSpec("email", "VARCHAR(6)", "STRING", constraint="unique"),
            ColumnSpec("phone", "VARCHAR(6)", "STRING", constraint="unique"),
            ColumnSpec("team", "INT", "INT", constraint="foreign", ref_table="teams", ref_column="team"),
            ColumnSpec("joined", "DATE", "STRING"),
        ),
    ),
    "teams": TableSpec("teams", (ColumnSpec("team", "INT", "INT", nullable=False, constraint="primary"),)),
}
TYPES = {
    "teams": "team long",
    "people": "id long, email string, phone string, team long, joined date",
    "orders": "order_id long, person_id long",
}


def _inserted(tables, specs, fold):
    """Insert all rows one by one; the rejected ones with the first reason that applies."""
    keys, rejected = {}, []
    for name in ("teams", "people", "orders", "shoppers", "products", "receipts", "receipt_lines"):
        if name not in tables:
            continue
        spec = specs[name]
        keys[name], taken = set(), {c.name: set() for c in spec.columns if c.constraint in ("unique", "primary")}
        for row in sorted(tables[name], key=lambda r: (r[0] is not None, r[0])):
            values = dict(zip(spec.column_names, row))
            unique = {c: fold(v) if isinstance(v, str) else v for c, v in values.items() if c in taken and v is not None}
            reason = None
            if any(values[c.name] is None and not c.nullable for c in spec.columns):
                reason = "not_null"
            elif any(
                isinstance(v, str) and len(v) > c.varchar_length or isinstance(v, dt.date) and v.year < 1000
                for c, v in ((c, values[c.name]) for c in spec.columns)
            ):
                reason = "bad_value"
            elif any(v in taken[c] for c, v in unique.items()):
                reason = "duplicate"
            elif any(
                c.constraint == "foreign" and values[c.name] is not None and values[c.name] not in keys[c.ref_table]
                for c in spec.columns
            ):
                reason = "no_parent"
            if reason:
                rejected.append((name, row[0], reason))
            else:
                keys[name].add(row[0])
                for c, v in unique.items():
                    taken[c].add(v)
    return sorted(rejected, key=repr), {name: sorted(k) for name, k in keys.items()}


@pytest.mark.parametrize("repeated_keys, task_rows", [(False, 500_000), (True, 500_000), (False, 20), (True, 20)])
def test_equals_insertion_row_by_row(spark, scratch_dir, monkeypatch, repeated_keys, task_rows):
    monkeypatch.setattr(trusted, "TASK_ROWS", task_rows)
    rng = random.Random(7)
    emails = [None, "", "a", "A", "á", "b", "c ", "c", "d", "e", "toolong", "ß", "ss"] + [f"m{n}" for n in range(40)]
    dates = [None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(999, 1, 1)]
    people = [
        (i, rng.choice(emails), rng.choice(emails), rng.choice([None, 1, 2, 3, 9]), rng.choice(dates)) for i in range(150)
    ]
    if repeated_keys:
        people += people[:20]
    tables = {
        "teams": [(1,), (2,), (3,), (None,)],
        "people": people,
        "orders": [(i, rng.choice([None, *range(160)])) for i in range(400)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    expected, accepted = _inserted(tables, SPECS, fold_text)
    frames = {n: spark.createDataFrame(rows, TYPES[n]).repartition(5) for n, rows in tables.items()}
    database = f"trusted_{int(repeated_keys)}_{task_rows}"
    got = trusted.build_trusted_tables(spark, frames, SPECS, scratch_dir, database)
    assert sorted(map(tuple, got.collect()), key=repr) == expected
    assert {r for *_, r in expected} == {"not_null", "bad_value", "duplicate", "no_parent"}
    for name, keys in accepted.items():
        table = spark.table(f"{database}.{name}")
        assert sorted(r[0] for r in table.collect()) == keys and table.schema == frames[name].schema


def test_children_of_one_parent_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(trusted, "TASK_ROWS", 1000)
    people = spark.createDataFrame([(1,), (2,)], "id long")
    # Most orders are by person 1, who exists, and many by person 3, who doesn't.
    person = F.when(F.col("id") % 4 == 0, 3).when(F.col("id") % 100 == 1, 2).otherwise(1).cast("long")
    orders = spark.range(8000).select(F.col("id").alias("order_id"), person.alias("person_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if there were too many people to send to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        settled = trusted.settle_rows(orders, SPECS["orders"], {"people": people})
        rows = settled.select("person_id", "reason", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(rows) == 8000 and all(r["reason"] == ("no_parent" if r["person_id"] == 3 else None) for r in rows)
    assert max(Counter(r["task"] for r in rows).values()) < 2000


def test_tables_without_faults_and_without_rows(spark, scratch_dir):
    frames = {n: spark.createDataFrame([(1,)] if n == "teams" else [], TYPES[n]) for n in TYPES}
    assert trusted.build_trusted_tables(spark, frames, SPECS, scratch_dir, "trusted_clean").count() == 0
    assert spark.table("trusted_clean.teams").count() == 1 and spark.table("trusted_clean.orders").count() == 0


def test_retail_tables_equal_insertion_row_by_row(spark, sf_small):
    specs = jobs.source_specs(spark, sf_small)
    tables = {n: list(map(tuple, df.select(*specs[n].column_names).collect())) for n, df in jobs.source_tables(spark, sf_small).items()}
    expected, _ = _inserted(tables, specs, fold_text)
    assert sorted(map(tuple, jobs.build_trusted_tables(spark, sf_small).collect()), key=repr) == expected
