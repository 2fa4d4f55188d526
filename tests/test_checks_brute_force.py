"""Checks with no SQL statement, against brute force in plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import pytest

from lakeload.functions.unicode import fold_text
from lakeload.operators import constraints, identity
from lakeload.plans import jobs


def _fold(s):
    return "".join(
        c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)
    ).casefold()


def test_fold_text_rules():
    assert fold_text("ÉCOLE") == "ecole"
    assert fold_text("Straße") == "strasse"
    assert fold_text("ø") == "ø"  # no decomposition: stays distinct from o
    assert fold_text(" A ") == " a "
    assert fold_text(None) is None


def test_unique_email_groups_made_up_rows(spark):
    # Made-up emails for the test, differing only in case, accents or blanks.
    rows = [
        (1, "anne@ex.test"), (2, "ANNE@ex.test"), (3, "anné@ex.test"), (4, "anne@ex.test "),
        (5, ""), (6, ""), (7, None), (8, None), (9, "bjørn@ex.test"), (10, "bjorn@ex.test"),
        (11, "STRASSE@ex.test"), (12, "straße@ex.test"),
    ]
    df = spark.createDataFrame(rows, "shopper_id long, email string")
    got = {
        (r["email"], r["accounts"], tuple(r["shopper_ids"]))
        for r in constraints.check_unique(df, "email", "shopper_id").collect()
    }
    assert got == {
        ("ANNE@ex.test", 3, (1, 2, 3)),
        ("", 2, (5, 6)),
        ("STRASSE@ex.test", 2, (11, 12)),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_email_matches_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    shoppers = jobs.load(spark, data_dir, "shoppers").select("shopper_id", "email").collect()
    groups = defaultdict(list)
    for r in shoppers:
        if r["email"] is not None:
            groups[_fold(r["email"])].append(r)
    want = {
        (min(x["email"] for x in g), len(g), tuple(sorted(x["shopper_id"] for x in g)))
        for g in groups.values()
        if len(g) > 1
    }
    got = {
        (r["email"], r["accounts"], tuple(r["shopper_ids"]))
        for r in jobs.check_unique_email(spark, data_dir).collect()
    }
    assert got == want


def _brute_clusters(rows):
    parent = {r["shopper_id"]: r["shopper_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for r in rows:
        keys = []
        if r["email"] is not None and _fold(r["email"].strip(" ")):
            keys.append(("e", _fold(r["email"].strip(" "))))
        if r["last_name"] is not None and r["first_name"] is not None and r["signup_date"] is not None:
            keys.append(("n", r["last_name"].strip(" ").casefold(), r["first_name"].strip(" ").casefold(), r["signup_date"]))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], r["shopper_id"])
            else:
                first_by_key[k] = r["shopper_id"]
    members = defaultdict(list)
    for r in rows:
        members[find(r["shopper_id"])].append(r["shopper_id"])
    out = set()
    for ids in members.values():
        if len(ids) > 1:
            for i in ids:
                out.add((i, min(ids), len(ids)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_clusters_match_union_find(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = jobs.load(spark, data_dir, "shoppers").collect()
    got = {tuple(r) for r in jobs.shopper_duplicate_clusters(spark, data_dir).collect()}
    assert got == _brute_clusters(rows)


def test_clusters_follow_chains(spark):
    # Made-up accounts: 1-2 share an email, 2-3 share name and date, 3-4 an email.
    rows = [
        (4, "Roe", "Ann", "d@ex.test", "2020-01-02"),
        (1, "Doe", "Jon", "a@ex.test", "2020-01-01"),
        (2, "Kim", "Lee", "A@EX.test ", "2021-05-05"),
        (3, " kim", "LEE", "d@ex.test", "2021-05-05"),
        (5, "Solo", "Han", "solo@ex.test", None),
        (6, "X", None, "", None),
        (7, "Y", None, "", None),
    ]
    df = spark.createDataFrame(rows, "shopper_id long, last_name string, first_name string, email string, signup_date string").selectExpr(
        "shopper_id", "last_name", "first_name", "email", "CAST(signup_date AS DATE) AS signup_date"
    )
    got = {tuple(r) for r in identity.duplicate_clusters(df).collect()}
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_constraint_report_counts(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    report = {
        (r["table_name"], r["column_name"], r["check"]): r["violations"]
        for r in jobs.constraint_report_all(spark, data_dir).collect()
    }
    shoppers = jobs.load(spark, data_dir, "shoppers").collect()
    groups = defaultdict(int)
    for r in shoppers:
        if r["email"] is not None:
            groups[_fold(r["email"])] += 1
    assert report[("shoppers", "email", "unique")] == sum(n for n in groups.values() if n > 1)
    receipts = jobs.load(spark, data_dir, "receipts").collect()
    ids = defaultdict(int)
    for r in receipts:
        ids[r["receipt_id"]] += 1
    assert report[("receipts", "receipt_id", "primary_key")] == sum(n for k, n in ids.items() if k is None or n > 1)
    known = {r["shopper_id"] for r in shoppers}
    orphans = sum(1 for r in receipts if r["shopper_id"] is not None and r["shopper_id"] not in known)
    assert report[("receipts", "shopper_id", "foreign_key")] == orphans
    assert report[("receipts", "sold_at", "not_null")] == sum(1 for r in receipts if r["sold_at"] is None)
    assert len(report) == 4 + 1 + 3 + 18


def test_pair_counts_with_a_giant_basket(spark):
    import itertools
    import random

    from lakeload.operators.retail import product_pair_cooccurrence

    rnd = random.Random(3)
    rows, line = [], 0
    # Made-up sales: one giant receipt holding every product, two large ones,
    # and many small baskets, some with repeated lines.
    for p in range(60):
        rows.append((line, 0, p)); line += 1
    for r in (1, 2):
        for p in range(0, 60, 2):
            rows.append((line, r, p)); line += 1
    for r in range(3, 400):
        for p in rnd.sample(range(60), rnd.randint(1, 5)):
            rows.append((line, r, p)); line += 1
            if rnd.random() < 0.1:
                rows.append((line, r, p)); line += 1
    df = spark.createDataFrame(rows, "line_id long, receipt_id long, product_id long").repartition(5)
    for m in (1, 3, 10):
        baskets = defaultdict(set)
        for _, r, p in rows:
            baskets[r].add(p)
        counts = defaultdict(int)
        for items in baskets.values():
            for x, y in itertools.combinations(sorted(items), 2):
                counts[(x, y)] += 1
        want = {(x, y, n) for (x, y), n in counts.items() if n >= m}
        got = {tuple(r) for r in product_pair_cooccurrence(df, m).collect()}
        assert got == want, m
