"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from lakeload.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_shoppers_within_five_percent(spark, data_dir):
    exact = defaultdict(set)
    for r in jobs.load(spark, data_dir, "receipts").collect():
        if r["sold_at"] is not None:
            month = r["sold_at"].strftime("%Y-%m")
            exact[month]
            if r["shopper_id"] is not None:
                exact[month].add(r["shopper_id"])
    got = {r["month"]: r["est_shoppers"] for r in jobs.approx_distinct_shoppers_by_month(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for month, ids in exact.items():
        n = len(ids)
        allowed = 5 if n < 100 else 0.05 * n
        assert abs(got[month] - n) <= allowed, month


def test_quantiles_within_rank_error(spark, data_dir):
    prices = sorted(
        float(r["unit_price"]) for r in jobs.load(spark, data_dir, "receipt_lines").collect() if r["unit_price"] is not None
    )
    n = len(prices)
    got = {r["q"]: r["value"] for r in jobs.approx_unit_price_quantiles(spark, data_dir).collect()}
    assert sorted(got) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == v]
        assert ranks, f"{v} is not a price"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_exact(spark, data_dir):
    counts = Counter(r["product_id"] for r in jobs.load(spark, data_dir, "receipt_lines").collect())
    total = sum(counts.values())
    got = {r["product_id"]: r["est_share"] for r in jobs.approx_top_products(spark, data_dir).collect()}
    for pid, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert pid in got and abs(got[pid] - share) <= 0.001
        if share < 0.009:
            assert pid not in got


def test_mismatch_rate_close_to_exact(spark, data_dir):
    receipts = jobs._plain_sources(spark, data_dir)["receipts"]
    source = [r["line"] for r in jobs.delimited.render_lines(receipts, jobs.PLAIN).collect()]
    landed = {r["line"] for r in jobs.landed_lines(spark, data_dir, "receipts").collect()}
    exact = sum(1 for line in source if line not in landed) / len(source)
    row = jobs.approx_landed_mismatch_rate(spark, data_dir).first()
    assert abs(row["est_rate"] - exact) <= 0.005
    assert row["sampled_rows"] > 0
