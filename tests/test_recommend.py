"""Recommendations: new products only, complete, and better than chance on held-out receipts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeload.operators import recommend
from lakeload.plans import jobs

RECEIPT = "receipt_id long, shopper_id long, sold_at timestamp_ntz"
LINE = "receipt_id long, product_id long"


def test_everyone_gets_the_best_products_they_lack(spark):
    # Made-up sales: product p is bought by shoppers 1 to 21 - p, and shopper 99 buys all but three.
    sales = [(s, p) for p in range(1, 21) for s in range(1, 22 - p)] + [(99, p) for p in range(1, 18)]
    receipts = [(i, s, None) for i, (s, _) in enumerate(sales)] + [(1000, None, None)]
    lines = [(i, p) for i, (_, p) in enumerate(sales)] * 2 + [(1000, 500), (2000, 501), (None, 502), (0, None)]
    found = recommend.recommend_products(
        spark.createDataFrame(receipts, RECEIPT), spark.createDataFrame(lines, LINE), groups=3, prior=1e12
    )
    got: dict = {}
    for row in found.orderBy("shopper_id", "rank").collect():
        got.setdefault(row["shopper_id"], []).append((row["rank"], row["product_id"]))
    want = {}
    for shopper in {s for s, _ in sales}:
        new = [p for p in range(1, 21) if (shopper, p) not in set(sales)][:10]
        if new:
            want[shopper] = list(enumerate(new, 1))
    assert got == want


def test_groups_with_their_own_taste(spark):
    # Made-up sales: even shoppers buy even products, odd ones odd products, each all but one.
    sales = [(s, p) for s in range(200) for p in range(40) if (s + p) % 2 == 0 and p // 2 != s // 2 % 20]
    receipts = spark.createDataFrame([(i, s, None) for i, (s, _) in enumerate(sales)], RECEIPT)
    lines = spark.createDataFrame([(i, p) for i, (_, p) in enumerate(sales)], LINE)
    first = recommend.recommend_products(receipts, lines, groups=2, prior=1.0).where("rank = 1").collect()
    assert len(first) == 200
    assert all(r["product_id"] == r["shopper_id"] // 2 % 20 * 2 + r["shopper_id"] % 2 for r in first)


def test_baskets_hold_every_purchase_once(spark):
    # Made-up sales: shopper s bought products 0 to s, of which four columns share all.
    bought = spark.createDataFrame([(s, p) for s in range(30) for p in range(s + 1)], "shopper_id long, product_id long")
    popularity = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    columns = HashingTF(inputCol="terms", outputCol="one", numFeatures=4).transform(
        spark.createDataFrame([(p, [str(p)]) for p in range(30)], "product_id long, terms array<string>")
    )
    column = {r["product_id"]: int(r["one"].indices[0]) for r in columns.collect()}
    got = recommend.shopper_baskets(bought, popularity, 30, 4).collect()
    assert len(got) == 30
    for row in got:
        want = [0.0] * 4
        for p in range(row["shopper_id"] + 1):
            want[column[p]] += math.log1p(30 / (30 - p))
        assert row["basket"].toArray().tolist() == pytest.approx(want)


def test_no_sales(spark):
    found = recommend.recommend_products(spark.createDataFrame([], RECEIPT), spark.createDataFrame([], LINE))
    assert found.columns == ["shopper_id", "rank", "product_id"] and found.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_receipts(spark, data_root, scale):
    receipts, lines = (jobs.load(spark, os.path.join(data_root, scale), t) for t in ("receipts", "receipt_lines"))
    latest = Window.partitionBy("shopper_id").orderBy(F.desc_nulls_last("sold_at"), F.desc("receipt_id"))
    known = receipts.where("shopper_id is not null").withColumn("back", F.row_number().over(latest))
    several = known.where("back = 2").select("shopper_id")
    aside = known.where("back = 1").join(several, "shopper_id").select("receipt_id", "shopper_id")
    rest = receipts.join(aside, "receipt_id", "left_anti").checkpoint()
    before = recommend.purchases(rest, lines).checkpoint()
    new = recommend.purchases(aside, lines).join(before, ["shopper_id", "product_id"], "left_anti").checkpoint()
    hits = recommend.recommend_products(rest, lines).join(new, ["shopper_id", "product_id"]).count()

    popular = [r[0] for r in before.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").collect()]
    had: dict = {}
    for s, p in before.collect():
        had.setdefault(s, set()).add(p)
    offered = {s: set() for s in had}
    for s, products in had.items():
        for p in popular:
            if len(offered[s]) == 10:
                break
            if p not in products:
                offered[s].add(p)
    naive = sum(p in offered.get(s, ()) for s, p in new.collect())
    print(f"{scale}: {new.count()} new products set aside, {hits} recommended, {naive} by popularity alone")
    assert hits >= 0.9 * naive
