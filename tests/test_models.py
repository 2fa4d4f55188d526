"""Learned jobs: held-out accuracy and well-formed outputs."""

from __future__ import annotations

import os

import pytest

from lakeload.operators import models
from lakeload.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_accuracy_on_held_out_products(spark, data_root, scale):
    products = jobs.load(spark, os.path.join(data_root, scale), "products")
    assert models.category_holdout_accuracy(products, seed=1) >= 0.5


def test_every_product_gets_a_known_label(spark, sf_medium):
    products = jobs.load(spark, sf_medium, "products")
    labels = {r[0] for r in products.selectExpr("lower(trim(category))").distinct().collect() if r[0]}
    out = jobs.predict_product_category(spark, sf_medium).collect()
    assert len(out) == products.count()
    assert {r["predicted_category"] for r in out} <= labels


def test_forecast_covers_following_weeks(spark, sf_medium):
    out = jobs.forecast_daily_revenue(spark, sf_medium).orderBy("forecast_date").collect()
    last = jobs.load(spark, sf_medium, "receipts").selectExpr("max(to_date(sold_at))").first()[0]
    assert len(out) == 28
    assert (out[0]["forecast_date"] - last).days == 1
    assert all(r["forecast_revenue"] is not None for r in out)


def test_anomalies_have_reasons(spark, sf_medium):
    out = jobs.receipt_amount_anomalies(spark, sf_medium).collect()
    assert out and all(r["reasons"] for r in out)
    negatives = jobs.load(spark, sf_medium, "receipts").where("total_amount < 0").count()
    assert sum("negative_total" in r["reasons"] for r in out) == negatives


def test_forecast_on_held_out_weeks(spark, sf_medium):
    import datetime as dt

    from pyspark.sql import functions as F

    receipts = jobs.load(spark, sf_medium, "receipts")
    daily = models.daily_recorded_revenue(receipts)
    cutoff = daily.agg(F.max("sale_date")).first()[0] - dt.timedelta(days=28)
    forecast = models.forecast_daily_revenue(receipts.where(F.to_date("sold_at") <= F.lit(cutoff)), 28)
    actual = daily.where(F.col("sale_date") > F.lit(cutoff))
    mean = daily.where(F.col("sale_date") <= F.lit(cutoff)).agg(F.avg("revenue")).first()[0]
    row = (
        forecast.join(actual, forecast.forecast_date == actual.sale_date)
        .agg(
            F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("model"),
            F.avg(F.abs(F.lit(mean) - F.col("revenue"))).alias("naive"),
            F.count(F.lit(1)).alias("days"),
        )
        .first()
    )
    assert row["days"] == 28
    assert row["model"] <= row["naive"]


def test_planted_anomalies_are_flagged(spark):
    import datetime as dt
    from decimal import Decimal

    t = dt.datetime(2024, 1, 1)
    # Made-up receipts: a regular shopper, one outsized total, one refund and
    # one total far from its lines.
    receipts = [(i, 7, t, Decimal("100.00") + i) for i in range(1, 11)]
    receipts += [(11, 7, t, Decimal("9000.00")), (12, 8, t, Decimal("-20.00")), (13, 9, t, Decimal("500.00"))]
    lines = [(100 + i, i, 1, 1, Decimal("100.00") + i) for i in range(1, 12)]
    lines += [(200, 13, 1, 1, Decimal("50.00"))]
    r = spark.createDataFrame(receipts, "receipt_id long, shopper_id long, sold_at timestamp_ntz, total_amount decimal(10,2)")
    ln = spark.createDataFrame(lines, "line_id long, receipt_id long, product_id long, quantity int, unit_price decimal(10,2)")
    got = {row["receipt_id"]: set(row["reasons"]) for row in models.receipt_amount_anomalies(r, ln).collect()}
    assert "unusual_for_shopper" in got[11]
    assert got[12] == {"negative_total"}
    assert got[13] == {"total_differs_from_lines"}
    assert not set(got) & set(range(1, 11))


def test_small_and_empty_tables(spark):
    # Made-up products and receipts.
    columns = "product_id long, name string, description string, category string"
    two = [(1, "red lamp", None, " Light"), (2, "oak chair", "wood", "seats"), (3, "green lamp", None, None), (4, None, None, None)]
    got = {r["product_id"]: r["predicted_category"] for r in models.predict_product_category(spark.createDataFrame(two, columns)).collect()}
    assert got[1] == got[3] == "light" and got[2] == "seats" and got[4] in ("light", "seats")
    unlabelled = models.predict_product_category(spark.createDataFrame(two[2:], columns)).collect()
    assert [r["predicted_category"] for r in unlabelled] == [None, None]
    receipts = spark.createDataFrame([], "receipt_id long, sold_at timestamp_ntz, total_amount decimal(10,2)")
    assert models.forecast_daily_revenue(receipts).count() == 0
