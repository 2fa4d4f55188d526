"""Sales analytics over the migrated retail tables.

Conventions: a line's amount is ``quantity * unit_price`` and is unusable
when either is NULL; months are ``yyyy-MM`` text of the sale time; recorded
receipt totals are reported as they are, never recomputed from lines.

Scale notes: every fact table is aggregated to its join key before it is
joined, so the walk-in account or the best-selling product (each a large
share of the rows) is combined map-side instead of skewing a join; the
dimension side of a join is broadcast only when adaptive execution sees it
is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.keys import assign_surrogate_keys, ntile_by_position
from lakeload.operators.sizing import join_dimension, measured_broadcast

MONEY = "decimal(20,2)"


def line_amount() -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


def month_of(c: str) -> F.Column:
    return F.substring(F.col(c).cast("timestamp_ntz").cast("string"), 1, 7)


def daily_revenue(receipts: DataFrame) -> DataFrame:
    """Per sale date: receipts, summed recorded totals, distinct shoppers."""
    return (
        receipts.where(F.col("sold_at").isNotNull())
        .groupBy(F.to_date("sold_at").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
            F.count_distinct("shopper_id").alias("shoppers"),
        )
    )


def sales_mart(lines: DataFrame, receipts: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale line with what its receipt, shopper and product say about it.

    One row per line.  Columns from a receipt, shopper or product that doesn't
    exist are NULL.  The walk-in account and the best seller, each a large share
    of all rows, are not gathered into one task.
    """
    heads = join_dimension(
        receipts.select("receipt_id", "shopper_id", "sold_at"), shoppers.select("shopper_id", "signup_date"), "shopper_id", 32
    )
    goods = products.select(
        "product_id", F.col("name").alias("product_name"), F.lower(F.trim("category")).alias("category")
    )
    sold = lines.select("line_id", "receipt_id", "product_id", "quantity", "unit_price", line_amount().alias("amount"))
    return join_dimension(sold.join(heads, "receipt_id", "left"), goods, "product_id", 400).select(
        "line_id", "receipt_id", "product_id", "shopper_id", "sold_at", "signup_date", "product_name", "category",
        "quantity", "unit_price", "amount",
    )


def monthly_revenue_by_category(lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, units and lines per sale month and product category.

    Lines of absent receipts or receipts without a sale time are left out;
    the category is trimmed and lower-cased, NULL for unknown products.
    """
    months = receipts.where(F.col("sold_at").isNotNull()).select(
        "receipt_id", month_of("sold_at").alias("month")
    )
    cats = products.select(
        F.col("product_id").alias("_pid"), F.lower(F.trim("category")).alias("category")
    )
    per_product = (
        lines.join(months, "receipt_id")
        .groupBy("month", "product_id")
        .agg(
            F.sum(line_amount()).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return (
        per_product.join(cats, F.col("product_id") == F.col("_pid"), "left")
        .groupBy("month", "category")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
            F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
            F.sum("lines").cast("long").alias("lines"),
        )
    )


def top_products_by_revenue(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest line revenue; ties by product id."""
    per_product = lines.groupBy("product_id").agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )
    top = per_product.orderBy(F.desc_nulls_last("revenue"), "product_id").limit(n)
    names = products.select(F.col("product_id").alias("_pid"), "name")
    ranked = top.join(names, F.col("product_id") == F.col("_pid"), "left")
    w = Window.orderBy(F.desc_nulls_last("revenue"), "product_id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "name",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "units",
    )


def shopper_lifetime_value(shoppers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per shopper account: receipts, recorded spend, first and last purchase."""
    per = receipts.where(F.col("shopper_id").isNotNull()).groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("total_amount").cast(MONEY).alias("spend"),
        F.min("sold_at").alias("first_purchase"),
        F.max("sold_at").alias("last_purchase"),
    )
    return shoppers.select("shopper_id").join(per, "shopper_id", "left").select(
        "shopper_id",
        F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        "spend",
        "first_purchase",
        "last_purchase",
    )


def basket_size_distribution(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """How many receipts have each number of lines (0 for none)."""
    per = lines.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        receipts.select("receipt_id")
        .join(per, "receipt_id", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("int").alias("lines"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )


def _shopper_months(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(F.col("shopper_id").isNotNull() & F.col("sold_at").isNotNull())
        .select("shopper_id", month_of("sold_at").alias("month"))
        .distinct()
    )


def repeat_purchase_rate(receipts: DataFrame) -> DataFrame:
    """Per month: buying shoppers, those who bought in an earlier month, share."""
    sm = _shopper_months(receipts)
    first = sm.groupBy("shopper_id").agg(F.min("month").alias("first_month"))
    return (
        sm.join(first, "shopper_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("active_shoppers"),
            F.count_if(F.col("month") > F.col("first_month")).alias("returning_shoppers"),
        )
        .withColumn("rate", (F.col("returning_shoppers") / F.col("active_shoppers")).cast("double"))
    )


def signup_cohort_retention(shoppers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active shoppers of each sign-up-month cohort per month offset."""
    cohort = shoppers.where(F.col("signup_date").isNotNull()).select(
        "shopper_id",
        F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
        (F.year("signup_date") * 12 + F.month("signup_date")).alias("cohort_index"),
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        receipts.where(F.col("shopper_id").isNotNull() & F.col("sold_at").isNotNull())
        .select("shopper_id", (F.year("sold_at") * 12 + F.month("sold_at")).alias("sale_index"))
        .distinct()
    )
    return (
        active.join(cohort, "shopper_id")
        .withColumn("month_offset", (F.col("sale_index") - F.col("cohort_index")).cast("int"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_shoppers"))
        .join(sizes, "cohort_month")
    )


def rfm_scores(receipts: DataFrame, reference_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per shopper with 1-5 scores.

    Scores split shoppers, ordered by the measure then shopper_id, into five
    groups whose sizes differ by at most one, earlier groups larger.  The
    positions come from a distributed consecutive numbering, not from a
    window over the whole table in one task.
    """
    per = (
        receipts.where(F.col("shopper_id").isNotNull() & F.col("sold_at").isNotNull())
        .groupBy("shopper_id")
        .agg(
            F.max("sold_at").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
        .withColumn(
            "recency_days", F.datediff(F.lit(reference_date), F.to_date("_last")).cast("int")
        )
        .drop("_last")
    )
    total = per.count()
    scored = per
    for score, order in (
        ("r_score", [F.desc("recency_days"), "shopper_id"]),
        ("f_score", ["frequency", "shopper_id"]),
        ("m_score", ["monetary", "shopper_id"]),
    ):
        scored = assign_surrogate_keys(scored, "_pos", order).withColumn(
            score, ntile_by_position(F.col("_pos"), F.lit(total), 5)
        ).drop("_pos")
    return scored.select(
        "shopper_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def receipt_total_mismatch(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts with lines whose recorded total differs from their line sum."""
    sums = lines.groupBy("receipt_id").agg(F.sum(line_amount()).cast(MONEY).alias("line_sum"))
    return (
        receipts.where(F.col("total_amount").isNotNull())
        .select("receipt_id", "total_amount")
        .join(sums, "receipt_id")
        .where(F.col("line_sum").isNull() | (F.col("line_sum") != F.col("total_amount")))
        .select(
            "receipt_id",
            "total_amount",
            "line_sum",
            (F.col("total_amount") - F.col("line_sum")).cast(MONEY).alias("difference"),
        )
    )


def product_pair_cooccurrence(lines: DataFrame, min_receipts: int = 10) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_receipts``.

    Exact, without pairing up the products of the largest baskets:

    1. Each receipt's product set is made distinct, and only products in at
       least ``min_receipts`` receipts are kept (a pair cannot be more
       frequent than either of its products).
    2. The ``min_receipts // 2`` largest baskets are set aside.  The pairs of
       the others are counted by a self-join on the receipt.  Only pairs that
       lack no more receipts than were set aside stay candidates, so most
       pairs drop out here.
    3. The set-aside baskets add their share to each candidate through two
       membership joins, at most ``min_receipts // 2`` rows per candidate.

    A receipt holding a huge share of all lines therefore never has its
    products paired up.
    """
    basket = lines.select("receipt_id", "product_id").distinct()
    frequent = (
        basket.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_receipts)
        .select("product_id")
    )
    # Stored first, so that the join can split the best-selling product's lines.
    frequent, _ = measured_broadcast(frequent, row_bytes=16)
    # Read three times below: materialize it once.
    kept = basket.join(frequent, "product_id", "left_semi").checkpoint(eager=True)
    sizes = kept.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("k"))
    # At most min_receipts // 2 receipt ids (a top-n, a bound fixed by the
    # parameter), so they are brought to the driver and used as a filter.
    largest = [
        r["receipt_id"]
        for r in sizes.orderBy(F.desc("k"), "receipt_id").limit(min_receipts // 2).collect()
    ]
    set_aside = len(largest)
    in_largest = F.col("receipt_id").isin(largest) if largest else F.lit(False)
    rest = kept.where(~in_largest)
    a = rest.select("receipt_id", F.col("product_id").alias("product_a"))
    b = rest.select("receipt_id", F.col("product_id").alias("product_b"))
    counted = (
        a.join(b, "receipt_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_rest"))
        .where(F.col("n_rest") >= min_receipts - set_aside)
    )
    if set_aside == 0:
        return counted.select("product_a", "product_b", F.col("n_rest").alias("receipts"))
    members, _ = measured_broadcast(kept.where(in_largest), row_bytes=32)
    in_a = members.select(F.col("receipt_id").alias("r"), F.col("product_id").alias("product_a"))
    in_b = members.select(F.col("receipt_id").alias("r"), F.col("product_id").alias("product_b"))
    extra = (
        counted.select("product_a", "product_b")
        .join(in_a, "product_a")
        .join(in_b, ["r", "product_b"])
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_set_aside"))
    )
    return (
        counted.join(extra, ["product_a", "product_b"], "left")
        .select(
            "product_a",
            "product_b",
            (F.col("n_rest") + F.coalesce("n_set_aside", F.lit(0))).alias("receipts"),
        )
        .where(F.col("receipts") >= min_receipts)
    )
