"""Recommending products that a shopper has not bought yet.

Shoppers with alike baskets form taste groups.  Each group ranks all products by
the share of its shoppers who bought them, drawn towards the share among all
shoppers where the group is small.  A shopper is given the best products of that
ranking that are new to them.

No shopper is paired with all products.  Of a shopper's purchases only the ranks
matter: with r the rank of the i-th best product bought, r - i better ones are
still new.  So the j-th new product has rank j plus the number of purchases with
r - i < j, which one aggregation counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.keys import assign_surrogate_keys
from lakeload.operators.sizing import join_dimension, measured_broadcast
from lakeload.session import work_root


def purchases(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Each product that each shopper has bought, once."""
    bought = lines.where("product_id is not null").select("receipt_id", "product_id").distinct()
    buyers = receipts.where("shopper_id is not null").select("receipt_id", "shopper_id")
    return bought.join(buyers, "receipt_id").select("shopper_id", "product_id").distinct()


def _all_columns(width: int):
    """A column function that spreads (column, weight) pairs over an array of ``width`` numbers."""

    @F.arrow_udf("array<double>")
    def spread(filled: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(filled)), filled.value_lengths())
        pairs = filled.flatten()
        numbers = np.zeros((len(filled), width))
        numbers[rows, pairs.field("column")] = pairs.field("weight")
        return pa.ListArray.from_arrays(np.arange(0, numbers.size + 1, width, dtype=np.int32), numbers.ravel())

    return spread


def shopper_baskets(bought: DataFrame, popularity: DataFrame, shoppers: int, width: int) -> DataFrame:
    """What each shopper bought as a vector (``basket``).

    Products are hashed to ``width`` columns, so that a shopper's features are of
    one size however much they bought.  Products that nearly everyone buys count
    for little.
    """
    hashed = HashingTF(inputCol="terms", outputCol="one", numFeatures=width).transform(
        popularity.withColumn("terms", F.array(F.col("product_id").cast("string")))
    )
    weights = hashed.select(
        "product_id",
        F.log1p(F.lit(shoppers) / F.col("buyers")).alias("weight"),
        (F.array_position(vector_to_array("one"), 1.0) - 1).alias("column"),
    )
    # Purchases are far smaller than baskets, so a shopper's meet before they become one.
    rows = join_dimension(bought, weights, "product_id", row_bytes=40).repartition("shopper_id")
    sums = rows.groupBy("shopper_id", "column").agg(F.sum("weight").alias("weight"))
    filled = sums.groupBy("shopper_id").agg(F.collect_list(F.struct("column", "weight")).alias("filled"))
    return filled.select("shopper_id", array_to_vector(_all_columns(width)("filled")).alias("basket"))


def taste_groups(bought: DataFrame, popularity: DataFrame, shoppers: int, groups: int, width: int) -> DataFrame:
    """Shoppers with their group (``taste``), from 0: k-means over what they bought."""
    baskets = shopper_baskets(bought, popularity, shoppers, width).checkpoint()
    model = Pipeline(
        stages=[
            Normalizer(inputCol="basket", outputCol="features"),
            KMeans(k=groups, maxIter=10, seed=7, predictionCol="taste"),
        ]
    ).fit(baskets)
    return model.transform(baskets).select("shopper_id", "taste").checkpoint()


def ranked_products(bought: DataFrame, tastes: DataFrame, popularity: DataFrame, shoppers: int, groups: int, prior: float) -> DataFrame:
    """Every product's rank, from 1, in every taste group."""
    sizes = tastes.groupBy("taste").agg(F.count("*").alias("members"))
    counts = bought.join(tastes, "shopper_id").groupBy("taste", "product_id").agg(F.count("*").alias("mine"))
    every = popularity.withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # One row per group, at most ``groups`` of them.
    scored = every.join(counts, ["taste", "product_id"], "left").join(F.broadcast(sizes), "taste", "left")
    share = F.col("buyers") / F.lit(shoppers)
    score = (F.coalesce("mine", F.lit(0)) + prior * share) / (F.coalesce("members", F.lit(0)) + prior)
    placed = assign_surrogate_keys(
        scored.select("taste", "product_id", score.alias("score")), "place", ["taste", F.desc("score"), "product_id"]
    )
    # Every group ranks the same products, so its places start after those of the groups before it.
    return placed.select("taste", "product_id", (F.col("place") - F.col("taste") * F.lit(popularity.count())).alias("place"))


def recommend_products(
    receipts: DataFrame,
    lines: DataFrame,
    best: int = 10,
    groups: int = 16,
    width: int = 128,
    prior: float = 20_000.0,
) -> DataFrame:
    """The ``best`` products for each shopper among those they have not bought.

    Returns ``shopper_id``, ``rank`` from 1 and ``product_id`` for everyone who
    bought anything; fewer ranks only where fewer products are new to a shopper.
    Receipts without a shopper, and lines without a receipt or product, are
    ignored.  ``prior`` is how many shoppers of a group it takes for its own
    taste to count as much as everyone's.
    """
    work_root(receipts.sparkSession)
    bought = purchases(receipts, lines).checkpoint()
    shoppers = bought.select("shopper_id").distinct().count()
    if not shoppers:
        return bought.select("shopper_id", F.lit(1).alias("rank"), "product_id")
    popularity = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).checkpoint()
    tastes = taste_groups(bought, popularity, shoppers, groups, width)
    places, _ = measured_broadcast(ranked_products(bought, tastes, popularity, shoppers, groups, prior), row_bytes=32)

    by_place = Window.partitionBy("shopper_id").orderBy("place")
    better_new = F.col("place") - F.row_number().over(by_place)
    owned = bought.join(tastes, "shopper_id").join(places, ["taste", "product_id"])
    wanted = (
        owned.select("shopper_id", "taste", better_new.alias("better_new"))
        .groupBy("shopper_id", "taste")
        .agg(F.array(*[F.count_if(F.col("better_new") < j) + j for j in range(1, best + 1)]).alias("places"))
        .select("shopper_id", "taste", F.posexplode("places").alias("rank", "place"))
    )
    return wanted.join(places, ["taste", "place"]).select(
        "shopper_id", (F.col("rank") + 1).cast("int").alias("rank"), "product_id"
    )
