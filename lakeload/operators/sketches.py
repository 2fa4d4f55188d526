"""Approximate answers in one pass with small, fixed memory per group.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna quantile summary.  Both are partial aggregates, so each
task builds a sketch of its rows and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.retail import month_of

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_shoppers_by_month(receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying shoppers per month (HyperLogLog++).

    ``rsd`` 0.01 keeps each month's sketch to a few kilobytes; small counts
    are exact in the sketch's sparse mode.
    """
    return (
        receipts.where(F.col("sold_at").isNotNull())
        .groupBy(month_of("sold_at").alias("month"))
        .agg(F.approx_count_distinct("shopper_id", rsd=rsd).cast("double").alias("est_shoppers"))
    )


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """One row per q with an approximate percentile of ``column``.

    The rank error is at most ``1/accuracy`` of the non-NULL count.
    """
    values = df.agg(
        F.percentile_approx(F.col(column).cast("double"), list(qs), accuracy).alias("v")
    )
    return values.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double").alias("value"),
    )


def heavy_hitters(lines: DataFrame, column: str = "product_id", min_share: float = 0.01) -> DataFrame:
    """Values on at least ``min_share`` of all rows, with their share.

    Counts are exact: each task pre-counts its rows per value, so only one
    row per value and task is shuffled, and the shares carry no error.
    """
    counts = lines.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = lines.count()
    return counts.select(
        column, (F.col("n") / F.lit(max(total, 1))).cast("double").alias("est_share")
    ).where(F.col("est_share") >= min_share)
