"""Connected components of a large graph given as a table of links.

Alternates two steps until every component is a star around its smallest node: every node passes its smallest
neighbour to its larger neighbours, then every node links its smaller
neighbours to the smallest of them.  The number of passes grows with the
logarithm of the longest chain, each pass keeps at most one row per link,
and a node with very many links is pre-aggregated and then joined from a
stored table, so adaptive execution can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.session import work_root


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link upwards, to a node that has none itself."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select(F.col("low").alias("node"), F.lit(0), F.lit(1))
    )
    tangled = (
        ends.groupBy("node")
        .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        .where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))
    )
    return tangled.isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node on a link to another node.

    ``component`` is the smallest node of the component.  Links with a null
    end and links of a node to itself are ignored; direction and repetition
    don't matter.  An empty table of links gives an empty result.
    """
    work_root(links.sparkSession)
    ends = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("low")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("low")))
    links = ends.distinct().checkpoint()
    while not _all_stars(links):
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = (
            both.groupBy(F.col("node").alias("low"))
            .agg(F.min("low").alias("reach"))
            .select("low", F.least("low", "reach").alias("root"))
            .checkpoint()
        )
        spread = links.join(lowest, "low").select("node", F.col("root").alias("low")).distinct().checkpoint()
        roots = spread.groupBy("node").agg(F.min("low").alias("root")).checkpoint()
        links = (
            spread.join(roots, "node")
            .select(F.col("low").alias("node"), F.col("root").alias("low"))
            .union(roots.select("node", F.col("root").alias("low")))
            .where(F.col("node") > F.col("low"))
            .distinct()
            .checkpoint()
        )
    return links.select("node", F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
