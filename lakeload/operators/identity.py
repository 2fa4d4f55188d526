"""Finding shopper accounts that belong to one person.

Accounts are linked when they share a normalised email or the same name
and sign-up date; a person is a connected component of those links.

The links are never expanded into pairs.  Each account is linked to the
smallest account holding the same match key, so a key shared by very many
accounts costs one link each, and people are the components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.unicode import case_folded, folded
from lakeload.operators.components import connected_components
from lakeload.session import work_root


def match_keys(shoppers: DataFrame) -> DataFrame:
    """(shopper_id, key) for every way an account can match another.

    Email: trimmed of blanks, accents removed, case folded; empty emails
    match nothing.  Name: last name, first name and sign-up date, all
    present, trimmed and case folded.
    """
    email = folded(F.trim("email"))
    by_email = shoppers.select(
        "shopper_id", F.concat(F.lit("e:"), email).alias("key")
    ).where(F.col("key").isNotNull() & (F.length("key") > 2))
    name_ok = F.col("last_name").isNotNull() & F.col("first_name").isNotNull() & F.col("signup_date").isNotNull()
    by_name = shoppers.where(name_ok).select(
        "shopper_id",
        F.concat_ws(
            "\u0000",
            F.lit("n:"),
            case_folded(F.trim("last_name")),
            case_folded(F.trim("first_name")),
            F.col("signup_date").cast("string"),
        ).alias("key"),
    )
    return by_email.unionByName(by_name)


def account_links(keys: DataFrame) -> DataFrame:
    """Link each account to the smallest account that shares one of its keys.

    ``keys`` holds (shopper_id, key).  One row per account and shared key, so
    the links stay linear in the accounts however many share a key.
    """
    work_root(keys.sparkSession)
    keys = keys.checkpoint()
    first = (
        keys.groupBy("key")
        .agg(F.min("shopper_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", "first_id")
        .checkpoint()
    )
    return keys.join(first, "key").select("shopper_id", "first_id")


def duplicate_clusters(shoppers: DataFrame) -> DataFrame:
    """Accounts in clusters of two or more: cluster id (smallest account) and size."""
    links = account_links(match_keys(shoppers))
    labels = connected_components(links, "shopper_id", "first_id").select(
        F.col("node").alias("shopper_id"), F.col("component").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select("shopper_id", F.col("label").alias("cluster_id"), "cluster_size")
    )
