"""Links between similar rows: comparing groups in bounded cells, then components.

Groups of candidates can be of any size.  They are cut into blocks, and Spark
deals every two blocks of a group to one cell, which a task compares at once.
What a cell reports is one row per linked row, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.components import connected_components


def in_cells(rows: DataFrame, group: str, blocks: str, carried: list[str]) -> DataFrame:
    """Deal the rows of each group to cells, so that every two rows meet in one cell.

    The rows of a group are split into ``blocks`` blocks by their id.  Each
    block is a cell by itself, of side 0, and each pair of blocks is a cell in
    which they are sides 1 and 2 and only compared with each other.
    """
    mine = F.pmod(F.xxhash64("id", F.lit(5)), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    return (
        rows.withColumn("mine", mine)
        .withColumn("other", other)
        .select(
            F.xxhash64(group, F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"),
            F.when(F.col("mine") == F.col("other"), 0).when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("side"),
            *carried,
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``size`` nodes over links left-right."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[left], roots[right])
        nearer = roots.copy()
        np.minimum.at(nearer, left, low)
        np.minimum.at(nearer, right, low)
        nearer = np.minimum(nearer, nearer[nearer])
        if np.array_equal(nearer, roots):
            return roots
        roots = nearer


def cell_sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the rows to compare with each other; equal for a block by itself."""
    if not side[0]:
        rows = np.arange(len(side))
        return rows, rows
    return np.flatnonzero(side == 1), np.flatnonzero(side == 2)


def link_report(
    ids: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray, linked: np.ndarray
) -> pa.RecordBatch:
    """For each linked row of a cell: its id, the smallest id it reaches, its partners.

    ``linked`` marks the links between the rows ``first`` and ``second``.
    """
    partners = np.zeros(len(ids), np.int64)
    if first is second:
        np.fill_diagonal(linked, False)
    else:
        partners[second] += linked.T @ copies[first]
    partners[first] += linked @ copies[second]
    left, right = np.nonzero(linked)
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    roots = local_roots(len(ids), place[first[left]], place[second[right]])
    met = np.flatnonzero(partners)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[met]), pa.array(ids[order][roots[place[met]]]), pa.array(partners[met])],
        names=["id", "root", "partners"],
    )


def with_components(
    rows: DataFrame, id_col: str, members: DataFrame, classes: DataFrame, met: DataFrame
) -> DataFrame:
    """Carry links found between representatives over to all rows.

    ``members`` maps ids to digests, ``classes`` digests to the representative
    and its number of copies, ``met`` holds (id, root, partners) of linked
    representatives.
    """
    partners = met.groupBy("id").agg(F.sum("partners").alias("partners"))
    roots = connected_components(met, "id", "root").select(F.col("node").alias("id"), "component")
    found = (
        classes.select(F.col("first_id").alias("id"), "digest", "digest2", "copies")
        .join(partners, "id", "left")
        .join(roots, "id", "left")
        .select(
            "digest",
            "digest2",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .where("n_links > 0")
        .checkpoint()
    )
    by_id = members.join(found, ["digest", "digest2"]).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )
    return (
        rows.select(F.col(id_col).cast("long").alias("id"))
        .join(by_id, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
