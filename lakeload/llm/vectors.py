"""Near-duplicate embeddings, found by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction.  Vectors close to a split go to both sides, so that a close pair is
rarely parted, and many trees with other directions catch the pairs that one
tree parts.  Vectors that share a leaf are compared exactly.

The splits are fitted on a bounded sample; every vector is indexed.  Equal
vectors are one representative.  A leaf that stays large, because its vectors
are too close to be split, is compared in blocks.  A pair that meets in
several leaves counts in the first of them only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.grouped import runs
from lakeload.llm.links import cell_sides, in_cells, link_report, with_components
from lakeload.session import work_root

# Vectors that a leaf should hold, and that a block of a larger leaf holds.
LEAF_ROWS = 500
BLOCK_ROWS = 1000


def unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors of length one in double precision; short ones are padded with zeros."""
    table = np.zeros((len(vectors), dimensions))
    lengths = pc.list_value_length(vectors).to_numpy()
    table[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


class Forest:
    """Random-projection trees whose splits overlap."""

    def __init__(self, sample: np.ndarray, total: int, trees: int, min_cosine: float, seed: int):
        self._rng = np.random.default_rng(seed)
        # Spread of the projected difference of two vectors at the wanted cosine.
        self._margin = 0.5 * np.sqrt((2 - 2 * min_cosine) / sample.shape[1])
        self._smallest = max(20, LEAF_ROWS * len(sample) / total)
        self._scale = total / len(sample)
        self.leaf_blocks: list[int] = []
        self._trees = [self._grown(sample) for _ in range(trees)]

    def _grown(self, rows: np.ndarray):
        """A split as (direction, place, near part, far part), or the number of a leaf."""
        if len(rows) > self._smallest:
            for _ in range(4):
                direction = self._rng.standard_normal(rows.shape[1])
                direction /= np.linalg.norm(direction)
                along = rows @ direction
                place = float(np.median(along))
                near, far = along <= place + self._margin, along >= place - self._margin
                if max(near.sum(), far.sum()) < 0.75 * len(rows):
                    return direction, place, self._grown(rows[near]), self._grown(rows[far])
        self.leaf_blocks.append(int(np.ceil(len(rows) * self._scale / BLOCK_ROWS)))
        return len(self.leaf_blocks) - 1

    def leaves(self, vectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Each leaf that any of the vectors reach, with their indexes."""
        found, open_nodes = [], [(tree, np.arange(len(vectors))) for tree in self._trees]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                found.append((node, rows))
                continue
            direction, place, near, far = node
            along = vectors[rows] @ direction
            open_nodes.append((near, rows[along <= place + self._margin]))
            open_nodes.append((far, rows[along >= place - self._margin]))
        return found


def _indexed(forest, dimensions: int):
    """One row per vector and leaf, with all leaves of the vector."""

    def index(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                found = forest.value.leaves(unit_vectors(batch.column("vector"), dimensions))
                leaf = np.repeat([code for code, _ in found], [len(rows) for _, rows in found])
                row = np.concatenate([rows for _, rows in found])
                order = np.lexsort((leaf, row))
                leaf, row = leaf[order], row[order]
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
                leaves = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf, pa.int32()))
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(leaf, pa.int64()),
                        pa.array(np.array(forest.value.leaf_blocks)[leaf], pa.int64()),
                        batch.column("id").take(taken),
                        batch.column("copies").take(taken),
                        batch.column("vector").take(taken),
                        leaves.take(taken),
                    ],
                    names=["leaf", "blocks", "id", "copies", "vector", "leaves"],
                )

    return index


def _memberships(leaves: pa.ChunkedArray, before: int) -> np.ndarray:
    """Which of the leaves numbered below ``before`` each vector is in."""
    rows = np.repeat(np.arange(len(leaves)), pc.list_value_length(leaves).to_numpy())
    codes = pc.list_flatten(leaves).to_numpy()
    earlier = codes < before
    _, column = np.unique(codes[earlier], return_inverse=True)
    table = np.zeros((len(leaves), column.max(initial=-1) + 1), np.float32)
    table[rows[earlier], column] = 1
    return table


def _compared(min_cosine: float, dimensions: int):
    def compare(batches):
        for cell in runs(batches, "cell"):
            first, second = cell_sides(cell.column("side").to_numpy())
            if cell.num_rows < 2 or not len(first) or not len(second):
                continue
            vectors = unit_vectors(cell.column("vector"), dimensions)
            linked = vectors[first] @ vectors[second].T >= min_cosine
            if first is second:
                np.fill_diagonal(linked, False)
            # Only vectors with a link can have met their partner in an earlier leaf.
            left, right = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(left):
                continue
            met = _memberships(cell.column("leaves"), cell.column("leaf")[0].as_py())
            linked[np.ix_(left, right)] &= met[first[left]] @ met[second[right]].T == 0
            yield link_report(
                cell.column("id").to_numpy(), cell.column("copies").to_numpy(), first, second, linked
            )

    return compare


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    trees: int = 6,
    fit_rows: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable over links,
    itself included) and ``kept`` (whether the vector is that smallest one).
    Vectors that are null, empty, all zero, or hold a null or non-finite
    component link with nothing; vectors shorter than the longest are taken
    as padded with zeros.  A null id links with nothing, has a null
    ``component_id`` and is kept.  ``fit_rows`` bounds the sample on which the
    splits are fitted.
    """
    spark = vectors.sparkSession
    work_root(spark)
    usable = (
        f"id is not null and exists(vector, x -> x != 0) and "
        f"forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    members = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .where(usable)
        .withColumns({"digest": F.xxhash64("vector"), "digest2": F.xxhash64(F.lit(1), "vector")})
    )
    classes = (
        members.groupBy("digest", "digest2", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .checkpoint()
    )
    total, dimensions = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if total:
        sample = classes.orderBy(F.xxhash64("first_id", F.lit(seed))).select("vector").limit(fit_rows).toArrow()
        forest = Forest(
            unit_vectors(sample.column("vector"), dimensions), total, trees, min_cosine, seed
        )
        forest = spark.sparkContext.broadcast(forest)
    else:
        forest = None
    indexed = classes.select(F.col("first_id").alias("id"), "copies", "vector").mapInArrow(
        _indexed(forest, dimensions),
        f"leaf long, blocks long, id long, copies long, vector {members.schema['vector'].dataType.simpleString()},"
        " leaves array<int>",
    )
    met = (
        in_cells(indexed, "leaf", "blocks", ["leaf", "id", "copies", "vector", "leaves"])
        .mapInArrow(_compared(min_cosine, dimensions), "id long, root long, partners long")
        .checkpoint()
    )
    return with_components(vectors, id_col, members.select("id", "digest", "digest2"), classes, met)
