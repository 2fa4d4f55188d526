"""Whitening embeddings by their leading principal components.

Components are found by Jacobi-Davidson without ever forming the covariance
matrix: the driver holds a small search space, and every product of the
covariance with a few vectors is one pass over the centred vectors in Spark.
Corrections come from a few steps of MINRES on the projected equations, for all
open components at once.  Components whose residual has reached double
precision are locked and get no more corrections.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import work_root

# Steps of MINRES for each correction, and products with the covariance before giving up.
INNER_STEPS = 4
MOST_PRODUCTS = 2000

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """Components (columns of ``vectors``) by falling variance, of ``rows`` different vectors."""

    rows: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    vectors: np.ndarray
    # Largest entry by which the whitened vectors' covariance differs from the identity.
    identity_error: float


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions of ``new`` that ``basis`` lacks, as an orthonormal set."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10 * max(sizes.max(initial=0), 1e-300)]
    return new


def _minres(product: Product, target: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``target``."""
    tiny = np.finfo(float).tiny
    solution = np.zeros_like(target)
    before, here = np.zeros_like(target), target
    size = np.linalg.norm(here, axis=0)
    size_before = np.ones_like(size)
    cosine, sine = -np.ones_like(size), np.zeros_like(size)
    carried, skipped, left = np.zeros_like(size), np.zeros_like(size), size
    step, step_before = np.zeros_like(target), np.zeros_like(target)
    for _ in range(steps):
        # Lanczos: the next direction, orthogonal to the last two.
        unit = here / np.maximum(size, tiny)
        new = product(unit) - before * (size / size_before)
        along = (unit * new).sum(axis=0)
        new = new - here * (along / np.maximum(size, tiny))
        before, here = here, new
        size_before, size = np.maximum(size, tiny), np.linalg.norm(new, axis=0)
        # One more rotation keeps the small system triangular.
        above, corner = cosine * carried + sine * along, sine * carried - cosine * along
        far, skipped, carried = skipped, sine * size, -cosine * size
        diagonal = np.maximum(np.hypot(corner, size), tiny)
        cosine, sine = corner / diagonal, size / diagonal
        step, step_before = (unit - far * step_before - above * step) / diagonal, step
        solution = solution + cosine * left * step
        left = sine * left
    return solution


def leading_components(product: Product, dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix with the columns of an array.
    """
    count = min(count, dimensions)
    most = min(dimensions, 4 * count)
    start = np.random.default_rng(0).normal(size=(dimensions, min(dimensions, 2 * count)))
    basis = _orthonormal(start, np.zeros((dimensions, 0)))
    images = product(basis)
    products, smallest, stalled = basis.shape[1], np.inf, 0
    while True:
        # Rayleigh-Ritz: the best approximations within the search space.
        within = basis.T @ images
        values, turns = np.linalg.eigh((within + within.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        found, moved = basis @ turns[:, :count], images @ turns[:, :count]
        residuals = moved - found * values[:count]
        sizes = np.linalg.norm(residuals, axis=0)
        scale = max(values[0], np.finfo(float).tiny)
        open_ones = sizes > 32 * np.finfo(float).eps * scale
        # Rounding in the sums may leave residuals just above the bound.
        stalled = stalled + 1 if sizes.max() > smallest / 2 else 0
        smallest = min(smallest, sizes.max())
        if not open_ones.any() or basis.shape[1] == dimensions or stalled > 3 and smallest < 1e-12 * scale:
            return values[:count], found
        if products > MOST_PRODUCTS:
            raise RuntimeError(f"components not found: residuals of {smallest / scale:.1e}")
        if basis.shape[1] + open_ones.sum() > most and most < dimensions:
            kept = turns[:, : 2 * count]
            basis, images = basis @ kept, images @ kept

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - found @ (found.T @ columns)
            columns = product(columns) - columns * values[:count][open_ones]
            return columns - found @ (found.T @ columns)

        new = _orthonormal(_minres(projected, -residuals[:, open_ones], INNER_STEPS), basis)
        new = new[:, : dimensions - basis.shape[1]]
        if not new.shape[1]:
            return values[:count], found
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
        products += INNER_STEPS * int(open_ones.sum()) + new.shape[1]


def _matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = 0, np.zeros(dimensions, np.int64)
        for batch in batches:
            rows += batch.num_rows
            sums += _matrix(batch.column(0), dimensions).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": range(dimensions), "sum": sums, "rows": [rows] * dimensions})

    totals = vectors.mapInArrow(summed, "at long, sum long, rows long").groupBy("at").agg(F.sum("sum"), F.sum("rows"))
    found = sorted(totals.collect())
    return (found[0][2] if found else 0), np.array([row[1] for row in found], np.int64)


def fit_whitening(vectors: DataFrame, dimensions: int, count: int = 16) -> Whitening:
    """Fit to the different vectors of the only column, an array of integers.

    Components without variance are left out, so one vector alone has none.
    """
    spark = vectors.sparkSession
    folder = f"{work_root(spark)}/whitening/{uuid.uuid4().hex}"
    vectors.distinct().write.parquet(f"{folder}/vectors")
    different = spark.read.schema(vectors.schema).parquet(f"{folder}/vectors")
    rows, sums = _sums(different, dimensions)
    nothing = Whitening(rows, sums, 0.0, np.zeros(0), np.zeros((dimensions, 0)), 0.0)
    if rows < 2:
        return nothing

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = (_matrix(batch.column(0), dimensions) * rows - sums) / rows
            yield pa.RecordBatch.from_pydict({"block": [block.tobytes()], "squares": [float((block**2).sum())]})

    different.mapInArrow(centred, "block binary, squares double").write.parquet(f"{folder}/centred")
    blocks = spark.read.schema("block binary, squares double").parquet(f"{folder}/centred")
    total_variance = blocks.agg(F.sum("squares")).first()[0] / rows

    def product(columns: np.ndarray) -> np.ndarray:
        shape = columns.shape

        def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for packed in batch.column(0):
                    block = np.frombuffer(packed.as_buffer(), np.float64).reshape(-1, dimensions)
                    total += block.T @ (block @ columns)
            yield pa.RecordBatch.from_pydict({"at": range(total.size), "part": total.ravel()})

        parts = blocks.select("block").mapInArrow(multiplied, "at long, part double").groupBy("at").agg(F.sum("part"))
        result = np.zeros(columns.size)
        for at, part in parts.collect():
            result[at] = part
        return result.reshape(shape) / rows

    variances, found = leading_components(product, dimensions, count)
    kept = variances > dimensions * np.finfo(float).eps * max(variances[0], 0)
    if not kept.any():
        return nothing
    variances, found = variances[kept], found[:, kept]
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(rows, sums, total_variance, variances, found, float(error))


def grid_cells(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of 1/steps, so that sums are exact and copies with little noise are equal."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long") + offset)


def whitened_vectors(
    vectors: DataFrame, count: int = 16, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Coordinates of all vectors on the leading components, scaled to variance one.

    One row per vector and component: the id, ``component`` from 1, ``n``
    (different vectors), ``deviation`` (squared distance of n times the vector
    from the sum of all, null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``.

    Vectors that are null or empty, hold null, non-finite or huge (beyond 1e12)
    entries, or are of another length than most are left out.  Repeated vectors
    count once for the fit, and each gets its rows.  Other columns are left out.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) <= 1e12))
    found = vectors.where(usable & (F.size(vector_col) > 0)).select(
        F.col(id_col).alias("id"), grid_cells(F.col(vector_col)).alias("cells")
    )
    lengths = found.groupBy(F.size("cells").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = common["size"] if common else 1
    found = found.where(F.size("cells") == dimensions)
    fit = fit_whitening(found.select("cells"), dimensions, count)
    scaled = fit.vectors / np.sqrt(fit.variances)
    explained = fit.variances / fit.total_variance if fit.total_variance else fit.variances
    schema = T.StructType([
        T.StructField(id_col, vectors.schema[id_col].dataType),
        *(T.StructField(*f) for f in (("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()))),
        *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")),
    ])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        components = len(fit.variances)
        for batch in batches:
            apart = _matrix(batch.column("cells"), dimensions) * fit.rows - fit.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            rows = np.repeat(np.arange(len(apart)), components)
            columns = [
                batch.column("id").take(pa.array(rows)),
                np.tile(np.arange(1, components + 1, dtype=np.int32), len(apart)),
                np.full(len(rows), fit.rows),
                pa.array((apart**2).sum(axis=1)[rows], mask=~fits[rows]),
                (apart / fit.rows @ scaled).ravel(),
                np.tile(explained, len(apart)),
                np.full(len(rows), fit.identity_error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=schema.names)

    return found.mapInArrow(project, schema)
