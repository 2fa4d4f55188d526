"""Whitening against dense linear algebra on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from lakeload.llm import whitening

VECTORS = "vec_id long, embedding array<double>, id string, cells int"


@pytest.mark.parametrize("dimensions, count", [(5, 16), (64, 16), (300, 8)])
def test_components_equal_dense_ones(dimensions, count):
    rng = np.random.default_rng(dimensions)
    turn, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    matrix = turn * np.linspace(1, 4, dimensions) ** 3 @ turn.T
    values, vectors = whitening.leading_components(lambda columns: matrix @ columns, dimensions, count)
    expected, expected_vectors = np.linalg.eigh(matrix)
    count = min(count, dimensions)
    assert np.allclose(values, expected[::-1][:count], rtol=1e-13)
    cosines = np.abs((vectors * expected_vectors[:, ::-1][:, :count]).sum(axis=0))
    assert np.allclose(cosines, 1, atol=1e-12)


def test_whitened_vectors_equal_dense_ones(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(size=(400, 24)) * np.linspace(0.2, 3, 24)
    table[300:] = table[:100]
    odd = [None, [], [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] + [0.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist() if hasattr(v, "tolist") else v, "x", 1) for i, v in enumerate([*table, *odd])]
    got = whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert len(got) == 400 * 16

    cells = np.floor(64 * table).astype(int) + 1_000_000
    different = np.unique(cells, axis=0)
    n, sums = len(different), different.sum(axis=0)
    assert set(got.n) == {n == 300 and n}
    apart = [[n * int(x) - int(s) for x, s in zip(row, sums)] for row in cells]
    values, vectors = np.linalg.eigh(np.cov(different.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    expected = np.array(apart) / n @ vectors / np.sqrt(values)
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((wide * expected).sum(axis=0))
    assert np.allclose(wide * signs, expected, atol=1e-9)
    assert got.groupby("vec_id").deviation.first().tolist() == [sum(a * a for a in row) for row in apart]
    shares = got.groupby("component").explained.first()
    assert np.allclose(shares, values / np.trace(np.cov(different.T, bias=True)), rtol=1e-10)
    assert 0 <= got.identity_error[0] < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.whitened_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(3)], VECTORS)
    assert whitening.whitened_vectors(same).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", 1) for i in range(3)], VECTORS)
    assert whitening.whitened_vectors(line).count() == 3
