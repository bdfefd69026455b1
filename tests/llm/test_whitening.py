"""Whitened vectors against an eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from callboard.llm.bidiagonal import right_singular_vectors
from callboard.llm.whitening import whitened_vectors


def vectors(spark, rows):
    """The vectors beside columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, n int, vector string")


def test_equals_eigenvectors_of_the_covariance(spark):
    entries = np.random.default_rng(1).normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0]
    good = [(k, [float(np.float32(c)) for c in row]) for k, row in enumerate(entries)] + [(0, [1.0] * 5 + [0.0])] * 2
    odd = [(900, None), (901, [None, *[1.0] * 5]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, []), (905, [1.0])]
    rows = whitened_vectors(vectors(spark, good + odd).repartition(4)).collect()

    x = np.floor(64 * np.array([row for _, row in good])).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variances, directions = variances[:0:-1], directions[:, :0:-1]
    white = centred @ directions / np.sqrt(variances)

    assert len(rows) == 302 * 5 and {r["n"] for r in rows} == {302}
    assert len({r["identity_error"] for r in rows}) == 1 and rows[0]["identity_error"] < 1e-9
    exact = ((302 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    signs = {}
    for r in rows:
        k, c = r["vec_id"], r["component"] - 1
        assert r["explained"] == pytest.approx(variances[c] / variances.sum(), rel=1e-9)
        if k:
            assert r["deviation"] == exact[k]
            sign = signs.setdefault(c, np.sign(r["whitened"] * white[k, c]))
            assert r["whitened"] == pytest.approx(sign * white[k, c], abs=1e-8)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_that_differs(spark, rows):
    assert whitened_vectors(vectors(spark, rows)).collect() == []


def test_sums_beyond_64_bits_are_null(spark):
    rows = whitened_vectors(vectors(spark, [(k, [k * 1e8, 0.0]) for k in range(3)])).collect()
    assert {r["vec_id"]: r["deviation"] for r in rows} == {0: None, 1: 0, 2: None}


def orthogonal(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


@pytest.mark.parametrize(
    "values",
    [[1.0] * 9, [0.0] * 4, [3.0], [5.0] * 6 + [2.0] * 5 + [0.0] * 3, 10.0 ** -np.arange(12), 1 + 1e-9 * np.arange(10), np.arange(1.0, 80)],
)
def test_singular_vectors(values):
    rng = np.random.default_rng(2)
    size = len(values)
    matrix = orthogonal(rng, size) * values @ orthogonal(rng, size)
    found, right = right_singular_vectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
    assert np.allclose(right.T @ right, np.eye(size), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ right, right * found**2, atol=1e-12 * max(max(values), 1) ** 2)
