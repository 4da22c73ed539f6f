"""Singular values and vectors against numpy, and whitened rows against their definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstar.llm.whitening import bidiagonal, fit_whitening, quantised, right_vectors, squared_singular_values, whiten

RANDOM = np.random.default_rng(5)
MATRICES = {
    "plain": RANDOM.normal(size=(60, 20)),
    "graded": RANDOM.normal(size=(60, 20)) @ np.diag(10.0 ** -np.linspace(0, 9, 20)),
    "all alike": np.vstack([np.eye(12), -np.eye(12)]),
    "in pairs": np.kron(np.eye(2), RANDOM.normal(size=(30, 8))),
    "few directions": RANDOM.normal(size=(40, 3)) @ RANDOM.normal(size=(3, 9)),
    "one column": RANDOM.normal(size=(4, 1)),
}


@pytest.mark.parametrize("rows", MATRICES.values(), ids=MATRICES)
def test_values_and_vectors_of_a_triangle(rows):
    diagonal, above, v = bidiagonal(np.linalg.qr(rows, mode="r"))
    values = squared_singular_values(diagonal, above)
    exact = np.linalg.svd(rows, compute_uv=False) ** 2
    real = exact > exact[0] * 1e-20
    assert np.allclose(values[real], exact[real], rtol=1e-6, atol=0) and (values[~real] < exact[0] * 1e-20).all()
    vectors = v @ right_vectors(diagonal, above, values[real])
    assert np.allclose(vectors.T @ vectors, np.eye(real.sum()), atol=1e-9)
    assert np.allclose(rows.T @ (rows @ vectors), vectors * values[real], atol=1e-9)


def test_far_vectors_are_whitened_exactly_enough(spark):
    x = RANDOM.integers(-40, 40, size=(300, 6)) @ RANDOM.integers(-2, 3, size=(6, 6)) + 10**9
    odd = [(-1, None, 0), (-2, [1, None, 3, 4, 5, 6], 0), (-3, [1, 2], 0), (-4, [], 0)]
    table = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(x)] + odd, "id int, x array<long>, vector int")
    model = fit_whitening(table, "x", components=4)
    got = {r["id"]: r["whitening"] for r in whiten(table, "x", model).collect()}
    assert model.n == 300 and sorted(got) == list(range(300)) and model.identity_error < 1e-9
    whitened = np.array([got[i]["components"] for i in range(300)])
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-6)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    sums = [int(s) for s in x.sum(axis=0)]
    assert all(got[i]["deviation"] == sum((300 * int(c) - s) ** 2 for c, s in zip(r, sums)) for i, r in enumerate(x))


@pytest.mark.parametrize("rows", [[], [[0, 0]] * 3, [[7, 10**6]]], ids=["empty", "equal", "single"])
def test_no_variation_gives_no_components(spark, rows):
    table = spark.createDataFrame([(r,) for r in rows], "x array<long>")
    model = fit_whitening(table, "x")
    assert [len(r["whitening"]["components"]) for r in whiten(table, "x", model).collect()] == [0] * len(rows)


def test_vectors_with_a_bad_entry_are_null_when_quantised(spark):
    rows = [([0.5, -0.1],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(quantised(F.col("v"), 10)).collect()]
    assert got == [[5, -2], None, None, None, None]
