"""Whitened vectors against numpy's eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from candela.llm.whitening import fit_whitening, on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened(spark, vectors, k=4):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
    grid = on_grid(spark.createDataFrame(rows, SCHEMA))
    model = fit_whitening(grid, k)
    return model, whiten(grid, model).toPandas()


def check(model, found, vectors, k):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    values, _ = np.linalg.eigh(np.cov(fit.T, bias=True))
    values = values[::-1][:k]
    assert model.n == len(fit) and np.allclose(model.variances, values, rtol=1e-12) and model.identity_error < 1e-10
    covariance = np.cov(fit.T, bias=True)
    assert np.abs(covariance @ model.components - model.components * model.variances).max() < 1e-11 * values[0]
    by_row = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(by_row, (x - fit.mean(0)) @ model.components / np.sqrt(model.variances), atol=1e-10)
    one = found[found.component == 1].sort_values("vec_id")
    assert one.deviation.tolist() == [int(d) for d in ((len(fit) * x - fit.sum(0)) ** 2).sum(1)]
    assert np.allclose(found[found.vec_id == found.vec_id.min()].explained, values / np.trace(covariance))


def test_equals_numpy_also_with_a_frequent_vector(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 24)) * np.linspace(1, 2, 24)
    check(*whitened(spark, [*vectors, *[vectors[0]] * 200]), [*vectors, *[vectors[0]] * 200], 4)


def test_finds_equal_variances(spark):
    vectors = np.concatenate([np.eye(6), -np.eye(6)]) * [4, 4, 4, 2, 2, 1]
    model, found = whitened(spark, vectors)
    assert np.allclose(model.variances / model.variances[0], [1, 1, 1, 0.25]) and model.identity_error < 1e-12
    assert len(found) == 12 * 4


@pytest.mark.parametrize("vectors,components", [
    ([[1, 2, 3]], 0), ([[1, 2, 3]] * 3, 0), ([[0, 0], [1, 1], [2, 2]], 1), ([[1], [2], [4]], 1), ([[1, 2], [3]], 1), ([], 0), ([None, []], 0)])
def test_vectors_that_vary_in_few_directions(spark, vectors, components):
    model, found = whitened(spark, vectors)
    assert len(model.variances) == components and len(found) == components * len(vectors)


def test_leaves_out_unusable_vectors_and_keeps_large_ones(spark):
    good = [[1e6, 2], [-1e6, 5], [0.5, 1e6]]
    model, found = whitened(spark, [None, [1, None], [float("nan"), 1], [float("inf"), 1], *good])
    assert set(found.vec_id) == {4, 5, 6} and model.n == 3
    x = np.floor(np.array(good) * 256).astype(int).astype(object)
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == ((3 * x - x.sum(0)) ** 2).sum(1).tolist()
