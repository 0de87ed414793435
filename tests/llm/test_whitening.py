"""Whitening against a plain eigendecomposition; vectors and matrices are made up for the test."""

import numpy as np
import pytest

from tierload.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, steps string, dims string"


@pytest.mark.parametrize("size, kind", [(1, "wide"), (3, "wide"), (40, "wide"), (40, "close"), (40, "equal"), (40, "flat"), (12, "zero")])
def test_largest_components(size, kind):
    draw = np.random.default_rng(size)
    turn, _ = np.linalg.qr(draw.normal(size=(size, size)))
    values = np.sort(draw.uniform(1, 100, size))[::-1]
    if kind == "close":
        values = 50 - 0.01 * np.arange(size)
    elif kind == "equal":
        values[2:7] = values[3]
    elif kind == "flat":
        values[2:] = 0
    elif kind == "zero":
        values[:] = 0
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.largest_components(matrix)
    many = min(4, int((values > 1e-9).sum()))
    assert len(found) == many and np.allclose(found, values[:many], rtol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(many), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-11
    for bound in (-1.0, 0.5, 49.805, 1000.0):
        assert whitening.count_above(matrix, bound) == int((values > bound).sum())


def test_rows_equal_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(150, 10)) * np.linspace(2, 0.3, 10) + 1000).astype("f4")
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)] + [(500 + i, vectors[3].tolist(), None, None) for i in range(400)] + [(3, vectors[3].tolist(), None, None)]
    odd = [(900, None), (901, [None] * 10), (902, [float("nan")] * 10), (903, [float("-inf")] * 10), (904, []), (905, [1.0, 2.0])]
    found = whitening.whiten_vectors(spark.createDataFrame(rows + [(*r, None, None) for r in odd], SCHEMA)).collect()
    x = np.floor(256 * vectors.astype("f8")).astype("i8")
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, turn = np.linalg.eigh(covariance)
    want = centred @ turn[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted((r.vec_id, r.component) for r in found) == sorted((r[0], c) for r in rows for c in (1, 2, 3, 4))
    for c in range(4):
        own = {r.vec_id: r for r in found if r.component == c + 1}
        got = np.array([own[i].whitened for i in range(n)])
        assert np.allclose(got * np.sign(got @ want[:, c]), want[:, c], atol=1e-9)
        assert own[500].whitened == own[3].whitened and own[3].n == n
        assert own[7].explained == pytest.approx(values[::-1][c] / values.sum()) and own[7].identity_error < 1e-9
        assert all(own[i].deviation == int(((n * x[i] - sums) ** 2).sum()) for i in range(n))


def test_no_variance_gives_no_rows(spark):
    assert whitening.whiten_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], None, None)] * 3, SCHEMA)).count() == 0


def test_numbers_beyond_64_bits():
    model = whitening.Whitening(3, (3 * 2**40, 0), np.ones(2), np.eye(2), 1.0)
    assert model.deviations(np.array([[2**40 + 1, 0], [2**41, 0]])) == [9, None]
    assert model.centred(np.array([[2**40 + 1, 0]])).tolist() == [[1.0, 0.0]]
