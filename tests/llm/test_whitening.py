"""Exact components against numpy's, and whitened vectors on made-up embeddings."""

import numpy as np
import pytest

from casewise.llm.exact_roots import characteristic_polynomial, leading_eigenpairs
from casewise.llm.whitening import whiten


@pytest.mark.parametrize("size", [1, 2, 3, 6])
def test_eigenpairs_equal_those_of_floating_point(size):
    rng = np.random.default_rng(size)
    for k in range(12):
        b = rng.integers(-4, 5, (size, k + 1))
        m = np.diag(np.arange(size) // 2) if k == 0 else b @ b.T
        polynomial = characteristic_polynomial(m.tolist())
        assert np.allclose(polynomial[::-1], np.poly(m), rtol=1e-6, atol=1e-3)
        pairs = leading_eigenpairs(m.tolist(), 16)
        values = [float(value) for value, _ in pairs]
        expected = np.linalg.eigvalsh(m)[::-1]
        assert np.allclose(values, expected[expected > 1e-9])
        if pairs:
            vectors = np.array([vector for _, vector in pairs])
            assert np.allclose(vectors @ vectors.T, np.eye(len(pairs)), atol=1e-14)
            assert np.allclose(m @ vectors.T, vectors.T * values, atol=1e-11)


def test_nearly_equal_eigenvalues_are_told_apart():
    big = 10 ** 20
    (first, x), (second, y) = leading_eigenpairs([[big + 1, 1], [1, big]], 2)
    assert 2.2 < float(first - second) < 2.3
    assert abs(np.dot(x, y)) < 1e-15 and abs(x[0] / x[1] - (1 + 5 ** .5) / 2) < 1e-12


def test_whitened_vectors_are_uncorrelated_and_copies_count_once(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).tolist()
    rows = list(enumerate(vectors)) + [(100 + i, vectors[0]) for i in range(30)]
    bad = [(200, None), (201, []), (202, [1.0, 2.0]), (203, [None, 1., 1., 1., 1.]),
           (204, [float("nan"), 1., 1., 1., 1.]), (205, [float("inf"), 1., 1., 1., 1.])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + bad],
                                  "vec_id long, embedding array<double>, n int")
    got = whiten(table, components=4).collect()
    assert len(got) == 4 * len(rows)
    x = np.floor(np.array(vectors) * 64)
    assert {r.n for r in got} == {60} and got[0].identity_error < 1e-12
    far = {r.vec_id: r.deviation for r in got}
    assert far[3] == ((60 * x[3] - x.sum(0)) ** 2).sum() and far[0] == far[129]
    variances = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    by_component = {r.component: r.explained for r in got}
    assert np.allclose([by_component[i] for i in (1, 2, 3, 4)], (variances / variances.sum())[:4])
    white = np.zeros((60, 4))
    for r in got:
        if r.vec_id < 60:
            white[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(white.T @ white / 60, np.eye(4))


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1., 2.]), (2, [1., 2.])],
                                  "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
