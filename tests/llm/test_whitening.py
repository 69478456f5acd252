"""Whitening against a plain computation with numpy's own eigenvalue solver, and its odd cases."""

import numpy as np
import pytest

from cohortlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def test_eigenvalues_are_counted_and_found_in_order():
    draw = np.random.default_rng(5)
    for size in (1, 2, 9, 40):
        a = draw.standard_normal((size, size))
        a = a @ a.T
        expected, vectors = np.linalg.eigh(a)
        below = whitening.tridiagonal(a)
        for shift in np.linspace(-1, expected[-1] + 1, 25):
            assert whitening.eigenvalues_above(*below, shift) == (expected > shift).sum()
        k = min(4, size)
        values, found = whitening.leading_eigenpairs(a, k)
        assert np.allclose(values, expected[::-1][:k], rtol=1e-12)
        assert np.allclose(np.abs((vectors[:, ::-1][:, :k] * found).sum(axis=0)), 1)


def test_equal_eigenvalues_get_orthogonal_vectors():
    values, vectors = whitening.leading_eigenpairs(np.diag([1.0, 3, 3, 2, 3]), 4)
    assert np.allclose(values, [3, 3, 3, 2]) and np.allclose(vectors.T @ vectors, np.eye(4))


def test_equals_a_plain_computation(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "x")] * 50
    odd = [(900, None, None), (901, [1.0, None, 2.0, 3.0, 4.0, 5.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    model = whitening.fit(df)
    got = whitening.whiten(df, model).toPandas()
    x = np.floor(vectors * 256).astype(int)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-9
    assert len(got) == 4 * len(rows) and set(got.vec_id) == set(range(300))
    one = got.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    assert np.allclose(np.abs(one.whitened.to_numpy().reshape(-1, 4)), np.abs(centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])))
    assert [int(d) for d in one.deviation[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(one.explained[:4], values[::-1][:4] / np.trace(covariance))


def test_deviation_stays_exact_beyond_64_bits(spark):
    df = spark.createDataFrame([(1, [1e12, 0.0], ""), (2, [-1e12, 1.0], ""), (3, [1e300, 0.0], "")], SCHEMA)
    x = np.array([[256 * 10**12, 0], [-256 * 10**12, 256], [2**63 - 1, 0]], object)
    expected = ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    got = dict(whitening.whiten(df, whitening.fit(df)).where("component = 1").select("vec_id", "deviation").collect())
    assert [got[k] and int(got[k]) for k in (1, 2, 3)] == [e if e < 10**38 else None for e in expected]


@pytest.mark.parametrize("rows", [[], [(1, None, "")]])
def test_no_vectors(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    assert whitening.fit(df) is None
    assert whitening.whiten(df, None).columns == ["vec_id", "component", "deviation", "whitened", "explained"]
    assert whitening.whiten(df, None).isEmpty()


def test_a_component_without_spread_is_null(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0], ""), (2, [2.0, 5.0], "")], SCHEMA)
    got = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(df, whitening.fit(df)).collect()}
    assert abs(got[1, 1]) == pytest.approx(1) and got[1, 2] is None
    same = spark.createDataFrame([(1, [1.0, 5.0], "")] * 3, SCHEMA)
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [None] * 6
