"""Whitening against NumPy's eigenvectors, and its exact parts against direct computation."""

import numpy as np
import pytest

from editquiz.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<float>, n int, x string").repartition(3)


def by_vector(found):
    out = {}
    for r in found:
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900 + i, data[0].tolist()) for i in range(50)]
    bad = [(-1, None), (-2, []), (-3, [float("nan")] * 7), (-4, [1.0, None] + [0.0] * 5), (-5, [float("-inf")] * 7), (-6, [1e30] * 7)]
    found = by_vector(whitening.whiten_vectors(table(spark, rows + bad), 5).collect())
    x = np.floor(64 * data.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    assert set(found) == {i for i, _ in rows}
    got = np.array([[found[i][c].whitened for c in range(1, 6)] for i in range(300)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [found[i][1].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    some = found[900][2]
    assert some.n == n and some.whitened == found[0][2].whitened and some.identity_error < 1e-9
    assert some.explained == pytest.approx(values[1] / np.trace(centred.T @ centred / n))


def test_repeated_eigenvalues_and_other_lengths(spark):
    """The corners of a cube vary equally in all directions; a constant third direction has no component."""
    cube = [(8 * a + 4 * b + 2 * c, [float(a), float(b), float(c), 1.0]) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    other = [(100, [1.0]), (101, [3.0])]
    found = by_vector(whitening.whiten_vectors(table(spark, cube + other)).collect())
    white = np.array([[found[i][c].whitened for c in sorted(found[i])] for i, _ in cube])
    assert white.shape == (8, 3) and np.allclose(white.T @ white / 8, np.eye(3))
    assert sorted(abs(found[i][1].whitened) for i in (100, 101)) == pytest.approx([1, 1]) and len(found[100]) == 1


def test_tables_without_variance(spark):
    assert whitening.whiten_vectors(table(spark, [])).collect() == []
    assert whitening.whiten_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []


def test_exact_polynomial(spark):
    """(t - 1)(t - 4)^2 (t - 10^30) of a matrix with these eigenvalues."""
    matrix = np.diag(np.array([4, 1, 10**30, 4], object))
    poly = whitening.characteristic_polynomial(spark, matrix)
    want = [1]
    for root in (1, 4, 4, 10**30):
        want = [a - root * b for a, b in zip([0, *want], [*want, 0], strict=True)]
    assert poly == want
    assert [r >> whitening.ROOT_BITS for r in whitening.largest_roots(poly, 3)] == [10**30, 4, 4]


def test_exact_products():
    x = np.random.default_rng(1).integers(-(1 << 31), 1 << 31, (50, 3))
    assert (whitening._products(x) == x.T.astype(object) @ x.astype(object)).all()
