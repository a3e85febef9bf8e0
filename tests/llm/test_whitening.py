"""Whitening against numpy's dense eigenvalue solver, and odd vectors."""

import os

import duckdb
import numpy as np
import pytest

from rostersync.llm import queries, whitening


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_whole_table(spark, data_root, name):
    folder = os.path.join(data_root, name)
    table = duckdb.sql(f"select vec_id, embedding from '{folder}/embeddings.parquet'").fetchall()
    good = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in table
            if v is not None and None not in v and np.isfinite(v).all()]
    fit = np.array(sorted({tuple(x) for _, x in good}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = queries.whitened_embeddings(spark, folder).toPandas()
    assert len(got) == 4 * len(good) and (got.n == n).all() and got.identity_error.max() < 1e-9
    for k in range(1, 5):
        mine = got[got.component == k].sort_values(["vec_id", "deviation", "whitened"], kind="stable")
        want = sorted((i, int(((n * x - sums) ** 2).sum()), float((x - sums / n) @ vectors[:, -k] / np.sqrt(values[-k]))) for i, x in good)
        assert mine.vec_id.tolist() == [w[0] for w in want] and mine.deviation.tolist() == [w[1] for w in want]
        other = np.array([w[2] for w in want])
        assert min(abs(mine.whitened - other).max(), abs(mine.whitened + other).max()) < 1e-9
        assert np.allclose(mine.explained, values[-k] / values.sum(), rtol=1e-9)


def spectrum(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.arange(40.0), np.ones(20), np.array([5, 5, 5, 5, 5, 5, 1, 0, 0]), np.array([1e9, 1, 1, 1e-2, 0]),
    np.array([2.0]), np.array([3, 3 - 1e-9, 1, 0.5, 0.5, 0.5]), np.geomspace(1, 1e-12, 60),
    1000 + np.random.default_rng(4).random(64), np.append(1000 + np.random.default_rng(5).random(200), 5000)])
def test_components_of_known_spectra(values):
    matrix = spectrum(np.sort(values))
    found, vectors = whitening.strongest_components(matrix, 4)
    want = np.sort(values)[::-1][:4]
    want = want[want > 1e-13 * values.sum()]
    assert np.allclose(found, want, rtol=1e-6, atol=1e-12 * values.sum())
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * values.sum())


def test_inertia_counts():
    rng = np.random.default_rng(2)
    for _ in range(30):
        values = rng.standard_normal(12).round(1)
        matrix = spectrum(values, rng.integers(1000))
        assert whitening.eigenvalues_above(matrix, 0.05) == (values > 0.05).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0.0) == 1


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.0, 1.0], "x"), (1, [0.0, 1.0], "x"), (None, [1.0, -1.0], "x"), (2, None, "x"), (3, [nan, 1.0], "x"),
            (4, [inf, 1.0], "x"), (5, [1.0], "x"), (6, [], "x"), (7, [None, 1.0], "x"), (8, [0.5, 0.25], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string")
    got = whitening.whiten(table).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (8, 1), (8, 2)]
    assert {r.n for r in got} == {3} and max(r.identity_error for r in got) < 1e-9
    for few in (table.limit(0), table.where("vec_id = 1"), table.where("vec_id = 2")):
        assert whitening.whiten(few).collect() == []
    # Deviations beyond 64 bits stay exact.
    large = spark.createDataFrame([(1, [1e12, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {int(r.deviation) for r in whitening.whiten(large).collect()} == {(256 * 10**12) ** 2}
