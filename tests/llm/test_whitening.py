"""Whitened vectors against the eigenvectors of a covariance matrix worked out in one place."""

import numpy as np
import pytest

from civicload.llm import queries, whitening


def _expected(x):
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    centred = (n * fit - s) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return n, ((n * x - s) ** 2).sum(axis=1), (n * x - s) / n @ vectors / np.sqrt(np.maximum(values, 1e-300)), values / values.sum()


def _check(rows, names, x, k=4):
    n, far, white, share = _expected(x)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == k * len(x)
    for c in range(1, k + 1):
        own = np.array([got[i, c].whitened for i in names])
        sign = np.sign(own @ white[:, c - 1])
        assert np.allclose(own, sign * white[:, c - 1], rtol=1e-9, atol=1e-9)
        assert all(got[i, c].explained == pytest.approx(share[c - 1], rel=1e-9) for i in names)
    assert [got[i, 1].deviation for i in names] == far.tolist()
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9


def test_whitened_table(spark, tables_root):
    table = spark.read.parquet(f"{tables_root}/odd/embeddings.parquet")
    usable = [(r.vec_id, r.embedding) for r in table.collect()
              if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.floor(256 * np.array([v for _, v in usable], "float32").astype("float64")).astype("int64")
    rows = queries.whitened_vectors(spark, f"{tables_root}/odd").distinct().collect()
    names, first = np.unique([i for i, _ in usable], return_index=True)
    n, far, white, _ = _expected(x)
    got = {(r.vec_id, r.component): r for r in rows}
    for at, i in zip(first, names.tolist()):
        assert got[i, 1].deviation == far[at] and got[i, 1].n == n
        assert abs(got[i, 2].whitened) == pytest.approx(abs(white[at, 1]), rel=1e-8, abs=1e-8)


def test_nearly_dependent_columns(spark):
    pick = np.random.default_rng(4)
    x = pick.integers(-10**6, 10**6, (300, 6))
    x = np.column_stack([x, x[:, 0] + pick.integers(0, 2, 300), 10**9 + x[:, 1]])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, v array<long>")
    fit = whitening.fit_whitening(table, components=8)
    exact = np.linalg.svd((len(x) * x - x.sum(axis=0)) / len(x), compute_uv=False) ** 2 / len(x)
    assert np.allclose(fit.variances[:7], exact[:7], rtol=1e-6) and fit.variances[7] == 0
    got = whitening.whiten_vectors(table).collect()
    _check(got, range(300), x)


def test_vectors_without_variance(spark):
    schema = "vec_id long, v array<long>, component int"
    rows = [(1, [3, 4], 0), (2, [3, 4], 0), (3, None, 0), (None, [3, 4], 0), (4, [], 0)]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in got} == {(1, 0, None, 0.0, 0.0)}
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    big = [(1, [3 * 10**9, 0], 0), (2, [-3 * 10**9, 1], 0)]
    got = whitening.whiten_vectors(spark.createDataFrame(big, schema)).collect()
    assert {r.deviation for r in got} == {None} and {round(abs(r.whitened), 9) for r in got if r.component == 1} == {1.0}
