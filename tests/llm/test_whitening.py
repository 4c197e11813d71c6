"""Whitening against NumPy's eigenvectors and exact Python integers."""

from __future__ import annotations

from math import floor, inf, nan

import numpy as np
import pytest

from forgewatch.llm.whitening import leading_eigenvectors, whiten, whitened_embeddings


def plain(vectors: list) -> tuple:
    """Distinct fixed-point vectors, and eigenvalues and eigenvectors of their covariance, largest first."""
    x = sorted({tuple(floor(64 * float(c)) + 1_000_000 for c in v) for v in vectors})
    y = np.array(x) - 1_000_000.0
    values, axes = np.linalg.eigh(np.cov(y.T, bias=True))
    return x, values[::-1], axes[:, ::-1]


def check(rows: list, vectors: dict) -> None:
    x, values, axes = plain(list(vectors.values()))
    n, sums = len(x), [sum(c) for c in zip(*x)]
    for r in rows:
        own = [floor(64 * float(c)) + 1_000_000 for c in vectors[r.vec_id]]
        assert r.n == n and r.deviation == sum((n * c - s) ** 2 for c, s in zip(own, sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    for k in {r.component for r in rows}:
        own = [r for r in rows if r.component == k]
        y = np.array([[floor(64 * float(c)) + 1_000_000 - s / n for c, s in zip(vectors[r.vec_id], sums)] for r in own])
        want, got = y @ axes[:, k - 1] / np.sqrt(values[k - 1]), np.array([r.whitened for r in own])
        assert np.allclose(got, want * np.sign(want @ got), atol=1e-7)


def test_embeddings_match_numpy(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in table
               if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    rows = whitened_embeddings(spark, sf_small).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == sorted((i, k) for i in vectors for k in range(1, 17))
    check(rows, vectors)


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<double>, x int, n int, component int"
    good = {1: [0.0, 1.0, 0.5], 2: [0.0, 1.0, 0.5], 3: [2.0, -1.0, 0.25], 4: [5.0, 3.0, -7.0], 5: [1.0, 1.0, 1e3]}
    rows = [(i, v) for i, v in good.items()] + [(5, good[5]), (10, None), (11, []), (12, [1.0, None, 2.0]), (13, [nan, 1.0, 1.0]),
                                                (14, [inf, 1.0, 1.0]), (15, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], schema)
    got = whiten(df).collect()
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, k) for i in [*good, 5] for k in (1, 2, 3))
    check(got, good)
    for empty in (df.limit(0), df.filter("embedding is null"), df.filter("vec_id < 3")):
        assert whiten(empty).count() == 0
    far = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (None, [3.0, 5.0])], "vec_id long, embedding array<double>")
    got = whiten(far).collect()
    assert len(got) >= 3 and all(np.isfinite(r.whitened) for r in got) and {r.vec_id for r in got} == {1, 2, None}


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1, 1, 1, 1], [7, 0, 0, 0, 0], [1, 1 - 1e-12, 0.5, 1e-9, 0],
                                    [0, 0, 0, 0, 0]])
def test_eigenvectors_of_clusters(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    matrix = turn @ np.diag(values) @ turn.T
    for a in (matrix, np.diag(values).astype(float)):
        got, axes = leading_eigenvectors((a + a.T) / 2, 4)
        assert np.allclose(got, values[:4], atol=1e-12)
        assert np.allclose(axes.T @ axes, np.eye(4), atol=1e-12)
        assert np.allclose(a @ axes, axes * got, atol=1e-11)
