"""Whitening against numpy's own eigenvectors, and eigenvalues that are equal, close or zero."""

from __future__ import annotations

import math

import numpy as np
import pytest

from openitems.llm import spectrum, whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 1.2, 64), np.repeat([3.0, 2.0, 1.0], 9), np.ones(20), [5.0, 0, 0, 0], [7.0], [2.0, -1.0],
    np.geomspace(1, 1e-14, 40), np.append(np.full(30, 1.0), 1 + 1e-9), 1e9 * np.arange(1.0, 30)])
def test_largest_eigenpairs(values):
    n = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(n).normal(size=(n, n)))
    matrix = turn * np.array(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = spectrum.largest_eigenpairs(matrix, 8)
    scale = np.abs(matrix).max()
    assert len(got) == min(n, 8)
    assert np.allclose(got, np.sort(values)[::-1][:8], atol=1e-13 * n * scale)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13 * n * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-13


def test_count_above():
    matrix = np.diag([1.0, 2, 2, 5]) + np.full((4, 4), 0.1)
    values = np.linalg.eigvalsh(matrix)
    diagonal, beside = spectrum.tridiagonal(matrix)
    for shift in (0, 1.05, 2.05, 3, 6):
        assert spectrum.count_above(diagonal, beside, shift) == (values > shift).sum()


def usable(vector):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


def test_whole_table(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    rows = sorted((i, v) for i, v in rows if usable(v))
    x = np.floor(1024 * np.array([v for _, v in rows], float)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[:-9:-1], vectors[:, :-9:-1]
    want = centred @ vectors / np.sqrt(values)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = whitening.whitened_embeddings(spark, odd).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(i, k) for i, _ in rows for k in range(1, 9)]
    assert [r.deviation for r in got[::8]] == deviation.tolist()
    found = np.array([r.whitened for r in got]).reshape(n, 8)
    found *= np.sign((found * want).sum(axis=0))
    assert np.abs(found - want).max() < 1e-9
    assert np.allclose([r.explained for r in got[:8]], values / np.trace(centred.T @ centred / n), rtol=1e-10)
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-10
    assert np.abs(found.T @ found / n - np.eye(8)).max() < 1e-10


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 1.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [1.0]), (8, [1e300, 0.0])]
    vectors = spark.createDataFrame([(i, v, "old", i) for i, v in rows],
                                    "vec_id long, embedding array<double>, whitened string, extra long")
    fitted, error = whitening.fit_whitening(vectors)
    got = whitening.with_whitened(vectors, fitted).orderBy("vec_id").collect()
    assert fitted.n == 3 and error < 1e-12
    # Only the first entry varies: one component, no matter how many were asked for.
    assert [r.vec_id for r in got] == [None, 1, 1] and {len(r.whitened) for r in got} == {1}
    assert np.allclose(np.abs([r.whitened[0] for r in got]), [2 ** 0.5, 0.5 ** 0.5, 0.5 ** 0.5])
    assert [r.deviation for r in got] == [4096 ** 2, 2048 ** 2, 2048 ** 2]
    nothing = vectors.limit(0)
    fitted, _ = whitening.fit_whitening(nothing)
    assert whitening.with_whitened(vectors, fitted).collect() == []


def test_deviation_beyond_64_bits():
    x, n = np.array([[0], [10], [1 << 40]]), 1 << 24
    assert whitening.exact_deviation(x[:2], n, [0]).to_pylist() == [0, 100 * n * n]
    assert whitening.exact_deviation(x, n, [0]).to_pylist() == [0, 100 * n * n, None]
