"""Whitened embeddings against a plain eigendecomposition over small rows made up for the tests."""

import math

import numpy as np
import pytest

from leaguelens.llm.whitening import whiten


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, component string").repartition(3)


def expected(rows):
    """By vec_id: deviation and absolute whitened coordinates, and the explained shares."""
    x = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v in enumerate(rows) if v and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.unique(np.array(list(x.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    n, sums = len(fit), fit.sum(axis=0)
    return {i: (int(((n * v - sums) ** 2).sum()), np.abs((v - fit.mean(axis=0)) @ vectors / np.sqrt(values))) for i, v in x.items()}, values / fit.var(axis=0).sum()


def test_matches_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((300, 12)) * np.linspace(1, 0.2, 12)).tolist()
    rows += rows[:40] + [rows[0]] * 200 + [None, [], [1.0] * 11, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11]
    want, explained = expected([r if r and len(r) == 12 else None for r in rows])
    got = {}
    for r in whiten(frame(spark, rows)).collect():
        assert r.n == 300 and r.identity_error < 1e-9 and r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        got.setdefault(r.vec_id, {})[r.component] = (r.deviation, abs(r.whitened))
    assert got.keys() == want.keys()
    for i, (deviation, whitened) in want.items():
        assert {d for d, _ in got[i].values()} == {deviation}
        assert [got[i][k + 1][1] for k in range(4)] == pytest.approx(whitened, abs=1e-8)


def test_equal_variances_and_few_components(spark):
    corners = [[s * (i == j) for j in range(5)] for i in range(3) for s in (1.0, -1.0)]  # three equal components, two dimensions without variance
    rows = whiten(frame(spark, corners)).collect()
    assert {r.component for r in rows} == {1, 2, 3} and max(r.identity_error for r in rows) < 1e-9
    assert {round(r.explained, 9) for r in rows} == {round(1 / 3, 9)}
    assert whiten(frame(spark, [[0.5, 0.25]] * 9)).count() == 0
    assert whiten(frame(spark, [[0.5]]).limit(0)).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    rows = whiten(frame(spark, [[1e9, 0.0], [-1e9, 1.0], [5e8, 3.0]])).collect()
    assert {r.deviation for r in rows} == {None} and max(r.identity_error for r in rows) < 1e-6
