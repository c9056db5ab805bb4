"""Whitened embeddings against a direct solution, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(1)
    made = (random.standard_normal((400, 12)) * np.linspace(1, 4, 12)).astype(np.float32).tolist()
    odd = [None, [None, *[0.0] * 11], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    got = whitening.whiten(table(spark, [*made, made[0], made[1], *odd]), components=5).collect()
    x = np.floor(64 * np.array([*made, made[0], made[1]])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - fit.mean(0)) @ vectors[:, :5] / np.sqrt(values[:5])
    assert len(got) == len(x) * 5
    found = np.zeros_like(want)
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(fit) == 400
        assert r["deviation"] == ((400 * x[r["vec_id"]] - fit.sum(0)) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    found *= np.sign((found * want).sum(0))
    assert np.abs(found - want).max() < 1e-8


def test_equal_variances_and_missing_ones(spark):
    corners = [[float(a == b) * s for b in range(6)] + [0.0] * 3 for a in range(6) for s in (1, -1)]
    got = whitening.whiten(table(spark, corners), components=8).collect()
    assert {r["component"]: r["whitened"] is None for r in got} == {c: c > 6 for c in range(1, 9)}
    assert all(r["identity_error"] < 1e-9 for r in got)
    assert all(r["explained"] == pytest.approx(1 / 6 if r["component"] < 7 else 0, abs=1e-9) for r in got)


def test_one_vector_and_none(spark):
    one = whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in one] == [(1, 0, None)] * 6
    assert whitening.whiten(table(spark, [None])).count() == 0
    assert whitening.whiten(table(spark, [[1.0]]).limit(0)).count() == 0


def test_a_deviation_beyond_a_long_is_null(spark):
    got = whitening.whiten(table(spark, [[1e9, 0.0], [-1e9, 0.0], [0.0, 1.0]])).collect()
    assert {r["vec_id"]: r["deviation"] is None for r in got} == {0: True, 1: True, 2: False}
