"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest

from laurel.llm import whitening
from laurel.llm.whitening import add_direction, whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def table(spark, rows, parts=5):
    return spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], SCHEMA).repartition(parts)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_equals_direct_eigenvectors(spark, monkeypatch, fan_in):
    monkeypatch.setattr(whitening, "FAN_IN", fan_in)
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 300).astype(int) + 100_000
    x[50:90] = x[50]
    rows = [*x.tolist(), None, [1, None] + [0] * 10, [1, 2]]
    got = whiten(table(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 700 * 8 and (got["n"] == 700).all()
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    values, vectors = values[::-1], vectors[:, ::-1]
    whitened = got["whitened"].to_numpy().reshape(700, 8)
    want = centred @ vectors[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(whitened), np.abs(want), atol=1e-8)
    assert np.allclose(got["explained"].to_numpy()[:8], values[:8] / values.sum(), rtol=1e-10)
    assert np.abs(whitened.T @ whitened / 700 - np.eye(8)).max() < 1e-9 and (got["identity_error"] < 1e-9).all()
    exact = ((700 * x.astype(object) - x.astype(object).sum(0)) ** 2).sum(1)
    assert got["deviation"].to_numpy().reshape(700, 8)[:, 0].tolist() == exact.tolist()


def test_few_equal_and_no_vectors(spark):
    assert whiten(table(spark, []), 8).count() == 0
    assert whiten(table(spark, [None, []]), 8).count() == 0
    same = whiten(table(spark, [[5, 5, 5]] * 4)).collect()
    assert len(same) == 12 and all(r["whitened"] == 0 and r["explained"] == 0 and r["deviation"] == 0 for r in same)
    line = whiten(table(spark, [[1, 1], [3, 3]])).toPandas().sort_values(["component", "vec_id"])
    assert np.allclose(np.abs(line["whitened"]), [1, 1, 0, 0]) and np.allclose(line["explained"], [1, 1, 0, 0])
    huge = whiten(table(spark, [[2 ** 40, 0], [0, 7]])).collect()
    assert all(r["deviation"] is None for r in huge)


def test_rank_one_updates_keep_a_spectrum():
    rng = np.random.default_rng(2)
    values, vectors, scatter = np.zeros(20), np.eye(20), np.zeros((20, 20))
    # Made-up updates: random, repeated, along one axis and tiny ones.
    updates = [*rng.normal(size=(30, 20)), *np.repeat(rng.normal(size=(1, 20)), 5, 0), *np.eye(20)[:6] * 3,
               *rng.normal(size=(5, 20)) * 1e-9]
    for u in updates:
        values, vectors = add_direction(values, vectors, u, 0.5)
        scatter += 0.5 * np.outer(u, u)
        assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-12
        assert np.abs(vectors * values @ vectors.T - scatter).max() < 1e-11 * max(1, values[-1])
