"""Whitened vectors against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from daybook.llm.whitening import principal_components, whiten


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (9, 4), (40, 40)])
def test_components_of_a_covariance(size, rank):
    half = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -3, rank)
    covariance = half @ half.T
    variances, axes = principal_components(covariance)
    assert len(variances) == rank
    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:rank], rtol=1e-7)
    assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-13)
    assert np.allclose(covariance @ axes, axes * variances, atol=1e-13)


def test_vectors(spark):
    points = np.random.default_rng(3).normal(size=(300, 12)) @ np.diag(np.arange(1, 13))
    points[50:90] = points[50]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(points)]
    odd = [(900, None, "x"), (901, [math.nan] * 12, "x"), (902, [math.inf] * 12, "x"), (903, [None] * 12, "x"), (904, [1.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string").repartition(5)
    found = whiten(table, components=5).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].tolist() == [k for k in range(300) for _ in range(5)]
    grid = np.floor(points * 1024).astype(np.int64) + 100_000
    apart = 300 * grid - grid.sum(0)
    assert found["deviation"].tolist() == np.repeat((apart**2).sum(1), 5).tolist()
    variances, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    want = (grid - grid.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    got = found["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-9)
    assert np.allclose(found["explained"][:5], variances[::-1][:5] / variances.sum())
    assert found["identity_error"].max() < 1e-9


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)).collect()
    assert sorted(round(abs(r.whitened), 9) for r in line) == [1.0, 1.0]
