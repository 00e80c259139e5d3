"""Embedding whitening against plain numpy.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from panelframe.llm import whitening

VECTORS = "vec_id long, embedding array<float>, grid string, n int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in enumerate(vectors)], VECTORS).repartition(3)


def test_products_are_exact():
    grid = np.random.default_rng(1).integers(-(1 << 40), 1 << 40, (130, 3))
    assert (whitening.products(grid) == grid.astype(object).T @ grid.astype(object)).all()


def test_components_match_numpy(spark):
    r = np.random.default_rng(2)
    vectors = (r.normal(size=(400, 5)) * [3, 1, 0.5, 2, 0] + [100, 0, -7, 0, 1]).astype(np.float32)  # the last never varies
    rows = [*vectors.tolist(), vectors[0].tolist(), vectors[0].tolist()]  # copies count once
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0]]
    found = whitening.whiten(_table(spark, rows + odd)).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    table = whitening.whiten(_table(spark, rows + odd)).toPandas()
    grid = np.floor(64 * np.array(rows, float))
    distinct = np.unique(grid, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = ((grid - distinct.mean(axis=0)) @ directions / np.sqrt(np.abs(values) + 1e-300))[:, ::-1][:, :4]
    assert found.shape == (len(rows), 4)
    assert np.allclose(np.abs(found.to_numpy()), np.abs(expected), atol=1e-9)
    assert set(table["n"]) == {len(distinct)} and table["identity_error"].max() < 1e-9
    assert np.allclose(table.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())
    exact = {i: sum((len(distinct) * int(x) - int(s)) ** 2 for x, s in zip(g, distinct.sum(axis=0))) for i, g in enumerate(grid)}
    assert {i: int(d) for i, d in zip(table["vec_id"], table["deviation"])} == exact


def test_tables_without_variance_give_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whitening.whiten(_table(spark, vectors)).count() == 0
