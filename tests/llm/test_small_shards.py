"""Nearest vectors where a shard holds few."""

from __future__ import annotations

import numpy as np

from panelframe.llm import neighbours


def test_small_tables_give_all_the_neighbours_asked_for(spark):
    r = np.random.default_rng(5)
    rows, sizes = [], {3: 1, 8: 12, 16: 30, 24: 45}
    for dims, n in sizes.items():
        x = r.normal(size=(n, dims))
        rows += [(1000 * dims + i, v.tolist()) for i, v in enumerate(x / np.linalg.norm(x, axis=1, keepdims=True))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors["vec_id"] >= 0, k=20).groupBy("query_id").count().collect()
    assert {g["query_id"]: g["count"] for g in got} == {i: min(20, sizes[i // 1000] - 1) for i, _ in rows if sizes[i // 1000] > 1}
