"""Embedding whitening with exact covariances.

Vectors are rounded to a grid of 64 steps to the unit.  For the covariance,
each dimension's grid values are shifted to start at zero and cut into bit
planes, 64 rows to a machine word; the number of rows in which two planes are
both set, weighted by the planes' place values, gives every sum of products
exactly.  The mean is taken out of these whole numbers before anything is
divided, so close vectors far from the origin lose no digits.

A vector takes part if it and all its entries are present and finite, below
2**40 in size, and as many as most vectors have (the longest of equally common
lengths).  Repeated grid vectors count once in the statistics, and every row
gets its own result.  Directions in which nothing varies have no component, so
an empty table, one vector or equal vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.llm.storage import ScratchTables

STEPS = 64
#: Entries beyond this have no exact place on the grid.
LARGEST = 1 << 40
#: Rows whose bit planes are compared at a time.
BLOCK_ROWS = 1 << 13


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a grid vector."""

    n: int  # distinct grid vectors
    sums: tuple[int, ...]  # of each dimension over them
    directions: np.ndarray  # dimensions by components
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """``n`` times each entry minus its dimension's sum, in whole numbers."""
        safe = self.n * int(np.abs(grid).max(initial=0)) + max(map(abs, self.sums)) < 1 << 62
        kind = np.int64 if safe else object
        return grid.astype(kind) * self.n - np.array(self.sums, kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def on_grid(vector: Column) -> Column:
    return F.transform(vector, lambda v: F.floor(v.cast("double") * STEPS))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def products(grid: np.ndarray) -> np.ndarray:
    """Exact sums over rows of the products of every two columns of whole numbers."""
    low = grid.min(axis=0)
    shifted = (grid - low).astype(np.uint64)
    bits = int(shifted.max()).bit_length()
    padded = np.zeros((-(-len(grid) // 64) * 64, grid.shape[1]), np.uint64)
    padded[: len(grid)] = shifted
    padded = np.ascontiguousarray(padded.T)
    planes = [np.packbits(padded >> np.uint64(b) & np.uint64(1) != 0, axis=1).view(np.uint64) for b in range(bits)]
    total = np.zeros((grid.shape[1],) * 2, object)
    for i, left in enumerate(planes):
        for j, right in enumerate(planes[: i + 1]):
            both = np.stack([np.bitwise_count(row & right).sum(axis=1, dtype=np.int64) for row in left]).astype(object)
            total += (both << i + j) if i == j else (both + both.T << i + j)
    low, sums = low.astype(object), shifted.sum(axis=0, dtype=object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(grid) * np.outer(low, low)


def _rows(values: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array(range(len(values)), pa.int32()), pa.array(values, kind)], ["place", "value"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield _matrix(batch.column(0).slice(start, BLOCK_ROWS))


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's number of rows, sums and products above the diagonal and on it, each at its own place."""
    total = None
    for grid in _blocks(batches):
        own = np.concatenate([[len(grid)], grid.sum(axis=0, dtype=object), products(grid)[np.triu_indices(grid.shape[1])]])
        total = own if total is None else total + own
    if total is not None:
        yield _rows([Decimal(int(v)) for v in total], pa.decimal128(38, 0))


def fit(distinct: DataFrame, dims: int, components: int) -> Whitening | None:
    """Principal directions of a table of distinct grid vectors; None if it has none."""
    found = distinct.mapInArrow(_scatter, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value"))
    totals = {r["place"]: int(r["value"]) for r in found.collect()}  # one number for each two dimensions
    if not totals:
        return None
    n, sums = totals[0], [totals[1 + d] for d in range(dims)]
    scatter = np.zeros((dims, dims))
    for place, (i, j) in enumerate(zip(*np.triu_indices(dims)), start=1 + dims):
        scatter[i, j] = scatter[j, i] = (n * totals[place] - sums[i] * sums[j]) / (n * n)
    variances, directions = np.linalg.eigh(scatter)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > dims * np.finfo(float).eps * max(variances.max(), 0)]
    return Whitening(n, tuple(sums), directions[:, order], variances[order], variances[order] / np.trace(scatter))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, in absolute value."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for grid in _blocks(batches):
            white = model.whiten(model.centred(grid))
            total = total + white.T @ white
        if not np.isscalar(total):
            yield _rows(total.ravel().tolist(), pa.float64())

    size = len(model.variances)
    found = distinct.mapInArrow(scatter, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    covariance = np.zeros(size * size)
    for row in found.collect():
        covariance[row["place"]] = row["value"] / model.n
    return float(np.abs(covariance.reshape(size, size) - np.eye(size)).max())


def _apply(model: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                centred = model.centred(_matrix(batch.column(1).slice(start, BLOCK_ROWS)))
                small = int(np.abs(centred).max()) ** 2 * centred.shape[1] < 1 << 63
                deviation = (centred if small else centred.astype(object)) ** 2
                white = pa.array(model.whiten(centred).ravel())
                ends = pa.array(np.arange(len(centred) + 1, dtype=np.int32) * len(model.variances))
                yield pa.record_batch([
                    batch.column(0).slice(start, BLOCK_ROWS),
                    pa.array([Decimal(int(v)) if v < 10**38 else None for v in deviation.sum(axis=1)], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(ends, white),
                ], ["vec_id", "deviation", "whitened"])

    return whiten


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened components of ``vectors`` (vec_id, embedding), one row for each vector and component.

    Returns ``vec_id``, ``component`` from 1 by falling variance, ``n`` (distinct grid
    vectors), ``deviation`` (squared distance of ``n`` times the grid vector from their sum,
    as an exact decimal, null from 10**38), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the whitened covariance is from the identity).
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    lengths = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    model, error = None, 0.0
    if lengths is not None:
        rows = rows.where(F.size("embedding") == lengths["dims"])
        with ScratchTables(spark) as scratch:
            distinct = scratch.write(rows.select(on_grid(F.col("embedding")).alias("grid")).distinct(), "grid-vectors")
            model = fit(distinct, lengths["dims"], components)
            if model is not None and len(model.variances):
                error = identity_error(distinct, model)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    found = rows.select("vec_id", on_grid(F.col("embedding")).alias("grid")).mapInArrow(_apply(model), "vec_id long, deviation decimal(38,0), whitened array<double>")
    explained = F.lit(model.explained.tolist())
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
