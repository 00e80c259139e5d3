"""Exact nearest neighbours among areas, without comparing every pair.

Candidates are cut into cells along quantiles of each feature.  A seeker's k-th
nearest candidate can't be farther than the far corners of the closest cells
that hold k of them, so it only meets candidates of cells that begin within that
distance.  Cells with many candidates are split, so a task compares bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates in a block, and the most cuts along a feature.
BLOCK_ROWS, MOST_CUTS = 2_000, 16


def standardised(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``df`` with each feature less its mean, over its sample deviation; 0 where it has one value."""
    stats = df.agg(F.struct(*[f(c).alias(f"{n}_{c}") for c in features for n, f in (("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))])).scalar()
    scaled = [F.when(F.col(f"_s.low_{c}") == F.col(f"_s.high_{c}"), 0.0).otherwise((F.col(c) - F.col(f"_s.mean_{c}")) / F.col(f"_s.sd_{c}")).alias(c) for c in features]
    return df.withColumn("_s", stats).select(*[c for c in df.columns if c not in features], *scaled)


def _matrix(batch: pa.Table | pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy() for c in features]) if batch.num_rows else np.empty((0, len(features)))


def _route(cells: np.ndarray, blocks: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray, features: Sequence[str], k: int):
    """Sends each seeker to all blocks that can hold one of its ``k`` nearest candidates."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            at = _matrix(batch, features)[:, None, :]
            near = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=2)
            far = (np.maximum(np.abs(at - low), np.abs(at - high)) ** 2).sum(axis=2)
            order = np.argsort(far, axis=1)
            enough = np.minimum((np.cumsum(counts[order], axis=1) < k).sum(axis=1), len(counts) - 1)
            reach = far[np.arange(len(far)), order[np.arange(len(far)), enough]] * (1 + 1e-9) + 1e-12
            row, cell = np.nonzero(near <= reach[:, None])
            times = blocks[cell]
            row, cell = np.repeat(row, times), np.repeat(cell, times)
            block = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
            table = pa.Table.from_batches([batch]).take(pa.array(row))
            yield from table.append_column("cell", pa.array(cells[cell])).append_column("block", pa.array(block.astype(np.int32))).combine_chunks().to_batches()

    return route


def _compare(features: Sequence[str], k: int):
    schema = pa.schema([("seeker", pa.string()), ("found", pa.string()), ("distance", pa.float64())])

    def compare(seekers: pa.Table, candidates: pa.Table) -> pa.Table:
        if not seekers.num_rows or not candidates.num_rows:
            return schema.empty_table()
        codes, places = np.array(candidates["code"].to_pylist()), _matrix(candidates, features)
        order = np.argsort(codes, kind="stable")
        codes, places = codes[order], places[order]  # a stable sort by distance then leaves ties in the order of codes
        found = []
        for code, at in zip(seekers["code"].to_pylist(), _matrix(seekers, features)):
            distance = np.sqrt(((places - at) ** 2).sum(axis=1))
            found += [(code, codes[i], distance[i]) for i in np.argsort(distance, kind="stable")[:k]]
        return pa.table([pa.array(c) for c in zip(*found)], schema=schema)

    return compare


def nearest(seekers: DataFrame, candidates: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """The ``k`` nearest candidates of each seeker by Euclidean distance, ties by code.

    Both tables have ``code`` and the features, without NULLs.  Returns ``seeker``, ``rank``
    from 1, ``found`` and ``distance``; all candidates if there are fewer than ``k``.
    """
    columns = ["code", *features]
    total = candidates.count()
    parts = min(MOST_CUTS, int(np.ceil((max(total, 1) / BLOCK_ROWS) ** (1 / len(features)))))
    cell = F.lit(0)
    if parts > 1:
        cuts = candidates.agg(*[F.percentile_approx(c, [i / parts for i in range(1, parts)]) for c in features]).first()
        for c, edges in zip(features, cuts):
            cell = cell * parts + sum((F.col(c) > e).cast("int") for e in edges)
    placed = candidates.select(*columns, cell.alias("cell"))
    boxes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.array(*map(F.min, features)).alias("low"), F.array(*map(F.max, features)).alias("high")).collect()  # MOST_CUTS for each feature
    if not boxes:
        return seekers.sparkSession.createDataFrame([], "seeker string, rank int, found string, distance double")
    cells, counts, low, high = (np.array(v) for v in zip(*boxes))
    blocks = counts // BLOCK_ROWS + 1
    schema = "code string, " + ", ".join(f"{c} double" for c in features) + ", cell int, block int"
    asking = seekers.select(*columns).mapInArrow(_route(cells.astype(np.int32), blocks, counts, low, high, features, k), schema)
    splits = seekers.sparkSession.createDataFrame(zip(cells.tolist(), blocks.tolist()), "cell int, blocks int")
    stored = placed.join(F.broadcast(splits), "cell").select(*columns, "cell", F.pmod(F.hash("code"), "blocks").alias("block"))
    keys = ["cell", "block"]
    found = asking.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(_compare(features, k), "seeker string, found string, distance double")
    order = Window.partitionBy("seeker").orderBy("distance", "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("seeker", "rank", "found", "distance")
