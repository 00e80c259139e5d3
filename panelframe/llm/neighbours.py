"""Approximate nearest neighbours by largest inner product with hash-prefix forests.

Vectors are dealt into shards.  A shard's forest holds, for each tree, its
vectors' long hash strings (signs of random projections) as a sorted array.  A
search descends every tree to the longest prefix it shares with a stored
string, then ascends all trees together, one bit at a time, until the ranges
under its prefixes hold enough entries besides its own.  A search that has found
fewer vectors than it asks for ascends further, to the whole shard if need be.
All of those candidates are scored exactly, and the shards' best are merged.

One more coordinate lifts the shard's vectors to equal length, so a small
angle means a large inner product.  Vectors that are null, empty, zero or hold
a null or non-finite number take no part; only vectors of one length meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 32
#: Length of a hash string in bits.
BITS = 24
#: Entries to gather over all trees, as a multiple of the shard's vectors.
GATHER = 1.0
SHARD_ROWS = 8192
BLOCK_ROWS = 4096
SEED = 11


class PrefixForest:
    """Sorted hash strings of one shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.bits = bits
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * bits))
        square = (vectors**2).sum(axis=1)
        codes = self._codes(np.c_[vectors, np.sqrt(np.maximum(0, square.max() - square))])
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        signs = (lifted @ self.planes > 0).reshape(len(lifted), -1, self.bits)
        return signs @ (1 << np.arange(self.bits - 1, -1, -1))

    def _under(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self.order), bool)
        for t in range(len(low)):
            mask[self.order[low[t] : high[t], t]] = True
        return mask

    def candidates(self, searches: np.ndarray, least: int, gather: float = GATHER):
        """For each search, a mask of the shard's vectors under its prefixes: ``least`` at least, or all."""
        codes = self._codes(np.c_[searches, np.zeros(len(searches))])
        n, trees = self.sorted.shape
        low = np.zeros((len(searches), trees), np.int64)
        high = np.full((len(searches), trees), n)
        open_ = np.arange(len(searches))
        reached = np.zeros(len(searches), np.int64)
        for depth in range(self.bits, 0, -1):
            shift = self.bits - depth
            for t in range(trees):
                prefix = codes[open_, t] >> shift
                low[open_, t] = np.searchsorted(self.sorted[:, t], prefix << shift)
                high[open_, t] = np.searchsorted(self.sorted[:, t], (prefix + 1) << shift)
            reached[open_] = depth
            open_ = open_[(high[open_] - low[open_]).sum(axis=1) - trees < gather * n]  # the search's own entries
            if not len(open_):
                break
        low[open_], high[open_] = 0, n  # too few even under one bit
        for i in range(len(searches)):
            mask = self._under(low[i], high[i])
            for depth in range(reached[i] - 1, -1, -1):
                if mask.sum() >= least:
                    break
                shift = self.bits - depth
                prefix = codes[i] >> shift
                low[i] = [np.searchsorted(self.sorted[:, t], x << shift) for t, x in enumerate(prefix)]
                high[i] = [np.searchsorted(self.sorted[:, t], (x + 1) << shift) for t, x in enumerate(prefix)]
                mask = self._under(low[i], high[i])
            yield mask


def _nearest(k: int, gather: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        lists = column.combine_chunks()
        return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        q, x = matrix(queries["embedding"]), matrix(vectors["embedding"])
        q_ids, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
        found = []
        for i, mask in enumerate(PrefixForest(x).candidates(q, k + 1, gather)):
            mask &= ids != q_ids[i]
            at = np.flatnonzero(mask)
            rough = x[at] @ q[i]
            if len(at) > k:
                at = at[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
            score = (x[at] * q[i]).sum(axis=1)  # one order of addition for equal vectors
            best = np.lexsort((ids[at], -score))[:k]
            found.append((np.full(len(best), q_ids[i]), ids[at[best]], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)

    return search


def usable(vector: Column) -> Column:
    """True for vectors that take part."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, gather: float = GATHER) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) that ``is_query`` marks.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner product); equal
    scores go by the smaller id.  Every search meets every shard, in blocks of bounded size.
    """
    rows = vectors.select(F.col("vec_id").alias("id"), "embedding", is_query.alias("asks")).where(usable(F.col("embedding")) & F.col("id").isNotNull())
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = total // SHARD_ROWS + 1, asking // BLOCK_ROWS + 1
    part = F.xxhash64("id")
    stored = rows.select(
        "id", "embedding", F.size("embedding").alias("dims"), F.pmod(part, F.lit(shards)).alias("shard"),
        F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
    )
    searches = rows.where("asks").select(
        "id", "embedding", F.size("embedding").alias("dims"), F.pmod(part, F.lit(blocks)).alias("block"),
        F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
    )
    keys = ["dims", "shard", "block"]
    found = (
        searches.groupBy(*keys).cogroup(stored.groupBy(*keys))
        .applyInArrow(_nearest(k, gather), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
