"""SimHash near-duplicates: link documents whose fingerprints differ in few bits.

Each document has a 64-bit fingerprint of its word shingles.  Fingerprints
within the radius share some of their bit blocks whole (pigeonhole), so rows
meet in buckets keyed by blocks.  Every bucket is a Burkhard-Keller tree:
children hang under their parent by integer Hamming distance, and a search
follows only edges within the radius of its own distance.  Buckets hand on
one link per fingerprint to the smallest one it is connected to, and
``links.components`` joins the buckets' groups.

Null and empty texts have fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.llm.links import components
from panelframe.llm.storage import materialize

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Pairs of (search, tree node) held at a time.
_FRONTIER = 1 << 21


def fingerprint_text(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' XXH64; words are split at ASCII white space, A-Z lowered."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(width, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed long with the same bits."""

    def prints(batch: pa.Array) -> pa.Array:
        found = [fingerprint_text(x or b"", width) for x in batch.to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    prints.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(prints, "long")(text.cast("binary"))


class Trees:
    """One BK-tree per bucket, over sorted bucket numbers and their fingerprints.

    All trees grow level by level: the first fingerprint of a group becomes a
    node, the others regroup under it by their distance to it.
    """

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        self.prints = prints
        n = len(prints)
        self.first_child = np.zeros(n, np.int64)  # into self.edges, by node
        self.n_children = np.zeros(n, np.int64)
        edges_to, edges_by = [], []
        rows, groups = np.arange(n), buckets
        is_first = np.r_[True, groups[1:] != groups[:-1]] if n else np.zeros(0, bool)
        self.root = rows[is_first][np.cumsum(is_first) - 1] if n else rows
        parents = np.full(n, -1)
        placed = 0
        while len(rows):
            group = np.cumsum(is_first) - 1
            heads = rows[is_first]
            rest = ~is_first
            parents, rows = heads[group[rest]], rows[rest]
            far = np.bitwise_count(prints[rows] ^ prints[parents]).astype(np.int64)
            order = np.lexsort((far, parents))
            rows, parents, far = rows[order], parents[order], far[order]
            is_first = np.r_[True, (parents[1:] != parents[:-1]) | (far[1:] != far[:-1])] if len(rows) else np.zeros(0, bool)
            child, of, by = rows[is_first], parents[is_first], far[is_first]
            edges_to.append(child)
            edges_by.append(by)
            nodes, start, count = np.unique(of, return_index=True, return_counts=True)
            self.first_child[nodes] = placed + start
            self.n_children[nodes] = count
            placed += len(child)
        self.edges_to = np.concatenate(edges_to) if edges_to else np.zeros(0, np.int64)
        self.edges_by = np.concatenate(edges_by) if edges_by else np.zeros(0, np.int64)

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of a bucket within the radius, in blocks; each pair comes once or more."""
        n = len(self.prints)
        stack = [(np.arange(a, min(a + _FRONTIER, n)), self.root[a : a + _FRONTIER]) for a in range(0, n, _FRONTIER)]
        while stack:
            search, node = stack.pop()
            far = np.bitwise_count(self.prints[search] ^ self.prints[node]).astype(np.int64)
            hit = (far <= radius) & (search != node)
            if hit.any():
                yield search[hit], node[hit]
            count = self.n_children[node]
            for a, b in _blocks(count, _FRONTIER):
                c = count[a:b]
                at = np.repeat(np.arange(a, b), c)
                edge = np.repeat(self.first_child[node[a:b]] - np.r_[0, np.cumsum(c)[:-1]], c) + np.arange(len(at))
                keep = np.abs(self.edges_by[edge] - far[at]) <= radius
                if keep.any():
                    stack.append((search[at[keep]], self.edges_to[edge[keep]]))


def _blocks(counts: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose counts sum to about ``most`` (64 children at most per node)."""
    total = np.cumsum(counts)
    a = 0
    while a < len(counts):
        b = int(np.searchsorted(total, (total[a - 1] if a else 0) + most, side="right"))
        yield a, (b := max(b, a + 1))
        a = b


def smallest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For rows 0..n-1, the smallest row each is connected to; keeps no pairs."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (up := label[label]).tobytes() != label.tobytes():
                label = up
    return label


def _block_masks(radius: int, spare: int = 2) -> list[int]:
    """Masks of ``spare`` of ``radius + spare`` bit blocks; close fingerprints agree under one of them."""
    k = radius + spare
    cuts = [64 * i // k for i in range(k + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [sum(c) for c in combinations(blocks, spare)]


def _bucket_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def solve(mask, key, prints):
            new = np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]
            number = np.cumsum(new) - 1
            crowded = np.bincount(number)[number] > 1
            prints, number = prints[crowded].view(np.uint64), number[crowded]
            label = smallest_linked(len(prints), Trees(number, prints).near(radius))
            moved = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays(
                [pa.array(prints[moved].view(np.int64)), pa.array(prints[label[moved]].view(np.int64))], ["a", "b"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
            size += batch.num_rows
            if size < 1 << 19:
                continue
            mask, key, prints = map(np.concatenate, zip(*held))
            cut = int(np.flatnonzero((mask != mask[-1]) | (key != key[-1]))[-1]) + 1 if (mask[0], key[0]) != (mask[-1], key[-1]) else 0
            if cut:  # the last bucket may go on in the next batch
                yield solve(mask[:cut], key[:cut], prints[:cut])
                held, size = [(mask[cut:], key[cut:], prints[cut:])], len(key) - cut
        if size:
            yield solve(*map(np.concatenate, zip(*held)))

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints in column ``fp`` within the radius."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(radius)]
    fp = F.col("fp")
    keyed = prints.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), fp.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])).alias("k"),
        "fp",
    ).select("k.mask", "k.key", "fp")
    return (
        keyed.repartition("mask", "key")
        .sortWithinPartitions("mask", "key", "fp")
        .mapInArrow(_bucket_links(radius), "a long, b long")
    )


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The group of each distinct fingerprint of ``prints`` (doc_id, fp), with its smallest document id."""
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(fingerprint_links(distinct.select("fp"), radius))
    # the groups' smallest documents, then one lookup per distinct fingerprint
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("group", F.coalesce("component", "fp"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return named.join(smallest, "group").select("fp", "group", "component_id")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest document id reachable over links.  Copies
    share one fingerprint, which is searched once; an empty table gives no rows.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), width).alias("fp")), "fingerprints")
    return prints.join(fingerprint_groups(prints, radius), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Documents are told apart by id and text, so unrelated ones with equal ids, or without
    one, all stay.  A document without an id only stands for its group if no other has one.
    """
    known = F.xxhash64("text")
    prints = materialize(docs.select("doc_id", known.alias("key"), fingerprint_column(F.col("text")).alias("fp")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    chosen = prints.join(fingerprint_groups(prints), "fp").groupBy("group").agg(F.min(order).alias("one")).select(F.col("one.doc_id").alias("kept_id"), F.col("one.key").alias("kept_key"))
    rows = docs.select("doc_id", known.alias("key"), F.struct(*docs.columns).alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "key"]).select("doc.*")
