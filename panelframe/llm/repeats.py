"""Remove passages that the corpus repeats, by merging Burrows-Wheeler transforms.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else in the corpus, in the same text or in another one.

Candidates first: every string of that length holds an anchor, the gram with
the smallest hash in it, and equal strings hold it at the same place.  Only
grams that occur twice are followed up, with the context that all strings with
this anchor span.  Contexts that are equal as a whole are repeated as a
whole.  The others are compared exactly, in groups that share more than a gram:
a string of ``LENGTH`` bytes has ``SIDE`` more bytes before its gram or after it,
so contexts only meet others that agree with them on one of these sides.  Each
context is a shard with its own transform, and the transforms are merged by refining their interleave,
one more sign of common prefix in each round, without sorting suffixes again.
After ``LENGTH`` bytes the remaining intervals are the repeated strings.

Null texts are empty; texts shorter than ``LENGTH`` keep every byte.  Texts are
known by their content, so repeated rows and null ids need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.llm.storage import ScratchTables, materialize
from panelframe.llm.text_arrays import slices

LENGTH = 200
GRAM = 64
#: Grams in a string of LENGTH bytes.
WINDOW = LENGTH - GRAM + 1
#: Bytes that every such string has on one side of its gram at least.
SIDE = (LENGTH - GRAM) // 2
#: Usual size of a context in bytes.
_CONTEXT = LENGTH + WINDOW // 2
_PIECE = 1 << 19
_MARGIN = 2 * LENGTH
_PLACE_BITS = 21
#: Bytes compared as one sign; divides LENGTH.
SIGN = 20
#: Suffixes merged at a time, unless one gram has more.
_MERGE_ROWS = 1 << 16
#: Strings whose suffixes are laid out together for sorting.
_STRINGS = 512
_BASE = 0x9E3779B97F4A7C15


class _Hasher:
    """Hashes of all substrings of a buffer from its prefix sums, modulo 2**64."""

    def __init__(self):
        n = _PIECE + 2 * _MARGIN + 1
        inverse = pow(_BASE, -1, 1 << 64)
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)], dtype=np.uint64)
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)], dtype=np.uint64)
        self.values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((sums[end] - sums[start]) * self.down[start])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def anchor_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places that hold the smallest hash of some window (the last one where hashes are equal),
    with the first and the last start of such windows.
    """
    n = len(hashes)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    pad = -n % WINDOW
    keys = np.r_[(hashes & ~mask) | (mask - np.arange(n, dtype=np.uint64)), np.full(pad, ~np.uint64(0))].reshape(-1, WINDOW)
    ahead = np.minimum.accumulate(keys, axis=1).ravel()
    behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - WINDOW + 1], ahead[WINDOW - 1 : n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return (mask - (least[first] & mask)).astype(np.int64), first, np.r_[first[1:], len(least)] - 1


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray, int, int]]:
    """Buffers of about ``_PIECE`` bytes: data, number and bounds of each text in it, first and last own place."""
    held, size = [], 0

    def joined():
        ends = np.cumsum([len(texts[i]) for i in held])
        return b"".join(texts[i] for i in held), np.array(held), np.r_[0, ends[:-1]], ends, 0, int(ends[-1])

    for i, text in enumerate(texts):
        if len(text) < LENGTH:
            continue
        if len(text) > _PIECE:  # in overlapping pieces; each place belongs to one
            for a in range(0, len(text), _PIECE):
                lo, hi = max(0, a - _MARGIN), min(len(text), a + _PIECE + _MARGIN)
                if hi - lo >= LENGTH:
                    yield text[lo:hi], np.array([i]), np.array([-lo]), np.array([len(text) - lo]), a - lo, a - lo + _PIECE
            continue
        if size + len(text) > _PIECE:
            yield joined()
            held, size = [], 0
        held.append(i)
        size += len(text)
    if held:
        yield joined()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with a few pieces of text each."""
    for batch in batches:
        start = 0
        for texts in slices(batch.column(2), 4 * _PIECE):
            yield batch.slice(start, len(texts))
            start += len(texts)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = _Hasher()
    names = ["gram", "context", "k1", "k2", "place", "start", "end", "left", "right"]
    for batch in _runs(batches):
        k1, k2 = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for data, number, starts, ends, first, last in _pieces([x or b"" for x in batch.column(2).to_pylist()]):
            data = np.frombuffer(data, np.uint8)
            sums = hasher.sums(data)
            at = np.arange(len(data) - GRAM + 1)
            grams = _mix((sums[GRAM:] - sums[:-GRAM]) * hasher.down[: len(at)])
            at, lo, hi = anchor_places(grams)
            own = np.searchsorted(ends, at, side="right")
            begin = starts[own]
            lo, hi = np.maximum(lo, begin), np.minimum(hi + LENGTH, ends[own])
            keep = (at >= first) & (at < last) & (hi - lo >= LENGTH)  # no string crosses texts
            at, own, begin, lo, hi = at[keep], own[keep], begin[keep], lo[keep], hi[keep]
            context = hasher.of(sums, lo, hi) + (at - lo).astype(np.uint64)
            columns = [grams[at].view(np.int64), context.view(np.int64), k1[number[own]], k2[number[own]], at - begin, lo - begin, hi - begin]
            # the gram with the bytes before it, and with those after it; null where the context has too few
            short = [at - lo < SIDE, hi - at - GRAM < SIDE]
            sides = [hasher.of(sums, np.maximum(at - SIDE, 0), at + GRAM), ~hasher.of(sums, at, np.minimum(at + GRAM + SIDE, len(data)))]
            sides = [pa.array(side.view(np.int64), mask=gone) for side, gone in zip(sides, short)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *sides], names)


def shard_transforms(signs: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transforms of all strings, each a shard: its sorted suffixes (string, offset), the sign
    before each, and the row of the suffix that is one sign longer.

    ``signs`` has one row per string, padded with 0, which ends it; signs start at 1.
    """
    n, width = signs.shape
    padded = np.zeros((n, 2 * width + 1), signs.dtype)
    padded[:, :width] = signs
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width + 1, axis=1)
    offset = np.empty((n, width + 1), np.int32)
    for a in range(0, n, _STRINGS):
        part = np.ascontiguousarray(suffixes[a : a + _STRINGS]).view(f"S{signs.itemsize * (width + 1)}")[..., 0]
        offset[a : a + _STRINGS] = np.argsort(part, axis=1, kind="stable")
    row = np.repeat(np.arange(n, dtype=np.int32), width + 1)
    offset = offset.ravel()
    own = offset <= sizes[row]
    # empty suffixes beyond a string's end sort like the end itself
    row, offset = row[own], offset[own]
    place = np.empty((n, width + 1), np.int32)
    place[row, offset] = np.arange(len(row))
    before = np.where(offset > 0, padded[row, offset - 1], 0).astype(signs.dtype.newbyteorder("="))
    return row, offset, before, np.where(offset > 0, place[row, offset - 1], place[row, sizes[row]]).astype(np.int32)


def merged_intervals(before: np.ndarray, longer: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shard transforms; returns the merged order of their rows and the interval of each.

    Rows of an interval share their first ``rounds`` signs.  The order of a shard's
    own rows never changes: each round only refines how the shards interleave.
    """
    order = np.arange(len(before), dtype=np.int32)
    interval = np.zeros(len(before), np.int32)
    new = np.ones(len(order), bool)
    for _ in range(rounds):
        signs = before.take(order)
        by_sign = np.argsort(signs, kind="stable")
        signs, interval = signs.take(by_sign), interval.take(by_sign)
        new[1:] = (signs[1:] != signs[:-1]) | (interval[1:] != interval[:-1]) | (signs[1:] == 0)
        order = longer.take(order.take(by_sign))
        interval = np.cumsum(new, dtype=np.int32)
    return order, interval


def string_codes(data: np.ndarray, length: int) -> np.ndarray:
    """A number from 0 for the ``length`` bytes at every place: equal strings, and only they, share one."""
    codes, held = data.astype(np.uint64), 1
    while held < length:
        step = min(held, length - held)
        codes = codes[:-step] << np.uint64(8 * min(held, 4)) | codes[step:]
        held += step
        if held > 4 or held == length:  # up to 4 bytes are their own number
            codes = np.unique(codes, return_inverse=True)[1].astype(np.uint64)
    return codes


def repeated_starts(strings: list[bytes], group: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings and offsets where ``LENGTH`` bytes start that another string of the group has at the same place.

    Places count from the anchor, ``lead`` bytes into a string.  So signs of ``SIGN`` bytes
    can be compared instead of bytes, for each of the places where signs can begin.
    """
    sizes = np.array(list(map(len, strings)))
    codes = string_codes(np.frombuffer(b"".join(strings) + bytes(SIGN), np.uint8), SIGN)
    kind = ">u2" if codes.max() < (1 << 16) - 1 else ">u4"
    first = np.stack([(lead + f) % SIGN for f in range(SIGN)], axis=1).ravel()
    owner = np.repeat(np.arange(len(strings)), SIGN)
    length = np.maximum(0, (sizes[owner] - first) // SIGN)
    at = np.arange(int(length.max()), dtype=np.int32)
    inside = at < length[:, None]
    begin = ((np.cumsum(sizes) - sizes)[owner] + first).astype(np.int32)
    index = np.where(inside, begin[:, None] + SIGN * at, np.int32(0))
    signs = np.where(inside, codes.astype(np.uint32)[index] + np.uint32(1), np.uint32(0)).astype(kind)
    row, offset, before, longer = shard_transforms(signs, length)
    order, interval = merged_intervals(before, longer, LENGTH // SIGN)
    row, offset = row[order], offset[order]
    long = length[row] - offset >= LENGTH // SIGN
    row, offset, interval = row[long], offset[long], interval[long]
    string, start = owner[row], first[row] + SIGN * offset
    keys = np.stack([interval, group[string], start - lead[string]])
    by = np.lexsort(keys)
    same = (keys[:, by[1:]] == keys[:, by[:-1]]).all(axis=0)
    hit = by[np.r_[False, same] | np.r_[same, False]] if len(by) else by
    return string[hit], start[hit]


def _merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of contexts that come sorted by group."""

    def solve(t: pa.Table) -> pa.RecordBatch:
        group = t["group"].to_numpy()
        place, start = t["place"].to_numpy(), t["start"].to_numpy()
        row, offset = repeated_starts(t["bytes"].to_pylist(), np.cumsum(np.r_[0, group[1:] != group[:-1]]), place - start)
        lone = t["copies"].to_numpy()[row] == 1
        row, offset = row[lone], offset[lone]
        by = np.lexsort((offset, row))
        row, offset = row[by], offset[by]
        first = np.ones(len(row), bool)
        first[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        final = np.r_[first[1:], np.ones(min(1, len(row)), bool)]
        at = row[first]
        columns = [t["k1"].to_numpy()[at], t["k2"].to_numpy()[at], start[at] + offset[first], start[at] + offset[final] + LENGTH]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k1", "k2", "start", "end"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for a in range(0, batch.num_rows, 256):
            part = batch.slice(a, 256)
            held.append(part)
            size += part.num_rows * _CONTEXT
            if size < _MERGE_ROWS:
                continue
            t = pa.Table.from_batches(held).combine_chunks()
            group = t["group"].to_numpy()
            cut = int(np.searchsorted(group, group[-1]))  # the last group may have more contexts
            if cut:
                yield solve(t.slice(0, cut).combine_chunks())
                held = t.slice(cut).to_batches()
                size = (len(t) - cut) * _CONTEXT
    if size:
        yield solve(pa.Table.from_batches(held).combine_chunks())


def context_groups(contexts: DataFrame) -> DataFrame:
    """Contexts with each ``group`` in which another one may share a string with them."""
    sided = contexts.select("context", "copies", "one", F.explode(F.array("one.left", "one.right")).alias("group")).where("group IS NOT NULL")
    mixed = sided.groupBy("group").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 AND fewest = 1")
    return sided.join(mixed.select("group"), "group").select("group", "context", "copies", "one.*")


def _open_contexts(contexts: DataFrame, texts: DataFrame) -> DataFrame:
    """Bytes of the contexts that must be compared with others of their groups."""
    cut = F.substring(F.col("text"), (F.col("start") + 1).cast("int"), (F.col("end") - F.col("start")).cast("int"))
    return (
        context_groups(contexts).join(texts, ["k1", "k2"])
        .groupBy("group", "context")
        .agg(F.first(F.struct("copies", "k1", "k2", "place", "start", cut.alias("bytes"))).alias("c"))
        .select("group", "c.*")
    )


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Per distinct text with repeats (k1, k2, text): its repeated spans as ``spans``, unmerged."""
    spark = texts.sparkSession
    with ScratchTables(spark) as scratch:
        with ScratchTables(spark) as first:
            anchors = texts.mapInArrow(_find_anchors, "gram long, context long, k1 long, k2 int, place long, start long, end long, left long, right long")
            anchors = first.write(anchors, "all-anchors")
            twice = anchors.groupBy("gram").count().where("count > 1").select("gram")
            found = scratch.write(anchors.join(twice, "gram"), "anchors")
        contexts = found.groupBy("gram", "context").agg(
            F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "place", "start", "end", "left", "right")).alias("one")
        )
        contexts = scratch.write(contexts, "contexts")
        whole = (
            found.join(contexts.where("copies > 1").select("gram", "context"), ["gram", "context"])
            .select("k1", "k2", "start", "end").distinct()
        )
        read = _open_contexts(contexts, texts)
        partly = read.repartition("group").sortWithinPartitions("group").mapInArrow(_merge_contexts, "k1 long, k2 int, start long, end long")
        spans = whole.unionByName(partly).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        return materialize(spans, "repeats")


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans, the number of bytes removed and of runs they form."""
    kept, at, removed, runs, last = [], 0, 0, 0, -1
    for a, b in sorted(spans):
        if b <= at and runs:
            continue
        if a > last:
            kept.append(text[max(at, 0) : a])
            runs += 1
        a = max(a, at)
        removed += b - a
        at = last = b
    kept.append(text[at:])
    return b"".join(kept), removed, runs


def _cut_column(text: Column, spans: Column) -> Column:
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        starts, ends = (spans.flatten().field(i).to_numpy(zero_copy_only=False).tolist() for i in (0, 1))
        stops = np.cumsum([0, *(n or 0 for n in pa.compute.list_value_length(spans).to_pylist())]).tolist()
        rows = [
            remove_spans(t or b"", list(zip(starts[a:b], ends[a:b]))) if b > a else (t or b"", 0, 0)
            for t, a, b in zip(texts.to_pylist(), stops, stops[1:])
        ]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64())],
            ["kept", "n_removed", "n_spans"],
        )

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    # else a filter on the result would cut every text twice, in a worker process of its own
    return F.arrow_udf(cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>").asNondeterministic()(text, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``doc``, and ``repeats``: a struct of the kept bytes, ``n_removed`` and ``n_spans``."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.xxhash64(text).alias("k1"), F.hash(text).alias("k2"), F.struct(*docs.columns).alias("doc"))
    text = F.coalesce("doc.text", F.lit("")).cast("binary")
    spans = repeated_spans(keyed.select("k1", "k2", text.alias("text")))
    return keyed.join(spans, ["k1", "k2"], "left").select("doc", _cut_column(text, F.col("spans")).alias("repeats"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the digest of the kept bytes."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc.doc_id",
        F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed",
        "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def keep_unrepeated(docs: DataFrame) -> DataFrame:
    """``docs`` with texts that lack their repeated passages; ``n_chars`` follows where it exists.

    Characters of which a cut leaves a part go too.  Documents that lose their whole text go.
    """
    rest = F.replace(F.make_valid_utf8(F.col("repeats.kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("repeats.n_removed") > 0, rest).otherwise(F.col("doc.text"))
    cut = remove_repeats(docs).select("doc", (F.col("repeats.n_removed") > 0).alias("is_cut"), text.alias("rest")).where("NOT is_cut OR rest <> ''")
    new = {"text": F.col("rest"), "n_chars": F.length("rest").cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
