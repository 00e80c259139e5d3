"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Texts are cut at punctuation and line breaks into pieces, and pieces at spaces
and tabs into words; the letters A-Z count as a-z.  Every word starts a suffix
of its piece.  Suffixes are dealt out by their first two words, so all
occurrences of a phrase meet in one task, where a three-way quicksort orders
pointers to them word by word: the suffixes equal to the pivot share a phrase,
and their number is its count.  Parts with too few suffixes are left unsorted.

Two bounds keep this small at any size.  Word pairs are first counted in a table
of fixed size, whose slots several pairs may share; suffixes end before a pair
whose slot stays under the least count, since no frequent phrase holds it.
Suffixes whose first pair would fill a large part of a task are dealt out by
all their words instead, and the counts of their phrases are added up.

A null language is ``und``; a null text is empty.  Repeated documents count each
time.  Equal scores go by the phrase's count, then by its bytes.  An empty
table, or one without a frequent phrase, gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelframe.llm.storage import ScratchTables, materialize
from panelframe.llm.text_arrays import encode_parts, flat_bytes, slices

#: Text that is cut into words at a time, and suffixes that are sorted at a time.
SLICE_BYTES, CHUNK_ROWS = 6 << 20, 200_000
#: Slots of the table of pair counts (as a power of two), and of each block that is added up on its own.
SLOT_BITS, BLOCK_SLOTS = 24, 1 << 16
#: Parts with fewer suffixes are counted without sorting them further.
SMALL_PART = 48

#: Groups of suffixes for each shuffle partition.
GROUPS = 16
#: Suffixes that go to one group, a line each, and how often each occurs as 64-bit numbers.
SUFFIXES = "lang string, route int, partial boolean, suffixes binary, counts binary"
_SUFFIXES = pa.schema([("lang", pa.string()), ("route", pa.int32()), ("partial", pa.bool_()), ("suffixes", pa.binary()), ("counts", pa.binary())])
_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("count", pa.int64())])
COUNTS = "lang string, phrase binary, count long"
_WORD, _GAP, _CUT = range(3)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte does, and each byte with A-Z as a-z."""
    kinds, lower = np.full(256, _WORD, np.uint8), np.arange(256, dtype=np.uint8)
    kinds[list(b" \t")], kinds[list(b".,;:!?\n\x0b\x0c\r")] = _GAP, _CUT
    lower[65:91] += 32
    return kinds, lower


_KINDS, _LOWER = _byte_tables()


class Words:
    """The words of some texts, in order."""

    def __init__(self, texts: pa.Array):
        data, bounds = flat_bytes(texts)
        borders = bounds[1:-1][bounds[1:-1] < len(data)]
        kinds = _KINDS[data]
        inside = kinds == _WORD
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[borders] = inside[borders]
        starts, letters = np.flatnonzero(first), np.flatnonzero(inside)
        #: Words with equal numbers lie in one piece of one text.
        self.piece = np.cumsum(kinds == _CUT)[starts] + np.searchsorted(borders, starts, "right")
        at = np.append(np.searchsorted(letters, starts), len(letters))
        lengths, numbers = np.diff(at), np.arange(len(starts))
        data = _LOWER[data[letters]]
        #: All words with one space after each, so that a phrase is one run of bytes.
        spaced = np.full(len(letters) + len(starts), 32, np.uint8)
        spaced[np.arange(len(letters)) + np.repeat(numbers, lengths)] = data
        self.text, self.start = spaced.tobytes(), at[:-1] + numbers
        self.end = self.start + lengths
        self.code, self.distinct = encode_parts(data, at)

    def pairs(self, lang: str) -> tuple[np.ndarray, np.ndarray]:
        """For each word but the last: whether the next one follows in its piece, and a hash of the two."""
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        known = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.distinct], np.uint64)[self.code]
        mixed = (known[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ known[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
        return self.piece[1:] == self.piece[:-1], mixed

    def phrases(self, first: np.ndarray, last: np.ndarray) -> Iterator[bytes]:
        return map(self.text.__getitem__, starmap(slice, zip(self.start[first].tolist(), self.end[last].tolist())))


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return bits[slots >> 3] << (slots & 7).astype(np.uint8) & 128 != 0


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of (lang, text), in runs of one language and bounded size."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            for texts in slices(batch.column(1).filter(pc.equal(langs.indices, i)), SLICE_BYTES):
                words = Words(texts)
                if words.distinct:
                    yield lang, words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in _by_language(batches):
        counts = np.bincount(words.code)
        yield pa.record_batch([pa.array([lang] * len(counts)), pa.array(words.distinct, pa.binary()), pa.array(counts)], schema=_COUNTS)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's pair counts, in blocks."""
    slots = np.zeros(1 << SLOT_BITS, np.uint32)
    for lang, words in _by_language(batches):
        joined, pairs = words.pairs(lang)
        np.add.at(slots, _slots(pairs[joined]), 1)
    for block, counts in enumerate(slots.reshape(-1, BLOCK_SLOTS)):
        if counts.any():
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([zstandard.compress(counts.tobytes(), 1)])], ["block", "counts"])


def _mark_slots(least: int, large: int):
    """Adds up blocks, which come in order, and keeps one bit for each slot and bound."""

    def marks(block: int, total: np.ndarray) -> pa.RecordBatch:
        bits = [pa.array([np.packbits(total >= bound).tobytes()]) for bound in (least, large)]
        return pa.record_batch([pa.array([block], pa.int32()), *bits], ["block", "frequent", "large"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK_SLOTS, np.int64)
        for batch in batches:
            for own, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                if own != block and block is not None:
                    yield marks(block, total)
                    total = np.zeros(BLOCK_SLOTS, np.int64)
                block = own
                total += np.frombuffer(zstandard.decompress(counts.as_buffer()), np.uint32)
        if block is not None:
            yield marks(block, total)

    return add


def _grouped(lang: str, routes: np.ndarray, partial: np.ndarray, suffixes: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
    """One row for each route, which has suffixes of one kind in it."""
    kinds = routes * 2 + partial
    order = np.argsort(kinds, kind="stable")
    ends = [*np.flatnonzero(np.diff(kinds[order])) + 1, len(order)]
    groups = [order[a:b] for a, b in zip([0, *ends], ends)]
    first = order[[0, *ends[:-1]]]
    lines = [b"\n".join(map(suffixes.__getitem__, g.tolist())) for g in groups]
    numbers = [counts[g].tobytes() for g in groups]
    return pa.record_batch([pa.array([lang] * len(groups)), pa.array(routes[first], pa.int32()), pa.array(partial[first]), pa.array(lines), pa.array(numbers)], schema=_SUFFIXES)


def _suffixes(frequent: np.ndarray, large: np.ndarray, longest: int, groups: int):
    """Distinct suffixes of each run of texts, up to ``longest`` words, and where they go."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            joined, pairs = words.pairs(lang)
            slots = _slots(pairs)
            joined &= _marked(frequent, slots)
            last = np.arange(len(joined))
            going = joined.copy()
            for step in range(1, longest):
                last[going] += 1
                going[: len(joined) - step] &= joined[step:]
                going[max(0, len(joined) - step) :] = False
            at = np.flatnonzero(joined)
            partial = _marked(large, slots[at])
            found = Counter(zip(pairs[at].tolist(), partial.tolist(), words.phrases(at, last[at])))
            if found:
                routes, partial, suffixes = zip(*found)
                routes = [xxhash.xxh3_64_intdigest(w) if part else r for r, part, w in zip(routes, partial, suffixes)]
                routes = (np.array(routes, np.uint64) % np.uint64(groups)).astype(np.int64)
                yield _grouped(lang, routes, np.array(partial), suffixes, np.fromiter(found.values(), np.int64))

    return find


def prefix_counts(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every prefix of the rows of ``words`` that ``least`` or more rows share.

    ``words`` holds numbers, with -1 after a row's last; ``counts`` says how often each row
    occurs.  Yields a row that has the prefix, the prefix's length and its count.
    """
    todo = [(np.arange(len(words)), 0)]
    while todo:
        rows, depth = todo.pop()
        if counts[rows].sum() < least or depth == words.shape[1]:
            continue
        if len(rows) < SMALL_PART:
            found: Counter = Counter()
            holder = {}
            for row, values, count in zip(rows.tolist(), words[rows, depth:].tolist(), counts[rows].tolist()):
                if -1 in values:
                    values = values[: values.index(-1)]
                for end in range(1, len(values) + 1):
                    prefix = tuple(values[:end])
                    found[prefix] += count
                    holder[prefix] = row
            yield from ((holder[p], depth + len(p), c) for p, c in found.items() if c >= least)
            continue
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        same = rows[column == pivot]
        todo += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        total = int(counts[same].sum())
        if pivot >= 0 and total >= least:
            yield int(same[0]), depth + 1, total
            todo.append((same, depth + 1))


def _sorted_counts(rows: list[dict], least: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin the given suffixes: of frequent ones, and of all where others lie elsewhere."""
    for partial in (False, True):
        own = [r for r in rows if r["partial"] == partial]
        if not own:
            continue
        suffixes = [s for r in own for s in r["suffixes"].split(b"\n")]
        counts = np.frombuffer(b"".join(r["counts"] for r in own), np.int64)
        langs = np.repeat([r["lang"] for r in own], [len(r["counts"]) // 8 for r in own])
        parts = pc.split_pattern(pa.array(suffixes, pa.binary()), b" ")
        words = np.full((len(suffixes), longest + 1), -1, np.int32)
        words[:, 0] = np.unique(langs, return_inverse=True)[1]
        words[:, 1:][np.arange(longest) < pc.list_value_length(parts).to_numpy()[:, None]] = parts.flatten().dictionary_encode().indices.to_numpy()
        found = [x for x in prefix_counts(words, counts, 1 if partial else least) if x[1] > 2]  # the language and two words
        phrases = [b" ".join(suffixes[i].split(b" ")[: n - 1]) for i, n, _ in found]
        yield pa.record_batch([pa.array([langs[i] for i, _, _ in found], pa.string()), pa.array(phrases, pa.binary()), pa.array([c for _, _, c in found], pa.int64())], schema=_COUNTS)


def _count_phrases(least: int, longest: int):
    """Sorts suffixes, which come in the order of their routes, in runs that no route crosses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for row in (r for batch in batches for r in batch.to_pylist()):
            if size >= CHUNK_ROWS and row["route"] != held[-1]["route"]:
                yield from _sorted_counts(held, least, longest)
                held, size = [], 0
            held.append(row)
            size += len(row["counts"]) // 8
        if held:
            yield from _sorted_counts(held, least, longest)

    return count


def count_phrases(texts: DataFrame, scratch: ScratchTables, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and of the phrases of 2 to ``longest`` words found ``least`` times or more, by language."""
    spark = texts.sparkSession

    def added(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))

    words = scratch.write(added(texts.mapInArrow(_count_words, COUNTS)), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    large = max(least, total // (4 * partitions))
    blocks = texts.mapInArrow(_count_slots, "block int, counts binary").repartition("block").sortWithinPartitions("block")
    frequent, often = np.zeros((2, 1 << SLOT_BITS >> 3), np.uint8)
    for row in blocks.mapInArrow(_mark_slots(least, large), "block int, frequent binary, large binary").collect():  # a bit for each slot
        own = slice(row["block"] * BLOCK_SLOTS >> 3, (row["block"] + 1) * BLOCK_SLOTS >> 3)
        frequent[own], often[own] = (np.frombuffer(row[c], np.uint8) for c in ("frequent", "large"))
    suffixes = texts.mapInArrow(_suffixes(frequent, often, longest, GROUPS * partitions), SUFFIXES)
    dealt = suffixes.repartition("route").sortWithinPartitions("route")
    phrases = added(dealt.mapInArrow(_count_phrases(least, longest), COUNTS)).where(F.col("count") >= least)
    return words, scratch.write(phrases, "phrase-counts")


def _joined(words: str, first: str, n: str) -> str:
    return f"array_join(slice({words}, {first}, {n}), ' ')"


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered_pct: int = 100) -> DataFrame:
    """The phrases of 2 to ``longest`` words of ``docs`` (lang, text) that stick together most, by language.

    A phrase found ``a`` times in a language of ``n`` words, cut into parts found ``l`` and
    ``r`` times, scores 1000 * a * n / (l * r), rounded down; its lowest-scoring cut counts, the
    first of equal ones.  Phrases that lie inside a longer one at least ``covered_pct`` percent
    as frequent are left out.  Returns ``lang``, ``rank`` from 1 to ``top``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    with ScratchTables(docs.sparkSession) as scratch:
        words, phrases = count_phrases(texts, scratch, least, longest)
        sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
        parts = words.where(F.col("count") >= least).unionByName(phrases)
        split = phrases.withColumn("words", F.split("phrase", " "))
        inner = split.select("lang", "count", F.explode(F.expr(
            f"flatten(transform(sequence(2, greatest(2, size(words) - 1)), n -> transform(sequence(1, size(words) - n + 1), i -> {_joined('words', 'i', 'n')})))"
        )).alias("phrase"), F.col("phrase").alias("longer")).where("phrase != longer")
        covers = inner.groupBy("lang", "phrase").agg(F.max("count").alias("cover"))
        kept = split.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("cover") < covered_pct * F.col("count"), F.lit(True)))
        cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
            "lang", "phrase", "a", "k", F.expr(_joined("words", "1", "k")).alias("left"), F.expr(_joined("words", "k + 1", "size(words)")).alias("right")
        )
        scored = (
            cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
            .join(sizes, "lang")
            .withColumn("score", F.expr("(1000 * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
        )
        lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        best = ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        return materialize(best, "collocations")
