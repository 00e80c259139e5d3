"""Token files: the ids of a corpus as small compressed frames with an offset index.

Every document's ids are written as little-endian integers and compressed on
their own, with a zstandard dictionary that all documents share, so a short
document can be read without its neighbours.  A folder of token files holds:

* ``dictionary``: one row with the shared dictionary and its hash;
* ``packs``: frames in ascending order of ``doc_id``, a few thousand to a row,
  with each document's offset and number of ids, and the dictionary's hash;
* ``shards``: the number of ids before each file.

A null text is an empty text.  Documents with equal ids all stay, in the order
of their contents; a null ``doc_id`` comes first.  An empty table gives a
folder without packs.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelframe.llm.storage import ScratchTables
from panelframe.llm.text_arrays import ids_of_texts, slices

#: Documents that the shared dictionary is trained on, and the characters of each.  They only affect sizes.
SAMPLE_DOCS, SAMPLE_CHARS = 2_000, 8_000
DICTIONARY_BYTES = 64 << 10
#: A pack ends with the document that reaches either bound.
PACK_BYTES, PACK_DOCS = 1 << 20, 4_096
#: Text encoded at a time, and bytes of pre-tokens that a worker remembers.
SLICE_BYTES, MEMO_BYTES = 8 << 20, 24 << 20

FRAMES = "doc_id long, n_tokens int, frame binary, tie long"
PACKS = "shard int, pack int, first_id long, last_id long, dictionary_hash long, before long, n_ids long, doc_ids array<long>, n_tokens array<int>, offsets array<int>, frames binary"
DOCUMENTS = "doc_id long, shard int, before long, ids binary"

#: A run of Latin letters with at most one leading space.
_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").fullmatch


class PieceEncoder:
    """Encodes many texts at once; each distinct piece goes through the tokenizer once while it is remembered."""

    def __init__(self, tokenizer: str, memo_bytes: int = MEMO_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.memo_bytes = memo_bytes
        # the letters by which byte-level vocabularies write bytes: printable ones stand for themselves
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        self.letters = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces as packed 32-bit numbers."""
        known, tokenize = self.known, self.tokenizer.model.tokenize
        new = [p for p in pieces if p not in known]
        mixed = []
        for p in new:
            if _WORD(p):  # one pre-token: only the model is needed
                letters = p.decode().replace(" ", self.letters[32]) if p.isascii() else p.decode("latin-1").translate(self.letters)
                ids = [t.id for t in tokenize(letters)]
                known[p] = pack(f"<{len(ids)}I", *ids)
            else:
                mixed.append(p)
        for p, e in zip(mixed, self.tokenizer.encode_batch_fast([p.decode() for p in mixed], add_special_tokens=False)):
            known[p] = pack(f"<{len(e.ids)}I", *e.ids)
        out = list(map(known.__getitem__, pieces))
        self.size += sum(map(len, new)) + sum(len(known[p]) for p in new)
        if self.size > self.memo_bytes:
            self._forget()
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (non-null strings), and the number of ids before each text and at the end."""
        return ids_of_texts(texts, self._ids)


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for each worker process, which remembers pieces from task to task."""
    return PieceEncoder(tokenizer)


def _encoded(texts: pa.Array, tokenizer: str, end_id: int, width: str) -> Iterator[bytes]:
    """Each text's ids, its end id included, as packed numbers."""
    for part in slices(texts, SLICE_BYTES):
        ids, before = _encoder(tokenizer).encode(part.fill_null(""))
        for a, b in zip(before[:-1], before[1:]):
            yield np.append(ids[a:b], np.uint32(end_id)).astype(width).tobytes()


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for ``samples``; empty if they hold too little to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _frames(tokenizer: str, end_id: int, width: str, dictionary: bytes):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(dict_data=_shared(dictionary)).compress
        for batch in batches:
            start = 0
            for part in slices(batch.column(1), SLICE_BYTES):
                raw = list(_encoded(part, tokenizer, end_id, width))
                ties = np.array([xxhash.xxh3_64_intdigest(r) for r in raw], np.uint64).view(np.int64)
                sizes = pa.array([len(r) // np.dtype(width).itemsize for r in raw], pa.int32())
                yield pa.record_batch([batch.column(0).slice(start, len(raw)), sizes, pa.array(map(compress, raw), pa.binary()), pa.array(ties)], ["doc_id", "n_tokens", "frame", "tie"])
                start += len(raw)

    return write


def _pack(dictionary_hash: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        counts: list[int] = []
        ends = [0]
        frames: list[bytes] = []

        def row() -> pa.RecordBatch:
            named = [i for i in ids if i is not None] or [None]
            values = [shard, number, named[0], named[-1], dictionary_hash, before, sum(counts), ids, counts, ends[:-1], b"".join(frames)]
            return pa.RecordBatch.from_pylist([dict(zip(_PACK_SCHEMA.names, values))], schema=_PACK_SCHEMA)

        for batch in batches:
            for doc_id, n, frame in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids.append(doc_id)
                counts.append(n)
                frames.append(frame.as_py())
                ends.append(ends[-1] + len(frames[-1]))
                if ends[-1] >= PACK_BYTES or len(ids) >= PACK_DOCS:
                    yield row()
                    number, before = number + 1, before + sum(counts)
                    ids, counts, ends, frames = [], [], [0], []
        if ids:
            yield row()

    return write


_PACK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("pack", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("dictionary_hash", pa.int64()),
    ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int32())), ("frames", pa.binary()),
])


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer, given as its JSON text, into token files under ``folder``.

    ``end_id`` closes every document.  ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    width = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    chosen = F.xxhash64("doc_id") / float(1 << 63) < 2 * SAMPLE_DOCS / max(SAMPLE_DOCS, docs.count()) - 1
    sample = texts.where(chosen).select(F.substring("text", 1, SAMPLE_CHARS)).limit(2 * SAMPLE_DOCS)
    samples = pa.array([r[0] for r in sample.collect()], pa.string())
    dictionary = _dictionary(list(_encoded(samples, tokenizer, end_id, width)), DICTIONARY_BYTES)
    digest = int(np.uint64(xxhash.xxh3_64_intdigest(dictionary)).view(np.int64))
    spark.createDataFrame([(digest, width, dictionary)], "dictionary_hash long, width string, dictionary binary").write.parquet(f"{folder}/dictionary")
    with ScratchTables(spark) as scratch:
        frames = scratch.write(texts.mapInArrow(_frames(tokenizer, end_id, width, dictionary), FRAMES), "token-frames")
        ordered = frames.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        ordered.mapInArrow(_pack(digest), PACKS).write.parquet(f"{folder}/packs")
    totals = spark.read.parquet(f"{folder}/packs").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # one row for each file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    totals.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("shard_start")).write.parquet(f"{folder}/shards")


def _unpacked(dictionary: bytes, digest: int, width: str, wanted: frozenset[int] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_shared(dictionary)).decompress
        for batch in batches:
            for pack in range(batch.num_rows):
                shard, used, before, ids, counts, offsets, frames = (c[pack] for c in batch.columns)
                if used.as_py() != digest:
                    raise ValueError("these token files were written with another dictionary")
                ids, counts = ids.as_py(), np.array(counts.as_py(), np.int64)
                frames, ends = memoryview(frames.as_buffer()), [*offsets.as_py(), None]
                starts = before.as_py() + np.cumsum(counts) - counts
                take = [i for i, d in enumerate(ids) if wanted is None or d in wanted]
                for some in (take[i : i + 256] for i in range(0, len(take), 256)):
                    raw = [np.frombuffer(decompress(frames[ends[i] : ends[i + 1]]), width).astype("<u4").tobytes() for i in some]
                    yield pa.record_batch([
                        pa.array([ids[i] for i in some], pa.int64()), pa.array([shard.as_py()] * len(some), pa.int32()), pa.array(starts[some]), pa.array(raw, pa.binary()),
                    ], ["doc_id", "shard", "before", "ids"])

    return read


def read_tokens(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit numbers.  With ``doc_ids``, only packs that can hold them are
    read, and only their own frames are decompressed.
    """
    digest, width, dictionary = spark.read.parquet(f"{folder}/dictionary").select("dictionary_hash", "width", "dictionary").first()
    packs = spark.read.schema(PACKS).parquet(f"{folder}/packs")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        near = F.lit(False)
        for i in wanted:
            near |= F.lit(i).between(F.col("first_id"), F.col("last_id"))
        packs = packs.where(near)
    columns = packs.select("shard", "dictionary_hash", "before", "doc_ids", "n_tokens", "offsets", "frames")
    found = columns.mapInArrow(_unpacked(bytes(dictionary), digest, width, wanted), DOCUMENTS)
    shards = spark.read.schema("shard int, shard_start long").parquet(f"{folder}/shards")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "ids")  # one row for each file


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_tokens``: its start, number of ids and their CRC-32."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
