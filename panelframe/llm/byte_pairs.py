"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut into pre-tokens by the vocabulary's split pattern.  A minimal
perfect hash over the vocabulary resolves pre-tokens that are tokens
themselves.  The others start as linked single bytes, and a heap yields the
pair with the lowest rank, leftmost first, until no pair is a token.

A null text is an empty text and has no ids; null ids decode to no bytes.
Special tokens do not exist here: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.text_arrays import flat_bytes, ids_of_texts, slices

#: Split pattern of the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text and ids that a worker remembers before it starts afresh (about 70 MB with their index), and text encoded at a time.
MEMO_BYTES, SLICE_BYTES = 8 << 20, 3 << 20
#: Text whose ids are handed on at a time.
RUN_BYTES = 1 << 20

#: Above every slot number, so displacements do not repeat with the table size.
_PRIME = (1 << 31) - 1


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: every key has its own slot of ``len(keys)``.

    Keys fall into buckets; each bucket stores the displacement that sends its
    keys to free slots.  Buckets of one key store the slot itself, as ``-1 - slot``.
    """

    def __init__(self, keys: list[bytes], per_bucket: int = 4):
        n = self.size = max(1, len(keys))
        self.buckets = n // per_bucket + 1
        parts: list[list[int]] = [[] for _ in range(self.buckets)]
        spots = [self._spots(k) for k in keys]
        for i, (b, _, _) in enumerate(spots):
            parts[b].append(i)
        slots = np.full(n, -1, dtype=np.int64)
        moves = [0] * self.buckets
        tries = np.arange(256, dtype=np.int64)
        for b in sorted((b for b in range(self.buckets) if len(parts[b]) > 1), key=lambda b: -len(parts[b])):
            own = np.array([spots[i][1:] for i in parts[b]], dtype=np.int64)
            start = 0
            while True:
                at = (own[:, :1] + (tries + start) * own[:, 1:]) % _PRIME % n
                ordered = np.sort(at, axis=0)
                good = (slots[at] < 0).all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
                if good.any():
                    k = int(good.argmax())
                    slots[at[:, k]] = parts[b]
                    moves[b] = start + k
                    break
                start += len(tries)
                if start > 1 << 24:
                    raise ValueError("keys must be distinct")
        free = iter(np.flatnonzero(slots < 0).tolist())
        for b, own_keys in enumerate(parts):
            if len(own_keys) == 1:
                slot = next(free)
                slots[slot] = own_keys[0]
                moves[b] = -1 - slot
        self.moves = moves
        self.order = slots.tolist()
        self.keys = [keys[i] if i >= 0 else None for i in self.order]

    def _spots(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_128_intdigest(key)
        return h % self.buckets, (h >> 40) & 0xFFFFFFF, ((h >> 80) & 0xFFFFFFF) | 1

    def find(self, key: bytes) -> int:
        """Position of ``key`` in the list of keys, or -1."""
        b, first, step = self._spots(key)
        move = self.moves[b]
        slot = -1 - move if move < 0 else (first + move * step) % _PRIME % self.size
        return self.order[slot] if self.keys[slot] == key else -1


class Vocabulary:
    """Tokens by rank, from the text of a rank file (base64 token and rank in each line)."""

    def __init__(self, lines: list[str], pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        keys = list(self.ranks)
        self.ids = [self.ranks[k] for k in keys]
        self.whole = PerfectHash(keys)
        self.pattern = pattern

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for each process, which remembers words from task to task."""
        return Encoder(self)

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        found = self.whole.find(piece)
        return (self.ids[found],) if found >= 0 else self._merge(piece)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        rank = self.ranks.get
        n = len(piece)
        bits = n.bit_length()
        low = (1 << bits) - 1
        after = list(range(1, n + 2))  # end of the part that starts here
        before = list(range(-1, n + 1))
        pair = [rank(piece[i : i + 2]) for i in range(n)]  # rank of a part joined with the next one
        pair[-1] = None
        heap = [r << bits | i for i, r in enumerate(pair) if r is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & low
            if pair[i] != top >> bits:
                continue
            mid = after[i]
            after[i] = end = after[mid]
            pair[mid] = None
            before[end] = i
            if end < n:
                pair[i] = r = rank(piece[i : after[end]])
                if r is not None:
                    heappush(heap, r << bits | i)
            else:
                pair[i] = None
            if i:
                left = before[i]
                pair[left] = r = rank(piece[left:end])
                if r is not None:
                    heappush(heap, r << bits | left)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(out)


class Encoder:
    """Encodes many texts at once; each distinct piece is encoded once while it is remembered."""

    def __init__(self, vocabulary: Vocabulary, memo_bytes: int = MEMO_BYTES):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.pattern).findall
        self.memo_bytes, self.size = memo_bytes, 0
        self.known: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        known, encode = self.known, self.vocabulary.encode_piece
        for piece in [p for p in pieces if p not in known]:
            if piece.strip(b" ").isalpha() and piece.rfind(b" ") < 1:  # one pre-token
                ids = encode(piece)
            else:
                ids = [i for part in self.split(piece.decode()) for i in encode(part.encode())]
            known[piece] = pack(f"<{len(ids)}I", *ids)
            self.size += len(piece) + 4 * len(ids)
        out = list(map(known.__getitem__, pieces))
        if self.size > self.memo_bytes:
            self.known, self.size = {}, 0
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: empty), and the number of ids before each text and at the end."""
        if self.vocabulary.pattern == SPLIT_PATTERN:
            return ids_of_texts(texts.fill_null(""), self._ids)
        ids = [np.frombuffer(i, "<u4") for t in texts.fill_null("") for i in self._ids([t.as_py().encode()])]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.cumsum([0, *map(len, ids)])


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a rank file that the driver can open; its size bounds what is sent to executors."""
    with open(path, encoding="ascii") as f:
        return Vocabulary(f.read().splitlines(), pattern)


def token_runs(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with the texts of ``column`` replaced by their ids.

    Rows are handed on in runs of about ``RUN_BYTES`` of text, so the ids of a whole batch are never held.
    """
    for batch in batches:
        at, start = batch.schema.get_field_index(column), 0
        for texts in slices(batch.column(at), RUN_BYTES):
            ids, ends = vocabulary.encoder.encode(texts)
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
            yield batch.slice(start, len(texts)).set_column(at, column, found)
            start += len(texts)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its text column in ``out`` (replaced if it exists)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = docs.withColumn(out, F.lit(None).cast("array<int>")).schema
    return docs.withColumn(out, F.col(text)).mapInArrow(lambda batches: token_runs(batches, shared.value, out), schema)


class Spelling:
    """Byte strings by number; the strings of many numbers come as one run of bytes."""

    def __init__(self, strings: dict[int, bytes]):
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.binary())

    def digests(self, numbers: np.ndarray, bounds: np.ndarray, cut: int = 0) -> list[str]:
        """SHA-256 of the strings between every two bounds, without the last ``cut`` bytes."""
        found = self.strings.take(pa.array(numbers))
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, ends = flat_bytes(found)
        at = ends[bounds].tolist()
        return [hashlib.sha256(data[a : max(a, b - cut)]).hexdigest() for a, b in zip(at, at[1:])]


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the bytes they decode to."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Spelling(shared.value.tokens)
        numbers = Spelling({i: b"%d," % i for i in shared.value.tokens})
        for batch in batches:
            start = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                ids, bounds = shared.value.encoder.encode(texts)
                columns = [batch.column(0).slice(start, len(texts)), pa.array(np.diff(bounds)), pa.array(numbers.digests(ids, bounds, cut=1)), pa.array(tokens.digests(ids, bounds))]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                start += len(texts)

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
