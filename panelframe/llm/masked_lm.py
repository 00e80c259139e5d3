"""Masked pseudo-likelihood: score documents by how well each word follows from both sides.

A small network predicts every word from the two words before it and the two
after it.  Words are codes: the most frequent words of the corpus have their
own, the others share hashed ones.  The code is predicted in two digits, so a
prediction costs two short softmax layers.  A word that shares its code has the
code's probability times the word's share of the code's occurrences, so rare
words are unlikely ones.  The number of codes grows with the corpus.

Documents are turned into codes once and dealt into shards by a hash.  In each
round every shard trains a copy of the network on every so many-th word of all
its documents, and the copies are averaged with their words as weights.  Over all
rounds, every word is predicted once.  The number of shards follows from the
number of words, so scores do not depend on partitions.

Null and empty texts have no words and a log-likelihood of 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.storage import materialize
from panelframe.llm.text_arrays import encode_parts, flat_bytes, slices

#: A code is a pair of digits; the least number of digits.
DIGITS = 32
PLACES = (-2, -1, 1, 2)
HIDDEN = 24
#: Rounds of training; each has its own share of every document's words as targets.
ROUNDS = 2
#: Words that a copy of the network learns from, for each of its parameters.
SHARD_WORDS = 4
#: What training changes; the second digit's biases stay at the words' frequencies.
LEARNED = ("context", "first", "first_bias", "second")
#: Copies averaged at a time.
FAN_IN = 64
_BATCH = 4096
#: Words whose scores are computed at a time, so that they stay in the processor's cache.
_BLOCK = 1024
_RUN_BYTES = 4 << 20
#: Parameters in a row.
_PART = 1 << 14
_TRAINED = "part long, shard long, n long, v binary"

Params = dict[str, np.ndarray]


def digits_for(words: int) -> int:
    """Digits for a corpus of so many words: the codes grow with their cube root."""
    return max(DIGITS, round(4 * words ** (1 / 6)))


def own_codes(digits: int) -> int:
    """Codes that stand for one frequent word each; the codes after them are shared."""
    return 3 * digits * digits // 4


def start_params(counts: np.ndarray, seed: int = 0) -> Params:
    """Small random weights; biases that predict each code by its share in ``counts``."""
    r = np.random.default_rng(seed)
    codes, digits = len(counts), math.isqrt(len(counts))
    share = np.log((counts + 1.0) / (counts + 1.0).sum()).reshape(digits, digits)
    return {
        "context": r.normal(0, 0.1, (len(PLACES), codes + 1, HIDDEN)).astype("f4"),
        "first": r.normal(0, 0.1, (HIDDEN, digits)).astype("f4"),
        "first_bias": np.log(np.exp(share).sum(axis=1)).astype("f4"),
        "second": r.normal(0, 0.1, (HIDDEN, digits)).astype("f4"),
        "second_bias": share.astype("f4"),
    }


def _hidden(p: Params, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = p["context"][0].take(codes[at + PLACES[0]], axis=0)
    for table, o in zip(p["context"][1:], PLACES[1:]):
        total += table.take(codes[at + o], axis=0)
    return np.tanh(total, out=total)


def _digits(p: Params, hidden: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of both digits, each up to a constant of its row."""
    one, two = hidden @ p["first"], hidden @ p["second"]
    one += p["first_bias"]
    two += p["second_bias"].take(first, axis=0)
    return one, two


def log_likelihoods(p: Params, texts: list[np.ndarray]) -> list[float]:
    """Per text, the sum of the log-probabilities of its codes, each given its neighbours."""
    digits = len(p["first_bias"])
    pad = np.full(2, digits * digits, np.int32)
    codes = np.concatenate([pad, *(x for t in texts for x in (t, pad))])
    sizes = np.array(list(map(len, texts)))
    at = np.flatnonzero(codes != pad[0])
    ones, each = np.ones(digits, "f4"), np.zeros(len(at) + 1)
    for a in range(0, len(at), _BLOCK):
        part = at[a : a + _BLOCK]
        first, second = np.divmod(codes[part], digits)
        rows = np.arange(len(part))
        one, two = _digits(p, _hidden(p, codes, part), first)
        chosen = one[rows, first] + two[rows, second]
        each[a + 1 : a + 1 + len(part)] = chosen - np.log((np.exp(one, out=one) @ ones) * (np.exp(two, out=two) @ ones))
    ends = np.cumsum(sizes)
    total = np.cumsum(each)
    return (total[ends] - total[ends - sizes]).tolist()


def _summed(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``index`` and the sum of the rows of each."""
    found = np.flatnonzero(np.bincount(index))
    place = np.empty(found[-1] + 1, np.int64)
    place[found] = np.arange(0, rows.shape[1] * len(found), rows.shape[1])
    cells = place.take(index)[:, None] + np.arange(rows.shape[1])
    return found, np.bincount(cells.ravel(), rows.ravel()).astype(rows.dtype).reshape(len(found), -1)


class Trainer:
    """Adagrad on a copy of the parameters."""

    def __init__(self, params: Params, rate: float = 0.1):
        self.params = {k: v.copy() for k, v in params.items()}
        self.seen = {k: np.full(params[k].shape, 1e-4, "f4") for k in LEARNED}
        self.rate, self.words = rate, 0

    def _move(self, name: str, gradient: np.ndarray) -> None:
        self.seen[name] += gradient * gradient
        self.params[name] -= self.rate * gradient / np.sqrt(self.seen[name])

    def _move_context(self, place: int, near: np.ndarray, gradient: np.ndarray) -> None:
        """Move the rows ``near`` of one place's table."""
        seen, table = self.seen["context"][place], self.params["context"][place]
        now = seen.take(near, axis=0)
        now += gradient * gradient
        seen[near] = now
        gradient *= self.rate
        gradient /= np.sqrt(now, out=now)
        table[near] = table.take(near, axis=0) - gradient

    def step(self, codes: np.ndarray, at: np.ndarray) -> None:
        """Learn the words at positions ``at`` of padded texts."""
        p, n = self.params, len(at)
        digit, other = np.divmod(codes[at], len(p["first_bias"]))
        hidden = _hidden(p, codes, at)
        back = np.empty_like(hidden)
        moves = {k: np.zeros_like(p[k]) for k in ("first", "first_bias", "second")}
        ones = np.ones(len(p["first_bias"]), "f4")
        for a in range(0, n, _BLOCK):
            part = slice(a, a + _BLOCK)
            near = hidden[part]
            rows = np.arange(len(near))
            one, two = _digits(p, near, digit[part])
            weights = []
            for scores, right in ((one, digit[part]), (two, other[part])):  # to gradients, up to a weight of each row
                total = np.exp(scores, out=scores) @ ones
                scores[rows, right] -= total
                weights.append(1 / (n * total))
            back[part] = (one @ p["first"].T) * weights[0][:, None] + (two @ p["second"].T) * weights[1][:, None]
            moves["first"] += (near * weights[0][:, None]).T @ one
            moves["first_bias"] += weights[0] @ one
            moves["second"] += (near * weights[1][:, None]).T @ two
        back *= 1 - hidden**2
        for name, gradient in moves.items():
            self._move(name, gradient)
        for k, o in enumerate(PLACES):
            self._move_context(k, *_summed(codes[at + o], back))
        self.words += n


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.isin(_LOWER, list(b" \t\n\r\v\f"))


def split_texts(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Every lower-cased word of ``texts`` as an index, the distinct words, and the number of words before each text and at the end."""
    data, ends = flat_bytes(texts)
    solid = ~_BLANK[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inside = ends[ends < len(data)]
    starts[inside] = solid[inside]
    first = np.flatnonzero(starts)
    at = np.append(np.cumsum(solid)[first] - 1, solid.sum())
    return *encode_parts(_LOWER[data[solid]], at), np.searchsorted(first, ends)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in runs of bounded text, with null texts as empty ones."""
    for batch in batches:
        start = 0
        for texts in slices(batch["text"].fill_null(b""), _RUN_BYTES):
            run = batch.slice(start, len(texts))
            yield run.set_column(run.schema.get_field_index("text"), "text", texts)
            start += len(texts)


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct ``word`` of all texts and its count ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            found, words, _ = split_texts(run["text"])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(np.bincount(found, minlength=len(words)))], ["word", "n"])

    words = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return materialize(words.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def split_words(counted: DataFrame) -> tuple[list[bytes], np.ndarray, DataFrame]:
    """The words with their own codes, the count of every code, and the other words.

    The most frequent words have their own codes, ties in byte order.  The others
    come as ``number`` and ``n``.
    """
    digits = digits_for(counted.agg(F.sum("n")).first()[0] or 0)
    own, codes = own_codes(digits), digits * digits
    top = counted.orderBy(F.desc("n"), "word").limit(own).collect()
    counts = np.zeros(codes)
    counts[: len(top)] = [r["n"] for r in top]
    frequent = [bytes(r["word"]) for r in top]
    last = F.lit(top[-1]["n"] if top else 0)
    after = (F.col("n") < last) | ((F.col("n") == last) & (F.col("word") > F.lit(frequent[-1] if top else b"")))
    rare = counted.where(after).select(F.xxhash64("word").bitwiseOR(F.lit(-(1 << 63))).alias("number"), "n")
    for r in rare.groupBy(F.pmod("number", F.lit(codes - own)).alias("code")).agg(F.sum("n").alias("n")).collect():
        counts[own + r["code"]] = r["n"]
    return frequent, counts, rare


def code_type(digits: int) -> np.dtype:
    """Smallest type that holds every code and the mark between texts."""
    return np.dtype("<u2" if digits * digits < 1 << 16 else "<u4")


def encode_documents(docs: DataFrame, frequent: list[bytes], digits: int) -> DataFrame:
    """Per document a ``row`` number, ``doc_id``, ``n_words``, packed ``codes``, and the numbers of ``rare`` words.

    A rare word's number is its hash, made negative; its code follows from that.
    """
    own, codes = own_codes(digits), digits * digits
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(frequent)})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for run in _runs(batches):
            found, words, before = split_texts(run["text"])
            numbers = np.fromiter((known[w] if w in known else (xxhash.xxh64_intdigest(w, 42) | 1 << 63) - (1 << 64) for w in words), np.int64, len(words))
            packed = np.where(numbers < 0, own + numbers % (codes - own), numbers).astype(code_type(digits))[found]
            numbers = numbers[found]
            rare_before = np.append(0, np.cumsum(numbers < 0))[before]
            yield pa.RecordBatch.from_arrays([
                run["row"], run["doc_id"], pa.array(np.diff(before)),
                pa.array([packed[a:b].tobytes() for a, b in zip(before, before[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare_before, pa.int32()), pa.array(numbers[numbers < 0])),
            ], ["row", "doc_id", "n_words", "codes", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(encode, f"row long, doc_id {kind}, n_words long, codes binary, rare array<long>"), "codes")


def _pack(params: Params) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in LEARNED])


def _unpack(flat: np.ndarray, like: Params) -> Params:
    out, at = dict(like), 0
    for k in LEARNED:
        out[k] = flat[at : at + like[k].size].reshape(like[k].shape)
        at += like[k].size
    return out


def shards_for(words: int, digits: int) -> int:
    """Number of copies to train: each learns from a fixed number of words for every parameter."""
    learned = len(PLACES) * (digits * digits + 1) * HIDDEN
    return words // (SHARD_WORDS * learned) + 1


def average(trained: DataFrame, shards: int) -> DataFrame:
    """One row for each ``part`` of the parameters: the mean of its ``v`` over all shards, weighted by their words ``n``.

    Shards are averaged a few at a time, always in the same order.
    """

    def merge(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")
        weights = rows["n"].to_numpy()
        mean = np.average([np.frombuffer(v, "<f4") for v in rows["v"].to_pylist()], axis=0, weights=weights)
        return pa.table({"part": rows["part"][:1], "shard": [rows["shard"][0].as_py() // FAN_IN], "n": [weights.sum()], "v": pa.array([mean.astype("<f4").tobytes()], pa.binary())})

    while shards > 1:
        trained = trained.groupBy("part", F.floor(F.col("shard") / FAN_IN)).applyInArrow(lambda _, rows: merge(rows), _TRAINED)
        shards = -(-shards // FAN_IN)
    return trained


def targets(words: int, turn: int, rounds: int) -> np.ndarray:
    """Positions in a text of so many words that are learned in round ``turn``."""
    return np.arange((turn + words) % rounds, words, rounds)


def train_round(coded: DataFrame, shards: int, params: Params, turn: int, rounds: int) -> Params:
    """Train a copy on every shard of the documents from the same start and average the results.

    Documents are dealt and ordered by a hash of their id and words, so the
    result does not depend on how the table is partitioned.
    """
    shared = coded.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(shared.value)
        digits = len(trainer.params["first_bias"])
        held, at, size, shard = [], [], 2, 0
        pad = np.full(2, digits * digits, np.int32)

        def learn() -> None:
            if any(map(len, at)):
                trainer.step(np.concatenate([pad, *held]), np.concatenate(at))

        for batch in batches:
            shard = batch["shard"][0].as_py() if len(batch) else shard
            for packed in batch["codes"]:
                own = np.frombuffer(packed.as_buffer(), code_type(digits))
                aims = targets(len(own), turn, rounds)
                for a in range(0, len(own), _BATCH * rounds):
                    piece = own[a : a + _BATCH * rounds]
                    held += [piece, pad]
                    at.append(aims[a // rounds : a // rounds + _BATCH] - a + size)
                    size += len(piece) + 2
                    if size > _BATCH * rounds:
                        learn()
                        held, at, size = [], [], 2
        learn()
        if trainer.words:
            flat = _pack(trainer.params)
            parts = [flat[a : a + _PART].tobytes() for a in range(0, len(flat), _PART)]
            same = np.ones(len(parts), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(same * shard), pa.array(same * trainer.words), pa.array(parts, pa.binary())], ["part", "shard", "n", "v"])

    order = F.xxhash64("doc_id", "codes")
    dealt = coded.select("codes", order.alias("order"), F.pmod(order, F.lit(shards)).cast("int").alias("shard"))
    dealt = dealt.repartitionById(shards, "shard").sortWithinPartitions("order")
    means = average(dealt.select("codes", "shard").mapInArrow(run, _TRAINED), shards).select("part", "v").toArrow().sort_by("part")
    return _unpack(np.frombuffer(b"".join(means["v"].to_pylist()), "<f4"), params) if len(means) else params


def score_column(spark: SparkSession, params: Params, codes: Column) -> Column:
    """Log-likelihood of a document's packed codes."""
    shared = spark.sparkContext.broadcast(params)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trained = shared.value
        kind = code_type(len(trained["first_bias"]))
        for batch in batches:
            sums = []
            for part in slices(batch, _RUN_BYTES // 4):
                sums += log_likelihoods(trained, [np.frombuffer(x.as_buffer(), kind) for x in part])
            yield pa.array(sums, pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(codes)


def share_logs(numbers: DataFrame, rare: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per ``row``, the sum of the logs of its words' shares of their codes.

    ``numbers`` holds ``row`` and ``number``.  A word that ``rare`` lacks counts as one occurrence more.
    Distinct words are hashed, so their many occurrences need no sorting.
    """
    own = own_codes(math.isqrt(len(counts)))
    totals = F.lit(counts[own:].tolist())
    total = F.get(totals, F.pmod("number", F.lit(len(counts) - own)).cast("int"))
    share = F.coalesce("n", F.lit(1)) / (total + 1)
    return numbers.join(rare.where("n > 1").hint("shuffle_hash"), "number", "left").groupBy("row").agg(F.sum(F.log(share)).alias("of_shares"))


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Per document: ``n_words``, ``log_likelihood`` and ``perplexity`` (null without words).

    The network is trained on all of ``docs`` first.
    """
    frequent, counts, rare = split_words(count_words(docs))
    digits = math.isqrt(len(counts))
    coded = encode_documents(docs, frequent, digits)
    params, shards = start_params(counts), shards_for(int(counts.sum()), digits)
    for i in range(rounds):
        params = train_round(coded, shards, params, i, rounds)
    scored = coded.select("row", "doc_id", "n_words", score_column(docs.sparkSession, params, F.col("codes")).alias("of_codes"))
    shares = share_logs(coded.select("row", F.explode("rare").alias("number")), rare, counts)
    total = F.col("of_codes") + F.coalesce("of_shares", F.lit(0.0))
    return scored.join(shares, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, F.exp(-total / F.col("n_words"))).alias("perplexity"),
    )
