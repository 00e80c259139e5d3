"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings: a word's is the sum over itself and its stems, so
unseen inflections resemble known ones.  Filters of several widths slide over the whole text, each keeps its strongest response, and a logistic layer turns
those into a score.  The classifier is trained in numpy on labelled documents,
then a logistic calibration on others fixes the scale: a score of
``THRESHOLD`` marks a document as toxic.  Thresholds per language come from
all labelled documents that did not train the classifier; they adjust verdicts,
never scores.

Null and empty texts have no words and get the score of an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm.storage import materialize

THRESHOLD = 0.3
#: Labelled documents that train and calibrate the classifier, at most, drawn by a hash of their id.
MAX_LABELLED = 10_000
#: Share of those that calibrates.
HELD_BACK = 0.25
#: Toxic rows that the common threshold counts for beside a language's own.
PRIOR_TOXIC = 20
#: Score bins per unit of log-odds.
BINS = 100
BUCKETS = 1 << 15
DIMS = 8
WIDTHS = (1, 2, 3)
#: Characters of a word's first letters that count as its stems.
STEMS = (4, 5, 7)
FILTERS = 8
EPOCHS = 6
#: Words scored at a time within a long text.
_CHUNK = 1 << 16
#: Texts whose words are looked up together.
_TEXTS = 500
_MEMO_WORDS = 300_000


def word_buckets(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and its stems."""
    bare = word.strip(".,;:!?\"'()#*$%&|<>")
    digest = xxhash.xxh32_intdigest
    stems = [digest(bare[:n], n) % BUCKETS if len(bare) >= n else BUCKETS for n in STEMS]
    return (digest(bare) % BUCKETS, *stems)


def _padded(words: np.ndarray) -> np.ndarray:
    return np.concatenate([words, np.full((max(WIDTHS), words.shape[1]), BUCKETS, np.int32)])


@dataclass
class Classifier:
    """Parameters: embeddings (buckets x dims), filters by width, output weights and calibration."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def start(cls, seed: int = 0) -> Classifier:
        r = np.random.default_rng(seed)
        filters = [r.normal(0, 0.5, (w, DIMS, FILTERS)).astype("f4") for w in WIDTHS]
        offsets = [np.zeros(FILTERS, "f4") for _ in WIDTHS]
        embedding = r.normal(0, 0.1, (BUCKETS + 1, DIMS)).astype("f4")
        embedding[BUCKETS] = 0  # stands for no word
        return cls(embedding, filters, offsets, r.normal(0, 0.1, FILTERS * len(WIDTHS)).astype("f4"), -2.0)

    def features(self, rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter over a text, and where it starts.

        ``rows`` are the text's words as rows of ``vectors``, whose last row stands for no word.
        """
        words = rows
        padded = np.concatenate([rows, np.full(max(WIDTHS), len(vectors) - 1, rows.dtype)])
        most = np.full((len(WIDTHS), FILTERS), -np.inf, "f4")
        at = np.zeros((len(WIDTHS), FILTERS), np.int64)
        for a in range(0, max(1, len(words)), _CHUNK):
            part = vectors[padded[a : a + _CHUNK + max(WIDTHS) - 1]]
            for k, width in enumerate(WIDTHS):
                n = len(part) - width + 1
                out = sum(part[i : i + n] @ self.filters[k][i] for i in range(width))
                best = out.argmax(axis=0)
                value = out[best, np.arange(FILTERS)]
                better = value > most[k]
                most[k, better], at[k, better] = value[better], a + best[better]
        most += np.stack(self.offsets)
        return np.maximum(most, 0).ravel(), at

    def vectors(self, buckets: np.ndarray) -> np.ndarray:
        """Word vectors, and a last one for no word."""
        return np.concatenate([self.embedding[buckets].sum(axis=1), np.zeros((1, DIMS), "f4")])

    def margin(self, rows: np.ndarray, vectors: np.ndarray) -> float:
        return float(self.features(rows, vectors)[0] @ self.weights + self.bias)

    def score(self, rows: np.ndarray, vectors: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.margin(rows, vectors) + self.shift, -30, 30))))

    def score_buckets(self, buckets: np.ndarray) -> float:
        return self.score(np.arange(len(buckets)), self.vectors(buckets))


class Scorer:
    """Scores texts one batch after the other; a word's vector is computed once."""

    def __init__(self, model: Classifier):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.vectors = self.model.vectors(np.zeros((0, 1 + len(STEMS)), np.int32))

    def score(self, texts: list[str]) -> list[float]:
        if len(self.rows) > _MEMO_WORDS:
            self.clear()
        rows, split = self.rows, [t.lower().split() for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in rows]
        rows.update(zip(new, range(len(rows), len(rows) + len(new))))
        buckets = np.array([word_buckets(w) for w in new], np.int32).reshape(-1, 1 + len(STEMS))
        self.vectors = np.concatenate([self.vectors[:-1], self.model.vectors(buckets)])
        return [self.model.score(np.fromiter(map(rows.__getitem__, t), np.int32), self.vectors) for t in split]


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> Classifier:
    """Fit a classifier to hashed texts by gradient steps of Adagrad, one text at a time."""
    model = Classifier.start(seed)
    params = {"embedding": model.embedding, "weights": model.weights}
    params |= {f"f{k}": f for k, f in enumerate(model.filters)} | {f"o{k}": o for k, o in enumerate(model.offsets)}
    seen = {k: np.full(v.shape, 1e-2, "f4") for k, v in params.items()}
    bias_seen = 1e-2
    order = np.random.default_rng(seed)
    positive = max(1, int(toxic.sum()))
    gain = min(10.0, (len(toxic) - positive) / positive) if len(toxic) else 1.0

    def step(name: str, where, gradient: np.ndarray, rate: float = 0.05) -> None:
        seen[name][where] += gradient * gradient
        params[name][where] -= rate * gradient / np.sqrt(seen[name][where])

    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            words, y = texts[i], toxic[i]
            features, at = model.features(np.arange(len(words)), model.vectors(words))
            p = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30)))
            g = float((p - y) * (gain if y else 1.0))
            back = (g * model.weights * (features > 0)).reshape(at.shape)
            step("weights", slice(None), g * features)
            bias_seen += g * g
            model.bias -= 0.05 * g / bias_seen**0.5
            padded = _padded(words)
            for k, width in enumerate(WIDTHS):
                live = np.flatnonzero(back[k])
                if not len(live):
                    continue
                rows = padded[at[k, live][:, None] + np.arange(width)]  # filter x place x bucket
                into = np.einsum("f,wdf->fwd", back[k, live], model.filters[k][:, :, live])
                gradient = np.zeros_like(model.filters[k])
                gradient[:, :, live] = np.einsum("f,fwd->wdf", back[k, live], model.embedding[rows].sum(axis=2))
                step(f"f{k}", slice(None), gradient)
                step(f"o{k}", slice(None), back[k])
                unique, slot = np.unique(rows, return_inverse=True)
                total = np.zeros((len(unique), DIMS), "f4")
                np.add.at(total, slot.ravel(), np.repeat(into.reshape(-1, DIMS), rows.shape[2], axis=0))
                total[unique == BUCKETS] = 0
                step("embedding", unique, total)
    return model


def calibrate(model: Classifier, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """Fit the score's scale by a logistic curve, then move the best cut to ``THRESHOLD``."""
    if not 0 < toxic.sum() < len(toxic):
        return
    x = np.array([model.margin(np.arange(len(t)), model.vectors(t)) for t in texts])
    centre, spread = x.mean(), x.std() + 1e-6
    z, a, b = (x - centre) / spread, 1.0, 0.0
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        a -= 0.5 * (((p - toxic) * z).mean() + 0.01 * a)
        b -= 0.5 * (p - toxic).mean()
    a = max(a, 0.1)
    cut = best_cut(x, toxic)
    model.scale = a / spread
    model.shift = np.log(THRESHOLD / (1 - THRESHOLD)) - model.scale * cut


def best_cut(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the gap between scores where marking the higher ones as toxic has the best F1."""
    order = np.argsort(-scores, kind="stable")
    s, y = scores[order], toxic[order]
    hits = np.cumsum(y)
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][s[:-1] == s[1:]] = -1  # equal scores cannot be parted
    k = int(f1.argmax())
    return float((s[k] + s[k + 1]) / 2) if k + 1 < len(s) else float(s[k]) - 1e-3


def hashed_column(text: Column) -> Column:
    """Hash buckets of a text's words, row by row."""

    def hashed(batch: pa.Array) -> pa.Array:
        texts = [list(map(word_buckets, (x or "").lower().split())) for x in batch.to_pylist()]
        return pa.array([np.array(t, np.int32).ravel() for t in texts], pa.list_(pa.int32()))

    hashed.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "array<int>")(text)


def training_rows(ids: DataFrame, taught: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents (doc_id, toxic, key), those with the smallest hashes of their ids."""
    known = ids.join(taught.where("toxic IS NOT NULL"), "doc_id").select("doc_id", "toxic", F.xxhash64("doc_id").alias("key"))
    # so far up the scale of hashes that enough documents lie below, and few more
    share = 2 * most / max(known.count(), 1)
    return known.where(F.col("key") / float(1 << 63) < 2 * share - 1).orderBy("key", "doc_id").limit(most)


def fit(texts: DataFrame, taught: DataFrame, most: int = MAX_LABELLED) -> tuple[Classifier, Column]:
    """Train on the texts (doc_id, text) that ``taught`` (doc_id, toxic) labels.

    Returns the classifier and which documents did not train it.  At most ``most`` labels
    are used; they are chosen by id, so only their texts are read and only hashed words
    reach the driver.
    """
    chosen = F.broadcast(training_rows(texts.select("doc_id"), taught, most).dropDuplicates(["doc_id"]))
    words = hashed_column(F.col("text")).alias("words")
    rows = texts.join(chosen, "doc_id").select("doc_id", "key", "toxic", words).toArrow().sort_by([("key", "ascending"), ("doc_id", "ascending")])
    key = F.xxhash64("doc_id")
    words, y = [w.values.to_numpy().reshape(-1, 1 + len(STEMS)) for w in rows["words"]], rows["toxic"].to_numpy().astype(float)
    kept = int(len(words) * (1 - HELD_BACK))
    model = train(words[:kept], y[:kept])
    calibrate(model, words[kept:], y[kept:])
    if not kept:
        return model, F.lit(True)
    last_key, last_id = rows["key"][kept - 1].as_py(), rows["doc_id"][kept - 1].as_py()
    return model, (key > last_key) | ((key == last_key) & (F.col("doc_id") > last_id))


def language_cuts(scored: DataFrame) -> dict[str, float]:
    """A threshold for each language of ``scored`` (lang, score, toxic) with toxic and other rows.

    It is the one with the best F1, drawn towards the common threshold as if that came from
    ``PRIOR_TOXIC`` toxic rows, so a few labels move it a little and many set it.
    """
    odds = F.log(F.col("score") / (1 - F.col("score")))
    bins = scored.where("lang IS NOT NULL AND toxic IS NOT NULL").groupBy("lang", F.floor(odds * BINS).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("score").alias("low"), F.max("score").alias("high")
    )
    cuts = {}
    for lang, own in bins.toPandas().sort_values("bin", ascending=False).groupby("lang"):
        n, toxic, low, high = (own[c].to_numpy(float) for c in ("n", "toxic", "low", "high"))
        if 0 < toxic.sum() < n.sum():
            k = int((toxic.cumsum() / (n.cumsum() + toxic.sum())).argmax())
            own = (low[k] + high[k + 1]) / 2 if k + 1 < len(n) else low[k]
            cuts[lang] = float((toxic.sum() * own + PRIOR_TOXIC * THRESHOLD) / (toxic.sum() + PRIOR_TOXIC))
    return cuts


def score_column(spark: SparkSession, model: Classifier, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            texts = [x or "" for x in batch.to_pylist()]
            parts = (scorer.score(texts[a : a + _TEXTS]) for a in range(0, len(texts), _TEXTS))
            yield pa.array(list(chain.from_iterable(parts)), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def held_out() -> Column:
    """Documents whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_documents(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """Per document: ``held_out``, ``score``, ``predicted`` (score at the common threshold) and
    ``flagged`` (score at its language's threshold, where enough labels set one)."""
    texts = docs.select("doc_id", "text", "lang")
    taught = labels.where(~F.coalesce(held_out(), F.lit(True))).select("doc_id", "toxic")
    model, untaught = fit(texts.select("doc_id", "text"), taught, most)
    scored = materialize(texts.select("doc_id", "lang", score_column(docs.sparkSession, model, F.col("text")).alias("score")), "toxicity-scores")
    cut = F.lit(THRESHOLD)
    for lang, value in sorted(language_cuts(scored.join(taught, "doc_id").where(untaught)).items()):
        cut = F.when(F.col("lang") == lang, value).otherwise(cut)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= cut).alias("flagged"),
    )
