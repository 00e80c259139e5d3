"""Quality rules: compare each document with its language by Jensen-Shannon distance.

A document is measured once, over its whole text.  Its character classes and
its use of common function words are histograms; the reference of a language
takes the median share of every bin over the documents of that language that
pass the base rules, so junk in the corpus hardly moves it.  A document is kept
if it passes the base rules and both distances stay within their limits.  A
histogram is only judged above a minimum length, since short texts are far from
any reference by chance.

Null and empty texts have no words and fail the base rules.  Documents of
unknown language are compared by characters only, with all languages' median.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelframe.llm.storage import materialize

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you we "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie nach "
    "le la les et des en un une du dans que est pour qui sur au avec il par plus ne se pas "
    "el los las del se por con una su para al lo como más sus pero"
).split()
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Distances run from 0 (equal) to 1 (nothing in common).
MAX_CHAR_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.32
#: Words from which characters and common words are judged.
MIN_WORDS_FOR_CHARS = 50
MIN_WORDS_FOR_WORDS = 150

_CHAR_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:'\"-()?", SYMBOLS)
_WORD_BIN = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}

_MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "chars:array<double>,words:array<double>>"
)


def _class_of_bytes() -> np.ndarray:
    table = np.full(256, len(_CHAR_CLASSES))  # other signs
    table[0x80:] = 0  # letters beyond ASCII count as small letters, by their bytes
    for i, members in enumerate(_CHAR_CLASSES):
        table[list(members)] = i
    return table


_CLASS_OF = _class_of_bytes()
_N_CLASSES = len(_CHAR_CLASSES) + 1


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    seen: set = set()
    again = {w for w in windows if w in seen or seen.add(w)} if len(set(windows)) < len(windows) else ()
    if not again:
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero([w in again for w in windows])
    for i in range(width):
        covered[starts + i] = True
    return int(covered.sum())


def measure_text(text: bytes) -> tuple:
    """Base counts, then the histograms of character classes and of common words."""
    words = text.split()
    spaces = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=_N_CLASSES).astype(float)
    common = np.zeros(len(_WORD_BIN) + 1)
    hits = [b for b in map(_WORD_BIN.get, text.lower().translate(None, b".,").split()) if b is not None]
    common[:-1] = np.bincount(np.array(hits, dtype=np.int64), minlength=len(_WORD_BIN))
    common[-1] = max(0, len(words) - len(hits))
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - spaces,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        chars / max(1.0, chars.sum()),
        common / max(1.0, common.sum()),
    )


def measure_column(text: Column) -> Column:
    """``measure_text`` of a text column as a struct."""

    def measure(batch: pa.Array) -> pa.Array:
        rows = [measure_text(x.as_py() or b"") for x in batch]
        counts = np.array([r[:5] for r in rows], dtype=np.int64).reshape(-1, 5)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "chars", "words"]
        lists = [pa.array([r[i] for r in rows], pa.list_(pa.float64())) for i in (5, 6)]
        return pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), *lists], names)

    measure.__annotations__ = {"batch": pa.Array, "return": pa.Array}
    return F.arrow_udf(measure, _MEASURES)(text.cast("binary"))


def _js_distance(p: str, q: str) -> Column:
    """Square root of the Jensen-Shannon divergence in bits of two arrays that sum to 1."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    total = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(F.lit(0.0), total / 2))


def _median_histogram(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Median share of each bin of ``chars`` and ``words`` for each key, scaled to sum to 1."""
    bins = {"chars": _N_CLASSES, "words": len(_WORD_BIN) + 1}
    medians = [F.percentile_approx(F.col(f"m.{k}")[i], 0.5, 1000).alias(f"{k}{i}") for k, n in bins.items() for i in range(n)]
    found = rows.groupBy(*keys).agg(*medians)

    arrays = found.select(*keys, *[F.array(*[f"{k}{i}" for i in range(n)]).alias(k) for k, n in bins.items()])

    def scaled(k: str) -> Column:
        total = F.aggregate(k, F.lit(0.0), lambda s, x: s + x)
        return F.transform(k, lambda x: x / total).alias(f"ref_{k}")

    return arrays.select(*keys, scaled("chars"), scaled("words"))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with their measures in the struct ``m``."""
    return docs.withColumn("m", measure_column(F.col("text")))


def _base_failed() -> Column:
    return (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("m.n_words"))


def language_references(measured: DataFrame) -> DataFrame:
    """Reference histograms of each language, and of all together for the language ``''``."""
    good = measured.where(~_base_failed()).select(F.coalesce("lang", F.lit("")).alias("ref_lang"), "m")
    known = _median_histogram(good.where("ref_lang <> ''"), ["ref_lang"])
    pooled = _median_histogram(good.withColumn("ref_lang", F.lit("")), ["ref_lang"])
    pooled = pooled.withColumn("ref_words", F.lit(None).cast("array<double>"))
    return materialize(known.unionByName(pooled), "references")


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``char_distance``, ``word_distance`` and the verdict ``kept``.

    A distance is null where there is no reference, and then rejects nothing.
    """
    joined = measured.join(references, F.coalesce("lang", F.lit("")) == F.col("ref_lang"), "left").withColumns(
        {"base_failed": _base_failed(), "char_distance": _js_distance("m.chars", "ref_chars"), "word_distance": _js_distance("m.words", "ref_words")}
    )
    words = F.col("m.n_words")
    odd_chars = F.coalesce((words >= MIN_WORDS_FOR_CHARS) & (F.col("char_distance") > MAX_CHAR_DISTANCE), F.lit(False))
    odd_words = F.coalesce((words >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE), F.lit(False))
    return joined.withColumn("kept", ~(F.col("base_failed") | odd_chars | odd_words)).drop("ref_lang", "ref_chars", "ref_words")


def quality_report(docs: DataFrame) -> DataFrame:
    """Base counts, distances and verdict of each document (doc_id, text, lang)."""
    measured = materialize(measure(docs.select("doc_id", "lang", "text")).drop("text"), "measures")
    counts = [f"m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = judge(measured, language_references(measured))
    return judged.select("doc_id", *counts, "base_failed", "kept", "char_distance", "word_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, unchanged."""
    measured = docs.select("lang", F.struct(*docs.columns).alias("doc"), measure_column(F.col("text")).alias("m"))
    measured = materialize(measured, "measured-documents")  # measured once for the references and the verdict
    return judge(measured, language_references(measured)).where("kept").select("doc.*")
