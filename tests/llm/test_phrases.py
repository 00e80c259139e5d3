"""Phrase collocations against a plain count of all phrases.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelframe.llm import phrases

DOCS = "lang string, text string, phrase string, n int"


def _expected(rows, least, longest, top, covered_pct=100):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i : i + n]) for p, a in found.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1) if 100 * a >= covered_pct * counts[(p[0], *p[i : i + n])]}
    out = []
    for lang in sizes:
        scored = []
        for p, a in found.items():
            if p[0] == lang and p not in covered:
                cuts = [(1000 * a * sizes[lang] // (counts[p[:k]] * counts[(lang, *p[k:])]), k) for k in range(2, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(lang, *p[k:])]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(7)
    words = ["the", "The", "of", "sea", "été", "ÉTÉ", "x\x00y", "a'b"]
    ends = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " \x0b"]
    texts = ["".join(r.choice(words) + r.choice(ends) for _ in range(r.randrange(80))) for _ in range(150)]
    texts += ["new york city council meets " * 3] * 20 + ["", None, "...", " ", "word", "salt and pepper" * 2]
    return [(["en", "fr", None, "und"][i % 4], t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("partitions", ["2", "400"])  # with 400, common pairs are dealt out by all their words
def test_phrases_match_a_plain_count(spark, rows, monkeypatch, partitions):
    monkeypatch.setattr(phrases, "CHUNK_ROWS", 50)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(phrases, "SMALL_PART", 5)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for least, top, covered in ((5, 1000, 100), (8, 9, 60)):
            found = phrases.collocations(docs, least=least, top=top, covered_pct=covered)
            assert sorted(tuple(r) for r in found.collect()) == _expected(rows, least, 5, top, covered)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quicksort_counts_shared_prefixes():
    r = np.random.default_rng(4)
    words = r.integers(0, 3, (500, 3)).astype(np.int32)
    words[::7, 2] = -1
    counts = r.integers(1, 4, 500)
    plain = Counter()
    for row, count in zip(words.tolist(), counts.tolist()):
        row = row[: row.index(-1)] if -1 in row else row
        plain.update({tuple(row[:n]): count for n in range(1, len(row) + 1)})
    found = {tuple(words[row, :n].tolist()): c for row, n, c in phrases.prefix_counts(words, counts, 40)}
    assert found == {p: c for p, c in plain.items() if c >= 40}


def test_no_frequent_phrase_gives_no_rows(spark):
    for rows in ([], [(None, None, "", 0)], [("en", "one two", "", 0)]):
        assert phrases.collocations(spark.createDataFrame(rows, DOCS)).count() == 0
