"""Rows that once went missing or stopped a job.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelframe.llm import mixing, repeats, simhash


def _prose(seed: int, n: int = 80) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def test_unrelated_documents_with_one_id_or_none_all_stay(spark):
    rows = [(None, _prose(1)), (None, _prose(2)), (7, _prose(3)), (7, _prose(4)), (8, _prose(3)), (None, _prose(4)), (9, _prose(5)), (9, _prose(5)), (10, None), (11, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    kept = sorted((r["doc_id"] or 0, r["text"] or "") for r in simhash.keep_representatives(docs).collect())
    assert kept == sorted([(0, _prose(1)), (0, _prose(2)), (7, _prose(3)), (7, _prose(4)), (9, _prose(5)), (10, "")])


def test_repeat_removal_takes_columns_of_any_name(spark):
    shared = _prose(9, 40)
    names = ["spans", "k1", "k2", "repeats", "doc", "rest", "is_cut"]
    docs = spark.createDataFrame([(i, _prose(i) + shared + _prose(20 + i), *names) for i in (1, 2)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    found = repeats.keep_unrepeated(docs)
    assert found.columns == docs.columns
    assert {tuple(r)[2:] for r in found.collect()} == {tuple(names)} and not any(shared in r["text"] for r in found.collect())


def test_contexts_of_one_gram_are_split(spark):
    """A phrase too short to be a repeat joins many documents, but hardly any two of them need comparing."""
    line = _prose(999)[: repeats.GRAM + repeats.SIDE - 15]
    texts = [(_prose(i, 60) + line + _prose(1000 + i, 60)).encode() for i in range(60)]
    df = spark.createDataFrame([(i, i, bytearray(t)) for i, t in enumerate(texts)], "k1 long, k2 int, text binary")
    anchors = df.mapInArrow(repeats._find_anchors, "gram long, context long, k1 long, k2 int, place long, start long, end long, left long, right long")
    assert anchors.groupBy("gram").count().agg(F.max("count")).first()[0] > 20
    contexts = anchors.groupBy("gram", "context").agg(F.count("*").alias("copies"), F.min(F.struct("k1", "k2", "place", "start", "end", "left", "right")).alias("one"))
    assert repeats.context_groups(contexts).count() == 0


def test_all_dimensions_meet_their_targets(spark):
    docs = spark.createDataFrame([(i, "word " * (100 + i % 50), "de" if i % 4 else "en", "one") for i in range(400)], "doc_id long, text string, lang string, source string")
    wanted = spark.createDataFrame([("de", 0.5), ("en", 0.5)], "lang string, target double")
    rates = mixing.mix(docs, {"lang": wanted}).groupBy("lang").agg(F.sum(F.col("rate") * F.col("tokens"))).collect()
    assert rates[0][1] == pytest.approx(rates[1][1], rel=1e-4)


def test_targets_that_contradict_each_other_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PASSES", 5)
    docs = spark.createDataFrame([(1, "a", "de", "s1"), (2, "b", "en", "s2")], "doc_id long, text string, lang string, source string")
    targets = {"lang": spark.createDataFrame([("de", 0.9), ("en", 0.1)], "lang string, target double"), "source": spark.createDataFrame([("s1", 0.1), ("s2", 0.9)], "source string, target double")}
    with pytest.raises(ValueError, match="targets"):
        mixing.mix(docs, targets)
