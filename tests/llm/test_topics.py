"""Topics of texts and their shares in a mix.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelframe.llm import mixing

COMMON = {"en": "the of and to in is that for it was".split(), "de": "der die und zu den ist dass das es war".split()}
SUBJECTS = {
    ("en", "sea"): "ship harbour wave sailor anchor tide coast fish storm deck".split(),
    ("en", "law"): "court judge appeal verdict witness statute lawyer jury trial oath".split(),
    ("de", "sea"): "schiff hafen welle matrose anker flut küste fisch sturm bord".split(),
    ("de", "law"): "gericht richter berufung urteil zeuge gesetz anwalt klage prozess eid".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, subject string"


def _docs(spark):
    r, rows = random.Random(5), []
    for i in range(400):
        lang, subject = list(SUBJECTS)[i % 4]
        n = 60 if i % 8 < 4 else 1500  # both subjects have short and long texts
        words = [r.choice(COMMON[lang] if r.random() < 0.6 else SUBJECTS[lang, subject]) for _ in range(n)]
        rows.append((i, " ".join(words).capitalize() + ".", lang, f"s{i // 8 % 3}", subject))
    return spark.createDataFrame([*rows, (900, None, "en", "s0", None), (901, " \n", None, None, None)], SCHEMA)


def test_topics_follow_the_words_and_not_the_length(spark):
    docs = _docs(spark)
    found = mixing.mix(docs).select("doc.*", "topic", "rate", "tokens").toPandas()
    assert len(found) == 402 and found[found["doc_id"] >= 900]["topic"].isna().all()
    spoken = found[found["doc_id"] < 900]
    sizes = spoken.groupby(["lang", "topic", "subject"]).size()
    assert sizes.groupby(["lang", "topic"]).max().sum() >= 0.98 * len(spoken)
    assert found["rate"].between(0.5, 4).all()


def test_given_topics_meet_given_shares(spark):
    docs = _docs(spark).where("subject IS NOT NULL").withColumn("topic", F.col("subject"))
    wanted = spark.createDataFrame([("sea", 0.7), ("law", 0.3)], "topic string, target double")
    drawn = mixing.mix(docs, {"topic": wanted}).groupBy("topic").agg(F.sum(F.col("rate") * F.col("tokens")).alias("t")).toPandas().set_index("topic")["t"]
    assert drawn["sea"] / drawn.sum() == pytest.approx(0.7, rel=1e-4)


def test_topics_of_one_source_or_language_do_not_contradict_its_share(spark):
    cells = [("a", "en", "1", 900.0), ("a", "en", "2", 50.0), ("b", "en", "2", 4000.0), ("b", "de", "3", 700.0), ("a", "de", "4", 90.0)]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    wanted = spark.createDataFrame([("de", 0.5), ("en", 0.5)], "lang string, target double")
    got = mixing.fit_weights(table, {"lang": wanted}).toPandas()
    assert len(got) == 5 and np.allclose(got.groupby("lang")["weight"].sum(), 0.5, atol=1e-4)
    sources = got.groupby("source")[["weight", "tokens"]].sum()
    want = np.array([1040.0, 4700.0]) ** mixing.TEMPER
    assert np.allclose(sources["weight"], want / want.sum(), atol=1e-4)
