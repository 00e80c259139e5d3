"""Toxicity thresholds per language.  All texts and labels are made up for the tests."""

from __future__ import annotations

from panelframe.llm import toxicity


def test_a_rare_language_gets_its_threshold_from_all_labels(spark, monkeypatch):
    found = {}
    cuts = toxicity.language_cuts
    monkeypatch.setattr(toxicity, "language_cuts", lambda scored: found.update(cuts(scored)) or found)
    rows = [(i, f"stone river {i % 7} " + ("nitwit" if i % 5 == 0 else "cloud"), "de" if i % 4 == 0 else "en") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(2400)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, labels, most=200).collect()
    assert set(found) == {"de", "en"}
    assert sum(r["flagged"] == (r["doc_id"] % 5 == 0) for r in got) > 0.95 * len(got)


def test_threshold_parts_toxic_from_clean_scores(spark):
    rows = [("de", 0.05 + i / 1e5, 0) for i in range(400)] + [("de", 0.2 + i / 1e5, 1) for i in range(40)] + [("fr", 0.5, 1), (None, 0.5, 1)]
    got = toxicity.language_cuts(spark.createDataFrame(rows, "lang string, score double, toxic int"))
    assert set(got) == {"de"} and 0.054 < got["de"] < 0.2
