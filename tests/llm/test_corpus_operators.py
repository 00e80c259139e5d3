"""Corpus operators against brute force, exact round trips and planted cases.

All texts, turns and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from panelframe.llm import byte_pairs, chat, masked_lm, mixing, neighbours, quality, repeats, simhash, token_counts, toxicity

WORDS = "the of and to in a is that for it was stone river cloud light paper green seven under table north".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", "er", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rows = {i: prose(40 + 9 * i, i) for i in range(30)}
    rows |= {30: rows[3], 31: rows[3], 32: rows[4] + " end", 33: "x " + rows[5][100:700] + " y", 34: "", 35: None}
    rows |= {36: "a" * 900, 37: "é😀ü " * 90, 38: "\x00 \n\t two  spaces \x85 ", 39: "short", 40: prose(30_000, 99)}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["s0", "s1", None][i % 3], 1, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _vocabulary() -> byte_pairs.Vocabulary:
    import base64

    tokens = [bytes([i]) for i in range(256)] + [b"th", b"the", b" t", b" the", b"in", b"ing", b" s", b"er", b"st", b" st", b"aa", b"aaaa"]
    return byte_pairs.Vocabulary([f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(tokens)])


def _slow_encode(vocabulary: byte_pairs.Vocabulary, text: str) -> list[int]:
    import regex

    out = []
    for piece in regex.findall(vocabulary.pattern, text):
        parts = [bytes([b]) for b in piece.encode()]
        while True:
            ranked = [(vocabulary.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in vocabulary.ranks]
            if not ranked:
                break
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        out += [vocabulary.ranks[p] for p in parts]
    return out


def test_byte_pairs_match_plain_merging_and_decode_exactly(docs, texts):
    vocabulary = _vocabulary()
    assert [vocabulary.whole.find(t) for t in vocabulary.ranks] == list(range(len(vocabulary.ranks)))
    assert vocabulary.whole.find(b"absent") == -1
    got = {r["doc_id"]: r for r in byte_pairs.round_trip_digests(docs, vocabulary).collect()}
    for i, text in texts.items():
        ids = _slow_encode(vocabulary, text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_ids_are_handed_on_before_the_whole_batch_is_encoded(spark, monkeypatch):
    vocabulary = _vocabulary()
    texts = ["the cat and the hat", None, "", "a cat", "that hat " * 20, "the end"]  # made up for the test
    expected = [_slow_encode(vocabulary, t or "") for t in texts]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id int").coalesce(1)
    added = byte_pairs.tokenize(docs, vocabulary)
    assert added.columns == ["text", "doc_id", "token_ids"]
    assert [(r.text, r.token_ids) for r in added.orderBy("doc_id").collect()] == list(zip(texts, expected))
    replaced = byte_pairs.tokenize(docs, vocabulary, out="text")
    assert replaced.dtypes == [("text", "array<int>"), ("doc_id", "int")]
    assert [r.text for r in replaced.orderBy("doc_id").collect()] == expected

    monkeypatch.setattr(byte_pairs, "RUN_BYTES", 30)
    runs = byte_pairs.token_runs(iter([pa.record_batch({"text": texts, "doc_id": range(6)})]), vocabulary, "text")
    first = next(runs)
    assert 0 < first.num_rows < len(texts)
    assert [r["text"] for b in [first, *runs] for r in b.to_pylist()] == expected


def test_repeats_match_counting_all_strings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    size = repeats.LENGTH
    seen = Counter(b[i : i + size] for b in data.values() for i in range(len(b) - size + 1))
    got = {r["doc_id"]: r for r in repeats.repeat_digests(docs).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for a in range(len(b) - size + 1):
            if seen[b[a : a + size]] > 1:
                gone[a : a + size] = b"\x01" * size
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(gone), runs)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_passages_are_cut_once_for_text_and_filter(docs, capsys):
    repeats.keep_unrepeated(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 1


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[a : a + 3]) for a in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_links_of_close_fingerprints_join_chains(spark):
    r = random.Random(1)
    start = r.getrandbits(63)
    chain = [start]
    for step in range(60):
        chain.append(chain[-1] ^ (0b111 << (3 * step % 60)))
    far = [r.getrandbits(63) for _ in range(200)]
    prints = spark.createDataFrame([(i, x) for i, x in enumerate({*chain, *far})], "doc_id long, fp long")
    from panelframe.llm.links import components

    found = {x["node"]: x["component"] for x in components(simhash.fingerprint_links(prints.select("fp"))).collect()}
    assert {found[x] for x in chain} == {min(chain)}
    assert not set(far) & set(found)


def test_quality_keeps_prose_and_rejects_junk(spark):
    rows = [(i, prose(200, i), "en") for i in range(40)]
    rows += [(100, " ".join(w + "%%%" for w in prose(200, 77).split()), "en"), (101, "again and again " * 60, "en"), (102, None, None), (103, prose(200, 5), None)]
    got = {r["doc_id"]: r for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["kept"] for i in [*range(40), 103])
    assert not got[100]["kept"] and not got[100]["base_failed"]
    assert got[101]["base_failed"] and got[102]["base_failed"]
    assert got[100]["n_symbols"] == 600


def test_repeated_words_count_first_windows_too():
    assert quality.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert quality.repeated_words(b"a a a a a a".split()) == 6
    assert quality.repeated_words(b"a b".split()) == 0


def test_nearest_vectors_reach_recall(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(600, 16)).astype("f4")
    x[10:30] = x[10]
    rows = [(i, [float(v) for v in x[i]]) for i in range(600)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] + [1.0] * 15), (620, [None] + [1.0] * 15)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors["vec_id"] % 20 == 0, k=5).collect()
    hits = 0
    for q in range(0, 600, 20):
        own = sorted((g for g in got if g["query_id"] == q), key=lambda g: g["rank"])
        score = x.astype(float) @ x[q].astype(float)
        best = [i for i in np.lexsort((np.arange(600), -score.round(9))) if i != q][:5]
        hits += len(set(best) & {g["vec_id"] for g in own})
        assert all(abs(score[g["vec_id"]] - g["score"]) < 1e-9 for g in own) and len(own) == 5
    assert hits >= 0.9 * 30 * 5
    assert {g["query_id"] for g in got} == set(range(0, 600, 20))


def test_chat_round_trip_with_marks_inside_texts(spark):
    turns = [(1, 0, "user", "<|end|>&amp;<|sep|>&lt;|"), (1, 1, "assistant", "a<|start|>b"), (1, 2, "assistant", None), (1, 3, None, "tail"), (2, None, "user", ""), (2, 1, "assistant", "é\n<|")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: r["n"] for r in chat.prefix_examples(table).groupBy("conv_id").count().withColumnRenamed("count", "n").collect()} == {1: 3, 2: 1}
    got = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_token_counts_match_best_segmentation(docs, texts):
    scores = {"▁": -3.0, "▁▁": -3.5, "▁the": -1.0, "▁s": -2.0, "t": -4.0, "one": -2.5, "st": -2.0, "e": -4.0, "o": -4.0, "n": -4.0, "ing": -2.0, "er": -2.0, "s": -3.0}
    trie = token_counts.UnigramTrie(scores)

    def slow(word: str) -> int:
        best = [(0.0, 0)] + [(-1e18, 0)] * len(word)
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + trie.unknown * size, best[end - 1][1] + size)]
            options += [(best[a][0] + scores[word[a:end]], best[a][1] + 1) for a in range(max(0, end - 4), end) if word[a:end] in scores]
            best[end] = max(options, key=lambda x: x[0])
        return best[-1][1]

    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, scores).collect()}
    assert got == {i: slow("▁" + t.replace(" ", "▁")) if t else 0 for i, t in texts.items()}
    assert trie.count_text("the\n\tthe") == slow("▁the\n\tthe") and trie.count_text("   ") == 2


def test_fitted_weights_meet_all_targets(spark):
    r = random.Random(2)
    cells = [(s, l, t, float(r.randint(1, 1000))) for s in ("a", "b", None) for l in ("en", None) for t in ("x", "y")]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, target double")}
    got = mixing.fit_weights(table, targets).toPandas()
    shares = got.groupby("source", dropna=False)["weight"].sum()
    assert np.allclose(sorted(shares), [0.2, 0.3, 0.5], atol=1e-4)
    langs = got.groupby("lang", dropna=False)[["weight", "tokens"]].sum()
    want = langs["tokens"] ** mixing.TEMPER
    assert np.allclose(langs["weight"], want / want.sum(), atol=1e-4)


def test_a_rare_source_does_not_shrink_the_others(spark):
    rows = [(i, "word " * 100, "en", f"s{i % 2}") for i in range(4000)] + [(9000, "word", "en", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs).selectExpr("sum(tokens)", "sum(tokens * copies)", "max(rate)").first()
    assert abs(got[1] / got[0] - 1) < 0.02 and got[2] > 2
    drawn = mixing.draw_documents(docs)
    assert drawn.columns == docs.columns and drawn.where("doc_id = 9000").count() >= 2
    half = mixing.draw_documents(docs, budget=got[0] / 2).count()
    assert 1800 < half < 2200


def test_toxicity_on_held_out_documents(spark):
    rude = ["blockhead", "nitwit"]
    rows = [(i, prose(30, i) + (f" {rude[i % 2]} " if i % 5 == 0 else " ") + prose(10, -i), "en") for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1200)], "doc_id long, toxic int")
    got = [r for r in toxicity.score_documents(docs, labels).collect() if r["held_out"] and r["doc_id"] < 1200]
    right = np.mean([r["predicted"] == (r["doc_id"] % 5 == 0) for r in got])
    assert len(got) > 200 and right > 0.95


def test_masked_lm_prefers_word_order_it_has_seen(spark):
    r = random.Random(4)
    line = ["one two three four five six", "red green blue white black grey"]
    rows = [(i, " ".join(r.choice(line) for _ in range(60))) for i in range(400)]
    shuffled = rows[0][1].split()
    r.shuffle(shuffled)
    docs = spark.createDataFrame([*rows, (900, " ".join(shuffled)), (901, None)], "doc_id long, text string").repartition(2)
    got = {x["doc_id"]: x for x in masked_lm.score_documents(docs).collect()}
    assert got[0]["perplexity"] < 0.7 * got[900]["perplexity"]
    assert got[901]["n_words"] == 0 and got[901]["log_likelihood"] == 0 and got[901]["perplexity"] is None


def test_masked_lm_finds_invented_words_unlikely(spark):
    r = random.Random(6)
    usual = [f"word{i}" for i in range(3000)]
    weights = [1 / (i + 3) for i in range(3000)]
    rows = [(i, " ".join(r.choices(usual, weights, k=200))) for i in range(500)]
    rows += [(900, " ".join(f"zq{r.getrandbits(40):x}" for _ in range(200)))]
    got = {x["doc_id"]: x for x in masked_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[900]["perplexity"] > 10 * max(got[i]["perplexity"] for i in range(500))


def test_masked_lm_word_shares_add_up_with_one_unseen(spark):
    counted = spark.createDataFrame([(f"w{i}".encode(), 5000 - i) for i in range(4000)], "word binary, n long")
    frequent, counts, rare = masked_lm.split_words(counted)
    own = masked_lm.own_codes(masked_lm.digits_for(int(counts.sum())))
    assert len(frequent) == own > masked_lm.own_codes(masked_lm.DIGITS) and rare.count() == 4000 - own
    assert counts.sum() == sum(5000 - i for i in range(4000))
    digits = masked_lm.digits_for(int(counts.sum()))
    row = masked_lm.encode_documents(spark.createDataFrame([(1, "w3999 unseen")], "doc_id long, text string"), frequent, digits).first()
    asked = spark.createDataFrame(list(enumerate(row["rare"])), "row long, number long")
    got = {x["row"]: x["of_shares"] for x in masked_lm.share_logs(asked, rare, counts).collect()}
    totals = counts[np.frombuffer(row["codes"], masked_lm.code_type(digits))]
    assert np.allclose([got[0], got[1]], np.log([1001 / (totals[0] + 1), 1 / (totals[1] + 1)]))


def test_masked_lm_word_shares_do_not_sort_occurrences(spark, capsys):
    numbers = spark.createDataFrame([(0, -5), (0, -6)], "row long, number long")
    rare = spark.createDataFrame([(-5, 3), (-6, 1)], "number long, n long")
    masked_lm.share_logs(numbers, rare, np.full(32 * 32, 9.0)).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_masked_lm_learns_the_same_in_blocks_of_any_size(monkeypatch):
    r = np.random.default_rng(3)
    codes = np.r_[1024, 1024, r.integers(0, 1024, 300), 1024, 1024].astype(np.int32)
    start = masked_lm.start_params(np.bincount(codes[2:-2], minlength=1024))
    found = []
    for block in (7, 1000):
        monkeypatch.setattr(masked_lm, "_BLOCK", block)
        trainer = masked_lm.Trainer(start)
        trainer.step(codes, np.arange(2, 302))
        found.append((trainer.params, masked_lm.log_likelihoods(start, [codes[2:150], codes[150:302]])))
    for name in masked_lm.LEARNED:
        assert not np.array_equal(found[0][0][name], start[name])
        np.testing.assert_allclose(found[0][0][name], found[1][0][name], atol=1e-4)
    np.testing.assert_allclose(found[0][1], found[1][1], rtol=1e-6)


def test_masked_lm_splits_texts_like_plain_python():
    texts = ["", " Two  words\n", "ends", "starts here", "\t\x0b\x0c\r ", "\u00c9t\u00c9 A\u00a0b", "x" * 5000 + " Y", ""]
    for some in (texts, texts[:1], texts[4:5], []):
        found, words, before = masked_lm.split_texts(pa.array([t.encode() for t in some], pa.binary()))
        got = [[words[i] for i in found[a:b]] for a, b in zip(before, before[1:])]
        assert got == [t.encode().lower().split() for t in some]
        assert len(set(words)) == len(words)


def test_masked_lm_scores_do_not_depend_on_partitions(spark, monkeypatch):
    r = random.Random(8)
    usual = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(r.choices(usual, k=100))) for i in range(300)] + [(7, None), (None, "word1 word2"), (8, "word1"), (8, "word1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(masked_lm, "shards_for", lambda words, digits: 5)
    monkeypatch.setattr(masked_lm, "FAN_IN", 2)
    one, many = (sorted(masked_lm.score_documents(docs.repartition(n)).collect(), key=str) for n in (1, 16))
    assert len(one) == len(many) == len(rows)
    for a, b in zip(one, many):
        assert a["doc_id"] == b["doc_id"] and a["n_words"] == b["n_words"]
        assert abs(a["log_likelihood"] - b["log_likelihood"]) < 1e-3 * (1 + abs(a["log_likelihood"]))


def test_masked_lm_averages_shards_by_their_words(spark):
    r = np.random.default_rng(2)
    copies, words = r.normal(size=(9, 2, 4)).astype("f4"), r.integers(1, 100, 9)
    rows = [(p, s, int(words[s]), copies[s, p].tobytes()) for s in range(9) for p in range(2)]
    got = masked_lm.average(spark.createDataFrame(rows, masked_lm._TRAINED), 9).orderBy("part").collect()
    assert np.allclose([np.frombuffer(x["v"], "<f4") for x in got], np.average(copies, axis=0, weights=words), atol=1e-5)


def test_masked_lm_learns_every_word_once(spark, monkeypatch):
    turns = []

    def noted(coded, shards, params, turn, rounds):
        turns.append((turn, rounds))
        return params

    monkeypatch.setattr(masked_lm, "train_round", noted)
    masked_lm.score_documents(spark.createDataFrame([(1, "one two three")], "doc_id long, text string"))
    for words in (0, 1, 2, 3, 7, 20_001):
        learned = np.concatenate([masked_lm.targets(words, *t) for t in turns])
        assert sorted(learned) == list(range(words))


def test_empty_tables_give_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        byte_pairs.round_trip_digests(empty, _vocabulary()), repeats.repeat_digests(empty), quality.quality_report(empty),
        neighbours.nearest(vectors, vectors["vec_id"] > 0), chat.conversation_digests(turns), token_counts.count_tokens(empty, {"a": -1.0}),
        mixing.mixing_report(empty), toxicity.score_documents(empty, labels), simhash.near_duplicates(empty), masked_lm.score_documents(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_keep_columns_and_one_copy(docs):
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {3, 30, 31} & ids == {3}
    for stage in (quality.keep_good(docs), repeats.keep_unrepeated(docs)):
        assert stage.columns == docs.columns and stage.count() > 0
    assert mixing.mix(docs).select("doc.*").columns == docs.columns
