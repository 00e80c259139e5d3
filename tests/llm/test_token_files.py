"""Token files against the tokenizer itself.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelframe.llm import token_files

DOCS = "doc_id long, text string, ids string, frame string"
SIGNS = ["a", "b", "s", "'", "'s", "'ll", " ", "  ", "\n", "\t", ".", ",", "1", "23", "é", "×", "÷", "ß", "\xa0", "漢", "😀", "\x00", "\x1c", "_", "\r", "²", "—", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _ids(tokenizer: str, texts: list[str]) -> list[list[int]]:
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("memo_bytes", [1 << 20, 50])
def test_pieces_give_the_ids_of_whole_texts(tokenizer, memo_bytes):
    r = random.Random(3)
    texts = ["".join(r.choice(SIGNS) for _ in range(r.randrange(14))) for _ in range(5000)]
    encoder = token_files.PieceEncoder(tokenizer, memo_bytes)
    for some in (texts[:2500], texts[2500:]):
        ids, before = encoder.encode(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == _ids(tokenizer, some)


def test_files_return_every_document(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PACK_DOCS", 7)
    r = random.Random(5)
    texts = {i: " ".join(r.choice(["river", "stone", "blé", "x1,"]) for _ in range(r.randrange(60))) for i in range(60)}
    texts |= {60: None, 61: "", 62: texts[3], 63: "long word " * 40_000, -5: "first"}
    rows = [(i, t, "clash", None) for i, t in texts.items()] + [(None, "no id", "", "")]
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame(rows, DOCS).repartition(4), tokenizer, folder)
    found = {d["doc_id"]: d for d in token_files.token_digests(token_files.read_tokens(spark, folder)).collect()}
    assert len(found) == len(rows)
    start = 0
    for i in sorted(found, key=lambda i: (i is not None, i)):
        ids = _ids(tokenizer, ["no id" if i is None else texts[i] or ""])[0] + [0]
        assert found[i].asDict() == {"doc_id": i, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)
    some = {d["doc_id"]: d for d in token_files.read_tokens(spark, folder, [3, 61, 999]).collect()}
    assert set(some) == {3, 61}
    assert some[3]["start"] == found[3]["start"]
    assert np.frombuffer(some[3]["ids"], "<u4").tolist() == _ids(tokenizer, [texts[3]])[0] + [0]


def test_documents_with_one_id_all_stay(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame([(1, "b", "", ""), (1, "a", "", ""), (1, "a", "", "")], DOCS), tokenizer, folder)
    assert sorted(r["start"] for r in token_files.read_tokens(spark, folder).collect()) == [0, 2, 4]


def test_no_documents_give_no_rows(spark, tokenizer, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame([], DOCS), tokenizer, folder)
    assert token_files.read_tokens(spark, folder).count() == 0
