"""Token counts under a unigram vocabulary, with work shared over common prefixes.

Distinct pre-tokens go into a trie.  A trie node stands for one prefix and
stores the score of the prefix's best segmentation and its number of tokens.
Both follow from the nodes above it, so each shared prefix is scored once; the
node where a pre-token ends holds its count.  A document's count is the sum
over its pre-tokens: words, each with the space before it, and the runs of
other white space between them.

Characters outside the vocabulary count as one token per UTF-8 byte.  Null
and empty texts have no tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Mark of a word's start in the vocabulary's pieces.
WORD_START = "▁"
#: A word with the space before it, or white space up to that space.
PRE_TOKEN = re.compile(r" ?\S+|\s+(?= \S)|\s+")
#: Trie nodes a worker keeps before it starts a new trie (about 250 MB).
MEMO_NODES = 1_000_000


class UnigramTrie:
    """Best segmentations of every prefix of the pre-tokens inserted so far."""

    def __init__(self, scores: dict[str, float], memo_nodes: int = MEMO_NODES):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10.0
        self.memo_nodes = memo_nodes
        self.clear()

    def clear(self) -> None:
        self.next: dict[int, int] = {}  # by node and character
        self.score = [0.0]
        self.count = [0]
        self.ends: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """Add a pre-token and return its number of tokens."""
        below, score, count, find = self.next, self.score, self.count, self.scores.get
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            edge = node * 0x110000 + ord(char)
            known = below.get(edge)
            if known is None:
                size = 1 if char < "\x80" else len(char.encode("utf-8", "replace"))
                best, tokens = score[node] + self.unknown * size, count[node] + size
                for start in range(max(0, end - self.longest), end):
                    own = find(word[start:end])
                    if own is not None and score[path[start]] + own > best:
                        best, tokens = score[path[start]] + own, count[path[start]] + 1
                below[edge] = known = len(score)
                score.append(best)
                count.append(tokens)
            node = known
            path.append(node)
        return count[node]

    def count_text(self, text: str) -> int:
        """Tokens of a text, white space included; the text starts like a word after a space."""
        if not text:
            return 0
        if len(self.score) > self.memo_nodes:
            self.clear()
        parts, ends = PRE_TOKEN.findall(" " + text), self.ends
        for part in set(parts).difference(ends):
            ends[part] = self.insert(part.replace(" ", WORD_START))
        return sum(map(ends.__getitem__, parts))


def read_scores(path: str) -> dict[str, float]:
    """Scores of a SentencePiece vocabulary by Zipf's law: minus the log of a piece's rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank + 2.0) - 1.0 for rank, i in enumerate(usual)}


def count_column(spark: SparkSession, scores: dict[str, float], text: Column) -> Column:
    shared = spark.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = UnigramTrie(shared.value)
        for batch in batches:
            yield pa.array([trie.count_text(x or "") for x in batch.to_pylist()], pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` and ``n_chars`` of its whole text."""
    text = F.col("text")
    return docs.select(
        "doc_id",
        count_column(docs.sparkSession, scores, text).alias("n_tokens"),
        F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
    )
