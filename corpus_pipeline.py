"""Corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result as Parquet and reads it again, so a lost executor costs at
most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm import byte_pairs, mixing, quality, repeats, simhash
from panelframe.llm.jobs import BYTE_RANKS, tokenizer_file
from panelframe.llm.storage import materialize
from panelframe.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_representatives(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand more than once in the corpus."""
    return repeats.keep_unrepeated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents, some more than once, so that sources, languages and topics meet their target shares."""
    return mixing.draw_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode texts to token ids for training."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer_file(BYTE_RANKS))
    texts = docs.select("doc_id", "lang", "source", F.col("text").alias("token_ids"))
    encoded = byte_pairs.tokenize(texts, vocabulary, text="token_ids")  # ids replace the texts, which are not needed again
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
