"""Corpus jobs: each reads whole tables under a folder and returns one row per item.

Tables are ``<root>/<name>.parquet``.  Vocabulary files come from ``tokenizers``,
a folder that defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelframe.llm import byte_pairs, masked_lm, mixing, neighbours, phrases, quality, repeats, simhash, token_counts, token_files, toxicity, whitening
from panelframe.sources.sinks import job_folder
from panelframe.sources.tables import read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"
#: One vector in this many asks for its neighbours.
QUERY_STEP = 20


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def run_byte_pair_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to token ids and back, with digests of both."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer_file(BYTE_RANKS, tokenizers))
    return byte_pairs.round_trip_digests(read_table(spark, root, "documents"), vocabulary)


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the corpus's repeated passages."""
    return repeats.repeat_digests(read_table(spark, root, "documents"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(read_table(spark, root, "documents"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def run_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    scores = token_counts.read_scores(tokenizer_file(PIECES, tokenizers))
    return token_counts.count_tokens(read_table(spark, root, "documents"), scores)


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rate and draw of every document for a mix with tempered shares."""
    return mixing.mixing_report(read_table(spark, root, "documents"))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def run_pseudo_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood and perplexity of every document under a network trained on all of them."""
    return masked_lm.score_documents(read_table(spark, root, "documents"))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that stick together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def run_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to token files, and report what they hold."""
    with open(tokenizer_file(TOKENIZER, tokenizers), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = job_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, root, "documents"), tokenizer, folder)
    return token_files.token_digests(token_files.read_tokens(spark, folder))
