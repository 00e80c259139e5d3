"""Connected components of a table of links, by joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelframe.llm.storage import materialize


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Move links to each node's smallest neighbour, for its larger or its smaller neighbours."""
    both = links.select("a", "b") if not larger else links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b: long): ``node`` and ``component``, the smallest node it reaches.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node around it.  Trees turn into stars in a number of rounds
    that grows with the logarithm of the longest chain.  Loops are ignored.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = materialize(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = materialize(_hook(_hook(now, larger=True), larger=False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
