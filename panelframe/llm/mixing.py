"""Mix documents to target shares by iterative proportional fitting.

Token weights of the cells (source, language, topic) are raked: each pass
scales them to the target share of every source, then language, then topic,
until all three hold.  A document's rate is the number of copies that the mix
should hold of it: its cell's share of the token budget over the cell's tokens.
Rates above one repeat documents, so a scarce cell does not shrink the others.
The rate's whole part is certain, and a hash of the document's id against the
rest decides on one copy more.

Topics are clusters of texts with similar words, unless the documents come with
a topic.  Shares that the caller does not give are tempered shares of the corpus;
those of topics are tempered within each source and language.  Null sources,
languages and topics are values of their own.  Target shares of values that
hold no tokens are spread over the others.  Stated targets that no weights can
meet are an error; tempered ones are then met as closely as possible, with a
warning.  Null texts are empty, and documents without an id are drawn by their
text, so equal ones share their luck.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelframe.llm.storage import materialize
from panelframe.llm.topics import find_topics

log = logging.getLogger(__name__)

#: Shares are raised to this power and renormalised: below 1, small groups gain.
TEMPER = 0.9
#: Largest difference between a fitted share and its target.
TOLERANCE = 1e-6
MAX_PASSES = 200
SEED = 7
DIMENSIONS = ("source", "lang", "topic")


def token_weight(text: Column) -> Column:
    """Tokens of a text, estimated as a quarter of its UTF-8 bytes, one at least."""
    return F.greatest(F.lit(1.0), F.octet_length(text) / 4.0)


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """Target share of each value of a dimension, from the tokens it holds."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def temper_topics(cells: DataFrame, pairs: DataFrame, power: float = TEMPER) -> DataFrame:
    """``cells`` with a ``weight``: shares tempered within every source and language, whose own ``pairs`` holds.

    Topics often belong to one language or source.  Their shares then agree with those of both.
    """
    pairs = pairs.select(F.col("source").alias("s"), F.col("lang").alias("l"), F.col("weight").alias("held"))
    size = F.pow("tokens", F.lit(power))
    parts = cells.withColumn("part", size / F.sum(size).over(Window.partitionBy("source", "lang")))
    joined = parts.join(pairs, F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l")))
    return joined.select(*DIMENSIONS, "tokens", (F.col("part") * F.col("held")).alias("weight"))


def rake(cells: DataFrame, dimensions: tuple[str, ...], targets: dict[str, DataFrame], stated: bool, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with each ``weight`` scaled to a share that meets the targets of all ``dimensions``.

    Targets that no weights can meet are an error if they are ``stated`` by the caller.
    """
    names = cells.columns
    for d in dimensions:
        wanted = targets[d] if d in targets else tempered_targets(cells, d)
        cells = cells.join(wanted.select(F.col(d).alias("value"), F.coalesce("target", F.lit(0.0)).alias(f"want_{d}")), F.col(d).eqNullSafe(F.col("value")), "left").drop("value")
    now = materialize(cells.fillna(0.0, [f"want_{d}" for d in dimensions]), "cells")
    for d in dimensions:
        held = now.select(d, f"want_{d}").distinct().agg(F.sum(f"want_{d}")).scalar()
        now = now.withColumn(f"want_{d}", F.col(f"want_{d}") / held)
    widest = before = math.inf
    for passes in range(1, MAX_PASSES + 1):
        now = now.withColumn("gap", F.lit(0.0))
        for d in dimensions:
            now = now.withColumn("share", F.sum("weight").over(Window.partitionBy(d)))
            now = now.withColumn("gap", F.greatest("gap", F.abs(F.col("share") - F.col(f"want_{d}"))))
            now = now.withColumn("weight", F.when(F.col("share") > 0, F.col("weight") * F.col(f"want_{d}") / F.col("share")).otherwise(0.0))
        now = materialize(now.drop("share"), "cells")
        widest = now.agg(F.max("gap")).first()[0] or 0.0
        now = now.drop("gap")
        # a gap that shrinks by less than this would outlast all passes
        if widest <= tolerance or abs(before - widest) < tolerance / MAX_PASSES:
            break
        before = widest
    if widest > tolerance:
        said = f"no weights meet the targets of all dimensions: after {passes} passes a share is off by {widest:.2g}"
        if stated:
            raise ValueError(said)
        log.warning(said)
    return now.select(*names)


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """``cells`` (one row per cell, with ``tokens``) plus ``weight``, a share that meets all targets.

    ``targets`` maps a dimension to a table of its values and their ``target``.
    """
    wanted = dict(targets or {})
    start = cells.select(*DIMENSIONS, "tokens", F.col("tokens").alias("weight"))
    if "topic" not in wanted:
        pairs = start.groupBy("source", "lang").agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"))
        fitted = rake(pairs, ("source", "lang"), wanted, bool(targets), TOLERANCE / 10)
        start = materialize(temper_topics(cells, fitted), "cells")
        wanted["topic"] = start.groupBy("topic").agg(F.sum("weight").alias("target"))
    return rake(start, DIMENSIONS, wanted, bool(targets))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = SEED, budget: float | None = None, kept: list[str] | None = None) -> DataFrame:
    """Each document (struct ``doc``) with its cell, ``tokens``, ``rate``, number of ``copies`` and ``selected``.

    ``budget`` is the number of tokens to draw, by default as many as ``docs`` holds.
    ``kept`` names the columns of ``doc``, by default all.
    Needs ``doc_id``, ``text``, ``lang`` and ``source``.  A column ``topic`` is taken as it is.
    """
    text = F.coalesce("text", F.lit(""))
    draw = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    columns = ["source", "lang", token_weight(text).alias("tokens"), draw.alias("draw"), F.struct(*(kept or docs.columns)).alias("doc")]
    rows = docs.select(*columns, "topic") if "topic" in docs.columns else find_topics(docs.select(*columns, "text"))
    cells = materialize(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    fitted = materialize(fit_weights(cells, targets).withColumn("ratio", F.col("weight") / F.col("tokens")), "fitted-cells")
    wanted = fitted.agg(F.sum("tokens")).scalar() if budget is None else F.lit(float(budget))
    rates = fitted.select(
        *[F.col(d).alias(f"c_{d}") for d in DIMENSIONS],
        (F.col("ratio") * wanted / fitted.agg(F.sum("weight")).scalar()).alias("rate"),
    )
    same = [F.col(d).eqNullSafe(F.col(f"c_{d}")) for d in DIMENSIONS]
    whole = F.floor("rate")
    copies = whole + (F.col("draw") < F.col("rate") - whole).cast("long")
    return rows.join(rates, same, "left").select(
        "doc", *DIMENSIONS, "tokens", "rate", copies.alias("copies"), (copies > 0).alias("selected")
    )


def draw_documents(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as it has copies."""
    mixed = mix(docs, targets, budget=budget)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def mixing_report(docs: DataFrame, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per document: its cell, tokens, rate, copies and whether it is drawn."""
    return mix(docs, targets, kept=["doc_id"]).select("doc.doc_id", *DIMENSIONS, "tokens", "rate", "copies", "selected")
