"""Chat formatting: one training example for every assistant turn.

Each example holds all turns up to its target; only the target's text is
trainable.  A conversation that ends with other turns has one more example
without a target, so its output holds every turn.

The template marks a turn as ``<|start|>role<|sep|>text<|end|>``.  Inside
roles and texts ``&`` becomes ``&amp;`` and ``<|`` becomes ``&lt;|``, so no text
can hold a mark, and ``read_turns`` restores it exactly.  Null roles and texts
are empty; turns with one number are ordered by role, then text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|start|>", "<|sep|>", "<|end|>"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 0), ``is_last``, ``formatted``, and the loss mask
    as ``loss_start`` (from 0) and ``loss_length`` in characters, 0 without a target.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    chats = chats.select(
        "conv_id",
        F.transform("t", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SEP), escape(t["text"]), F.lit(END))).alias("shown"),
        F.transform("t", lambda t: F.length(escape(t["text"]))).alias("lengths"),
        F.filter(
            F.transform("t", lambda t, i: F.when((t["role"] == TARGET_ROLE) | (i == F.size("t") - 1), F.struct((i + 1).alias("n"), (t["role"] == TARGET_ROLE).alias("trained")))),
            lambda x: x.isNotNull(),
        ).alias("ends"),
    )
    examples = chats.select("conv_id", "shown", "lengths", F.size("ends").alias("n_examples"), F.posexplode("ends").alias("example", "last"))
    formatted = F.array_join(F.slice("shown", F.lit(1), F.col("last.n")), "")
    size = F.when(F.col("last.trained"), F.element_at("lengths", F.col("last.n"))).otherwise(0)
    return examples.select(
        "conv_id",
        "example",
        (F.col("example") == F.col("n_examples") - 1).alias("is_last"),
        formatted.alias("formatted"),
        size.alias("loss_length"),
    ).select(
        "conv_id", "example", "is_last", "formatted",
        F.when(F.col("loss_length") > 0, F.length("formatted") - len(END) - F.col("loss_length")).otherwise(0).alias("loss_start"),
        "loss_length",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda b: b != "")
    return F.transform(
        blocks,
        lambda b: F.struct(
            unescape(F.substring_index(b, SEP, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(b, SEP, -1), END, 1)).alias("text"),
        ),
    )


def trained_text(examples: DataFrame) -> Column:
    """Unescaped text under an example's loss mask."""
    return unescape(F.substring(examples["formatted"], examples["loss_start"] + 1, examples["loss_length"]))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its examples hold, read back from their text."""
    examples = prefix_examples(turns)
    read = examples.select(
        "conv_id",
        F.when(F.col("is_last"), read_turns(F.col("formatted"))).alias("turns"),
        F.struct("example", trained_text(examples).alias("text")).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    per = read.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list("loss")), lambda x: x["text"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    shown = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(shown.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
