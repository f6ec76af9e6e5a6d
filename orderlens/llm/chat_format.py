"""Chat transcripts as training texts, without logs that are only the start of a longer one.

Chat services often log the whole conversation again after each turn. Such a snapshot is a prefix
of the next one. A chained hash over the turns identifies every prefix, so snapshots are found with
one anti join, and each conversation is rendered once, in its longest form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """Text in which no marker can begin, so that a rendered turn can't pose as several."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _chained(turns: Column) -> Column:
    """For each turn the hash of all turns up to it."""
    one = lambda turn: F.to_json(F.struct(turn["role"], turn["text"]), {"ignoreNullFields": "false"})
    step = lambda seen, turn: F.concat(seen, F.array(F.sha2(F.concat(F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit("")), one(turn)), 256)))
    return F.aggregate(turns, F.array().cast("array<string>"), step)


def format_chats(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render every conversation that isn't the start of another one.

    Returns ``conv_id``, ``n_turns`` and ``text``: the turns in order, each as
    ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break.

    Of conversations with the same turns, the smallest id stays. Exactly repeated rows count once;
    different rows with the same turn number come in order of role and text, and rows without a
    turn number come first. A null role is rendered as ``unknown`` and a null text as empty. Rows
    without a conversation id belong to no conversation and are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    chats = (
        turns.select(F.col(conversation_col).alias("conv_id"), turn.alias("one"))
        .filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set("one")).alias("turns"))
        .withColumn("hashes", _chained(F.col("turns")))
        .withColumn("whole", F.element_at("hashes", -1))
    )
    starts = chats.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    unique = chats.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    kept = unique.join(starts, "whole", "left_anti").select("conv_id")
    line = lambda t: F.concat(
        F.lit(START), _plain(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"), _plain(t["text"]), F.lit(f"{END}\n")
    )
    return chats.join(kept, "conv_id", "left_semi").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", line), "").alias("text"),
    )
