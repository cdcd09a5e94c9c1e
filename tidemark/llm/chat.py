"""Conversations as one training text each, with a loss mask, in Spark expressions only.

Adjacent turns of one role share a block:

    <|turn|>role<|says|>text<|next|>text<|end|>

Marks begin with ``<|``. In roles and texts that pair is broken by a backslash
and backslashes are doubled, so marks inside a text are plain text and reading
back gives every turn as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id``, ``formatted`` and ``segments`` of every conversation.

    turns has ``conv_id``, ``turn``, ``role`` and ``text``. Null roles and texts
    are empty; turns without a number come first, and those that share one are
    ordered by role and text. The segments joined are the formatted text; loss
    marks those to learn from, the texts of the role given as learned.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(t: Column, i: Column) -> Column:
        role = lambda k: F.get("turns", k)["role"]
        begins, ends = ~role(i - 1).eqNullSafe(t["role"]), ~role(i + 1).eqNullSafe(t["role"])
        head = F.when(begins, F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS))).otherwise(NEXT)
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(head, F.lit(False)),
            piece(escaped(t["text"]), t["role"] == learned),
            piece(F.when(ends, END).otherwise(""), F.lit(False)),
        )

    out = sorted_turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return out.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation in order: an array of ``role`` and ``text``."""
    literal = lambda mark: F.lit(f"\\Q{mark}\\E")
    blocks = F.filter(F.split(formatted, literal(END)), lambda b: b != "")

    def block(b: Column) -> Column:
        parts = F.split(b, literal(SAYS))
        role = unescaped(F.replace(parts[0], F.lit(TURN), F.lit("")))
        return F.transform(F.split(parts[1], literal(NEXT)), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, block))
