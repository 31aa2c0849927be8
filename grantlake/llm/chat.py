"""Format conversations as one training text each, with a loss mask.

A conversation's rows are collected and sorted by turn. Adjacent turns of one
role become one block; ``<next>`` separates their texts inside it::

    <turn>user<text>Hi<next>Are you there?</turn><turn>assistant<text>Yes.</turn>

A control string inside a role or text gets one backslash after its ``<``, and
one more where it has some already, so the formatted text gives back exactly
the turns it was made of. All work is done by built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, NEXT, END = "<turn>", "<text>", "<next>", "</turn>"
_NAMES = r"\\*(?:turn|text|next|/turn)>"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"<({_NAMES})", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"<\\({_NAMES})", "<$1")


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``segments``, an array of ``(text,
    loss)`` whose texts joined are ``formatted``; a model learns from those with
    ``loss`` set. Null roles and texts count as empty. Rows of one turn number
    are ordered by role, then text; repeated rows are kept. A null ``conv_id``
    is a conversation of its own. Other columns are ignored. A conversation is
    one row of the result, so it must fit into a task.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        before = F.get("turns", i - 1)["role"]
        marker = (F.when(before.isNull(), opening).when(before == turn["role"], NEXT)
                  .otherwise(F.concat(F.lit(END), opening)))
        return F.array(F.struct(marker.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), turn["role"].isin(*loss_roles).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (sorted_turns.withColumn("segments", F.concat(F.flatten(F.transform("turns", segments)), end))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``(role, text)``."""
    blocks = F.split(formatted, END, -1)

    def turns(block: Column) -> Column:
        parts = F.split(block, TEXT, 2)
        role = unescape(F.substring(parts[0], len(TURN) + 1, 2**31 - 1))
        return F.transform(F.split(parts[1], NEXT, -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def read_loss_text(segments: Column) -> Column:
    """All text that a model learns from, unescaped and joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the loss text, read back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn.
    """
    turns, loss = read_turns(F.col("formatted")), read_loss_text(F.col("segments"))
    read = formatted.select("conv_id", turns.alias("turns"), loss.alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
