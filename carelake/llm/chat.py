"""Training examples from conversations by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trained on. Turns after the last reply, if any,
make one more example without a trainable part, so no turn is lost.

The template writes an assistant turn as ``text</s>`` and any other turn as
``[INST]role<newline>text[/INST]``. Where a text holds one of these control
strings, a backslash is put into it; ``unescape`` takes exactly that one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN = r"([\[<]/?)(\\*)(INST\]|s>)"
_ESCAPED = r"([\[<]/?)\\(\\*)(INST\]|s>)"
_TURN_END = r"(?<=\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """Break up the template's control strings inside ``text``."""
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _formatted(turn: Column) -> Column:
    text = escape(F.coalesce(turn["text"], F.lit("")))
    role = escape(F.translate(F.coalesce(turn["role"], F.lit("")), "\n", " "))
    prompt = F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))
    return F.when(turn["role"] == "assistant", F.concat(text, F.lit("</s>"))).otherwise(prompt)


def expand_conversations(turns: DataFrame) -> DataFrame:
    """One row per example of conversations given as (conv_id, turn, role, text) rows.

    Returns conv_id, example (the place of its last turn, from 1), complete (it
    holds all turns), text, and the trainable part of the text as loss_start
    (from 0) and loss_length. Turns are ordered by turn, null first, then role
    and text; repeated rows count as turns. Null texts and roles are empty, and
    line breaks in a role become spaces. Rows without conv_id are one
    conversation. Other columns are ignored.

    A conversation is one row here, as an example holds all turns before it; the
    examples are cut out of it one by one.
    """
    conversation = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    pieces = conversation.select(
        "conv_id",
        F.transform("turns", _formatted).alias("pieces"),
        F.filter(
            F.transform("turns", lambda t, i: F.struct((i + 1).alias("example"), (t["role"] == "assistant").alias("reply"))),
            lambda e: F.coalesce(e["reply"], F.lit(False)) | (e["example"] == F.size("turns")),
        ).alias("ends"),
        F.size("turns").alias("n"),
    )
    example = pieces.select("conv_id", "pieces", "n", F.explode("ends").alias("end")).select(
        "conv_id",
        F.col("end.example").alias("example"),
        (F.col("end.example") == F.col("n")).alias("complete"),
        F.array_join(F.slice("pieces", F.lit(1), F.col("end.example")), "").alias("text"),
        F.when(
            F.col("end.reply"), F.length(F.element_at("pieces", F.col("end.example"))) - F.lit(len("</s>"))
        ).otherwise(0).alias("loss_length"),
    )
    start = F.length("text") - F.when(F.col("loss_length") > 0, F.col("loss_length") + len("</s>")).otherwise(0)
    return example.select("conv_id", "example", "complete", "text", start.alias("loss_start"), "loss_length")


def read_turns(text: Column) -> Column:
    """The (role, text) turns that a formatted text holds."""
    parts = F.filter(F.split(text, _TURN_END), lambda p: p != "")

    def turn(part: Column) -> Column:
        body = F.regexp_replace(part, r"^\[INST\]|\[/INST\]$|</s>$", "")
        cut = F.instr(body, "\n")
        return F.when(
            part.startswith("[INST]"),
            F.struct(
                unescape(F.substring(body, F.lit(1), cut - 1)).alias("role"),
                unescape(F.substring(body, cut + 1, F.length(body))).alias("text"),
            ),
        ).otherwise(F.struct(F.lit("assistant").alias("role"), unescape(body).alias("text")))

    return F.transform(parts, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the formatted examples back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of all trained text, unescaped), and
    formatted_chars (of all examples together). Only replies and digests are
    shuffled, never the contexts.
    """
    turns = F.when(F.col("complete"), read_turns(F.col("text")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    reply = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), reply.alias("reply"), turns.alias("turns")
    ).select(
        "conv_id",
        "example",
        "chars",
        "reply",
        F.size("turns").alias("n_turns"),
        F.when(F.col("turns").isNotNull(), F.sha2(whole, 256)).alias("digest"),
    )
    replies = F.array_join(F.transform(F.sort_array(F.col("replies")), lambda r: r["reply"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("digest").alias("turns_sha256"),
            F.collect_list(F.struct("example", "reply")).alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select("conv_id", "n_turns", "turns_sha256", replies.alias("loss"), "formatted_chars")
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
