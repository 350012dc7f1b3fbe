"""Chat conversations as one training text each, with a loss mask over the assistant's words.

A text is a row of blocks ``<s>role<t>text</s>``.  Turns of one role in a row
share a block, each behind its own ``<t>``.  Where a turn's own text holds
such a mark, a backslash after its ``<`` disarms it (and one more is added to
marks that have some already), so every text can be read back exactly.
Everything is a Spark expression over a conversation's collected turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<s>", "<t>", "</s>"


def escaped(text: Column) -> Column:
    """``text`` with the template's marks disarmed."""
    return F.regexp_replace(text, r"<(\\*/?[st]>)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*/?[st]>)", "<$1")


def _blocks(turns: Column, starts: Column) -> Column:
    """``turns`` cut at ``starts``, the places where the role changes: one block of texts per stretch of one role."""

    def block(start: Column, number: Column) -> Column:
        stop = F.coalesce(F.get(starts, number + 1), F.size(turns) + 1)
        texts = F.transform(F.slice(turns, start, stop - start), lambda t: t["text"])
        return F.struct(F.get(turns, start - 1)["role"].alias("role"), texts.alias("texts"))

    return F.transform(starts, block)


def _piece(text: Column, loss: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"))


def _pieces(block: Column) -> Column:
    """A block as the strings it is made of, each with whether the loss counts there."""
    texts = F.transform(
        block["texts"], lambda t: F.array(_piece(F.lit(TEXT)), _piece(escaped(t), block["role"] == "assistant"))
    )
    role = _piece(F.concat(F.lit(START), escaped(block["role"])))
    return F.concat(F.array(role), F.flatten(texts), F.array(_piece(F.lit(END))))


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, formatted and pieces.

    pieces are the (text, loss) parts that ``formatted`` is joined from; the
    loss counts where an assistant's text stands.  Tokenized piece by piece,
    no token lies across the border of the mask.  Turns are ordered by
    number, null first, then by role and text; repeated rows stay repeated.
    A null role or text counts as empty; rows without a conv_id form one
    conversation.  Other columns are ignored.  The work grows in proportion
    to a conversation's length.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    role = lambda place: F.get("turns", place - 1)["role"]
    changes = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (role(i) != role(i - 1)))
    blocks = sorted_turns.withColumn("starts", changes).select("conv_id", _blocks(F.col("turns"), F.col("starts")).alias("blocks"))
    pieces = blocks.select("conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(text: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text)."""
    blocks = F.filter(F.split(text, END), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substr(b, F.lit(len(START) + 1)), TEXT))
    turn = lambda role: lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text"))
    return F.flatten(F.transform(parts, lambda p: F.transform(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), turn(F.get(p, F.lit(0))))))


def loss_text(pieces: Column) -> Column:
    """All text under the loss mask, without disarming backslashes."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text gives when read back: number and digest of turns, size and digest of the loss text."""
    read = formatted(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("pieces"))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
