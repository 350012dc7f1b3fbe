"""Exact de-duplication by content-defined chunk recipes.

A text is normalised (each run of white space becomes one space) and cut
into chunks at spaces chosen by the letters around them, so equal passages
are cut alike wherever they stand.  Every distinct chunk gets an identifier,
and the bytes behind each identifier are compared: two different chunks
never share one.  Texts are equal when their ordered identifier lists (their
recipes) are equal.  After the one comparison of chunks only recipes move
between machines, about 2% of the text's size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize

SPACES = r"[\x20\x09-\x0D]+"


def _letters(rest: int) -> str:
    """Regex class of the Latin letters whose code point leaves ``rest`` when divided by 4."""
    points = [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]
    return "[" + "".join(chr(p) for p in points if p % 4 == rest) + "]"


#: A space between chunks: about one in two hundred has such letters around it.
#: Text without such letters stays one chunk, which costs movement but changes no result.
CUT = f" (?<={_letters(0)}{_letters(2)} )(?={_letters(1)})"


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def chunk_id(chunk: Column, salt: int) -> Column:
    """128-bit identifier of a chunk; another salt draws all identifiers anew."""
    return F.struct(F.xxhash64(F.lit(2 * salt), chunk).alias("a"), F.xxhash64(F.lit(2 * salt + 1), chunk).alias("b"))


def ids_are_unique(chunks: DataFrame, salt: int, identify=chunk_id) -> bool:
    """Whether no two different texts in column ``chunk`` share an identifier, by comparing their bytes."""
    distinct = chunks.select(identify(F.col("chunk"), salt).alias("id"), "chunk").groupBy("id", "chunk").agg(F.lit(1))
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def verified_salt(chunks: DataFrame, identify=chunk_id) -> int:
    """The first salt under which every identifier stands for one text of column ``chunk`` only."""
    return next(salt for salt in count() if ids_are_unique(chunks, salt, identify))


def copy_groups(docs: DataFrame, identify=chunk_id) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the copies it belongs to.

    Returns doc_id, keep_id (the smallest doc_id among equal texts),
    group_size, kept (doc_id = keep_id), text_sha256 (of the normalised text)
    and row_key (a hash of the text as it was).  A null text equals an empty
    one.  A null doc_id never stays unless the whole group has none.  Rows
    repeated with the same doc_id and text all count, and all carry the same
    flag.  Other columns of ``docs`` are ignored.
    """
    chunks = F.split(F.col("norm"), CUT)
    norm = docs.select("doc_id", normalised(F.col("text")).alias("norm"), F.xxhash64("text").alias("row_key"))
    salt = verified_salt(norm.select(F.explode(chunks).alias("chunk")), identify)
    recipes = materialize(
        norm.select(
            "doc_id",
            "row_key",
            F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_sha256"),
            F.transform(chunks, lambda c: identify(c, salt)).alias("recipe"),
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "row_key"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct normalised text, all columns unchanged."""
    kept = copy_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    rows = docs.withColumn("_key", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("k._id")) & (F.col("d._key") == F.col("k._key"))
    return rows.join(kept.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "_key"]).drop("_key")
