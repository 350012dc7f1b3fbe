"""Removal of passages of several lines that repeat across a corpus.

Every line with visible text makes a pair with the next such line.  A pair
stays where it occurs first and goes everywhere else, so a repeated passage
goes from its first to its last line, however short it is and whatever stands
around it.

A text's lines are also cut into chunks where a rolling hash over neighbouring
lines is lower than at the lines around it.  A repeated chunk of two lines or
more goes in the same way, with the blank lines at its ends.  Both are told
apart by the identifiers of their lines, behind which the lines' bytes have
been compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.exact_copies import chunk_id, verified_salt
from tidemark.sources.tables import materialize

_LAST_ID = 2**63 - 1


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lines``, a ``row_key`` (hash of the text), ``chunks``: the lines in chunks, in order, and their ``starts``."""
    lines = docs.withColumn("row_key", F.xxhash64("text")).withColumn("lines", F.split("text", "\n"))
    hashed = lines.withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
    rolled = hashed.withColumn("rolling", F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1))))
    last = F.size("rolling") - 1
    low = lambda i: (F.get("rolling", i) < F.get("rolling", i - 1)) & (F.get("rolling", i) <= F.get("rolling", i + 1))
    starts = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: (i == 0) | ((i < last) & low(i)))
    cut = rolled.withColumn("starts", starts).drop("hashes", "rolling")
    end = lambda j: F.coalesce(F.get("starts", j + 1), F.size("lines"))
    return cut.withColumn("chunks", F.transform("starts", lambda s, j: F.slice("lines", s + 1, end(j) - s)))


def _passages(docs: DataFrame, identify) -> DataFrame:
    """Each chunk and each pair of lines: doc_id, row_key, its first line ``at``, its ``size`` and its lines' identifiers ``key``."""
    texts = chunked(docs)
    salt = verified_salt(texts.select(F.explode("lines").alias("chunk")), identify)
    shown = F.transform("lines", lambda line: line.rlike(r"\S"))
    places = F.array_compact(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i)))
    ids = F.transform("lines", lambda line: identify(line, salt))
    known = materialize(
        texts.select("doc_id", "row_key", "starts", shown.alias("shown"), places.alias("places"), ids.alias("ids")), "line-ids"
    )
    part = lambda at, end: F.struct(at.alias("at"), (end - at).alias("size"))
    chunks = F.transform("starts", lambda s, j: part(s, F.coalesce(F.get("starts", j + 1), F.size("ids"))))
    pairs = F.transform("places", lambda p, j: part(p, F.get("places", j + 1) + 1))
    lines_of = lambda column, p: F.slice(column, p["at"] + 1, p["size"])
    several = F.filter(F.concat(chunks, pairs), lambda p: (p["size"] > 1) & F.exists(lines_of("shown", p), lambda s: s))
    keyed = F.transform(several, lambda p: F.struct(p["at"].alias("at"), p["size"].alias("size"), lines_of("ids", p).alias("key")))
    return known.select("doc_id", "row_key", F.inline(keyed))


def without_repeats(docs: DataFrame, identify=chunk_id) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text without repeats, n_lines before and removed_lines.

    Of a repeated passage the occurrence with the smallest doc_id, and in that
    document the first, stays, and so does one that overlaps or directly
    follows it there.  A line goes only together with a neighbour, and blank
    lines only with visible ones.  A null text stays null and a null doc_id
    comes last; rows repeated with id and text keep and lose the same lines.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    # One sortable number per occurrence (document, text, line) keeps the aggregation below in fixed-size buffers.
    number = lambda column, factor: column.cast("decimal(19,0)") * F.lit(factor).cast("decimal(19,0)")
    text_part = number(F.pmod("row_key", F.lit(2**31)), 2**31)
    order = number(F.coalesce("doc_id", F.lit(_LAST_ID)), 2**62) + text_part + F.col("at")
    found = _passages(docs, identify).withColumn("order", order.cast("decimal(38,0)"))
    first = found.groupBy("key").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    repeats = found.join(first, "key").where("order > first + size")
    lines = F.collect_set(F.sequence(F.col("at"), F.col("at") + F.col("size") - 1))
    places = repeats.groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(F.flatten(lines).alias("gone"))
    texts = docs.withColumn("row_key", F.xxhash64("text"))
    same = texts["doc_id"].eqNullSafe(places["_id"]) & (texts["row_key"] == places["_key"])
    rows = texts.join(places, same, "left").withColumn("lines", F.split("text", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i)))
    rows = rows.withColumn("kept", kept)
    return rows.select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("removed_lines"),
    )
