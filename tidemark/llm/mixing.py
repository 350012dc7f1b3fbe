"""Mixing sources to target weights by capped water-filling.

Every source has a size (its words) and a weight.  The mix shares a wanted
number of words among the sources by weight; a source stops at a maximum
number of epochs of its own text, and what it cannot take is shared among
the others by weight until no source is above its limit.

A source's target is then met with whole documents: all of them are repeated
as often as the target holds the whole source, and the remaining fraction
comes from the documents first in a seeded order.  The place where that
order is cut is found from histograms of the order's hash, so no source is
ever sorted or gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize

WORDS = r"[^\x20\x09-\x0D]+"
#: The seeded order is cut by three histograms of 2**12 bins, each inside one bin of the last.
LEVELS, LEVEL_BITS = 3, 12


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("long")


def place(seed: int, level: int = LEVELS) -> Column:
    """A document's bin in the seeded order, by id and text, at a level of the histograms."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - LEVEL_BITS * level)


def targets(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, weight, source_size) with each source's ``target`` words.

    Targets are proportional to weights but never above ``max_epochs`` times
    the source's size; they sum to ``words`` unless all sources are at their
    limit.  Only sums travel to the driver, once per round of clamping.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, weight_left = 0.0, None
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        held, weight = sources.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not weight or weight == weight_left:
            break
        level, weight_left = (words - held) / weight, weight
    share = limit if not weight else F.least(limit, F.col("weight") * F.lit(level))
    return sources.withColumn("target", share)


def _cuts(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """Per source: the bin where its seeded order is cut, and whether the documents in that bin are taken too."""
    cuts = goals.select("source", F.lit(0).cast("long").alias("cut"), (F.col("part") * F.col("source_size")).alias("need"))
    for level in range(1, LEVELS + 1):
        bin_ = F.shiftrightunsigned("place", LEVEL_BITS * (LEVELS - level))
        inside = sized.withColumn("bin", bin_).alias("d").join(
            cuts.alias("c"),
            F.col("d.source").eqNullSafe(F.col("c.source"))
            & (F.shiftrightunsigned("d.bin", LEVEL_BITS) == F.col("c.cut")),
        )
        bins = inside.groupBy("c.source", "need", "bin").agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
        last = F.max("bin").over(Window.partitionBy("source"))
        cuts = materialize(
            bins.withColumn("upto", upto)
            .withColumn("last", last)
            .where((F.col("upto") > F.col("need")) | (F.col("bin") == F.col("last")))
            .groupBy("source")
            .agg(F.min(F.struct("bin", "need", "upto", "words")).alias("b"))
            .select(
                "source",
                F.col("b.bin").alias("cut"),
                (F.col("b.need") - F.col("b.upto") + F.col("b.words")).alias("need"),
                F.col("b.words").alias("in_cut"),
            ),
            "mix-cuts",
        )
    return cuts.select("source", "cut", (F.col("need") * 2 >= F.col("in_cut")).alias("take_cut"))


class Mix:
    """A mix of ``docs`` (doc_id, text, source), fitted once and applied to rows.

    ``weigh`` maps the table of sources (source, source_size) to the same with
    a column ``weight``.  ``share`` is the mix's size relative to all words.
    ``sized`` has a row per document with its size; ``plan`` a row per source.
    A null source is a source of its own, a null text has size 0, and rows
    repeated with equal id and text are taken alike.
    """

    def __init__(self, docs: DataFrame, weigh, share: float, max_epochs: int = 2, seed: int = 1) -> None:
        self.seed = seed
        self.sized = materialize(
            docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place(seed).alias("place")), "sizes"
        )
        sources = materialize(weigh(self.sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
        total = sources.agg(F.sum("source_size")).first()[0] or 0
        epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        goals = targets(sources, share * total, max_epochs).withColumn("whole", F.floor(epochs))
        goals = materialize(goals.withColumn("part", epochs - F.col("whole")), "goals")
        cuts = _cuts(self.sized, goals).withColumnRenamed("source", "cut_source")
        same = F.col("source").eqNullSafe(F.col("cut_source"))
        self.plan = materialize(goals.join(cuts, same, "left").drop("cut_source"), "mix")

    def repeats(self, rows: DataFrame, place_: Column) -> DataFrame:
        """``rows`` joined with their source's plan (its columns in struct ``mix``) and the number of ``repeats`` each gets."""
        plan = self.plan.select(F.struct("*").alias("mix"))
        extra = (F.col("part_of_mix") < F.col("mix.cut")) | ((F.col("part_of_mix") == F.col("mix.cut")) & F.col("mix.take_cut"))
        return (
            rows.withColumn("part_of_mix", place_)
            .join(plan, rows["source"].eqNullSafe(F.col("mix.source")))
            .withColumn("repeats", (F.col("mix.whole") + F.when((F.col("mix.part") > 0) & extra, 1).otherwise(0)).cast("int"))
            .drop("part_of_mix")
        )

    def taken(self) -> DataFrame:
        """Per document: doc_id, size, source_size, target (of its source) and taken words, repeats counted."""
        return self.repeats(self.sized, F.col("place")).select(
            "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
        )

    def mixed(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs``, each as often as the mix takes it."""
        rows = self.repeats(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"), place(self.seed))
        return rows.where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def weights_by_name(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Gives the sources, ordered by code point with null last, the ``weights`` in turn.

    The table has one row per source name, not per document.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, rank % len(weights)))
