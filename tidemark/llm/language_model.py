"""A hierarchical Pitman-Yor language model over words, trained and applied with Spark.

A word is drawn in the restaurant of its context, the word before it; the first
word of a text follows the end of another.  All context restaurants share one
parent, whose own base is uniform over the known words and one unknown word.
The seating (tables per word and restaurant) is drawn anew in each pass, given
the totals of the pass before, and averaged over several draws.

Pairs of words, words and restaurants are tables of their own.  A pass draws and
joins only the pairs seen more than once; the others are counted once.  To score texts, each different pair in them gets its probability
first; then one join brings it to every place where the pair stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import byte_groups, hashed_words, mixed
from tidemark.sources.tables import materialize

#: Passes that settle the table totals, and draws averaged in each.
PASSES, DRAWS = 3, 4
STRENGTH = 1.0
#: The token that ends every text.
END = np.uint64(0x5BF0A8B145769DE5)
#: Tokens counted at once in a task.
_HELD = 2_000_000


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts with an end token after each text, and the number of each token's text."""
    words, starts = hashed_words(texts)
    sizes = np.diff(starts) + 1
    text = np.repeat(np.arange(len(texts)), sizes)
    found = np.full(len(text), END)
    inner = np.ones(len(text), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    found[inner] = words
    return found, text


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a word after its context."""
    return mixed(mixed(context) + word)


def pairs_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the one before it (the end token for the first of a text), and a hash of both."""
    context = np.r_[END, found[:-1]] if len(found) else found
    return context, pair_hash(context, found)


def seated(customers: np.ndarray, fresh: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables after ``customers`` have sat down; ``fresh`` weighs opening a table.

    They come in parties of a 32nd of those seated, at least one customer, for
    which the odds of a new table stay the same.  One random number decides for
    a party how many open a table, so that the mean is right.  It follows from
    the restaurant's own seed: the same seed always gives the same tables.
    """
    tables = np.minimum(customers, 1)
    active, seats = np.flatnonzero(customers > 1), 1
    while len(active):
        party = np.minimum(max(seats // 32, 1), customers[active] - seats)
        here = tables[active]
        odds = fresh[active] / (fresh[active] + seats - discount * here)
        chance = (mixed(seeds[active] + np.uint64(seats)) >> np.uint64(11)) * 2.0**-53
        tables[active] = here + np.minimum(np.floor(party * odds + chance), party).astype(tables.dtype)
        seats += max(seats // 32, 1)
        active = active[customers[active] > seats]
    return tables


def _drawn(customers: Column, fresh: Column, discount: float, seed: Column) -> Column:
    """Average number of tables over several seatings."""

    @F.pandas_udf("double")
    def draw(n: pd.Series, weight: pd.Series, seed: pd.Series) -> pd.Series:
        n, weight, seed = n.to_numpy(), weight.to_numpy(), seed.to_numpy().view(np.uint64)
        return pd.Series(sum(seated(n, weight, discount, mixed(seed + np.uint64(i))) for i in range(DRAWS)) / DRAWS)

    return draw(customers, fresh, seed)


def _counted(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word after each context."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def summed() -> pd.DataFrame:
            found = np.concatenate(held)
            held.clear()
            context, pair = pairs_of(found)
            _, first, sizes = np.unique(pair, return_index=True, return_counts=True)
            columns = {"context": context[first], "word": found[first]}
            return pd.DataFrame({k: v.view(np.int64) for k, v in columns.items()} | {"n": sizes})

        for batch in batches:
            for _, texts in byte_groups(batch["text"].tolist()):
                held.append(tokens(texts)[0])
                if sum(map(len, held)) > _HELD:
                    yield summed()
        if held:
            yield summed()

    counts = docs.select("text").mapInPandas(count, "context long, word long, n long")
    return counts.groupBy("context", "word").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> float:
    """Discount by how many counts are 1 and how many are 2."""
    once, twice = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


@dataclass
class Totals:
    """Sizes that all words share: tokens, different words, and the tables of all contexts and of the parent."""

    words: int
    types: int
    tables: float
    root_tables: float
    root_discount: float

    @property
    def new_word(self) -> float:
        """What the parent gives the unknown word, and each known one at least."""
        open_ = STRENGTH + self.root_discount * self.root_tables
        return open_ / (STRENGTH + self.tables) / (self.types + 1)


class LanguageModel:
    """The model learned from the texts of ``docs``; null texts count as empty.

    ``pairs`` has the count ``n`` of each word after each context and its
    ``tables`` there, ``rooms`` the customers, tables and parent's ``share`` of
    each context, ``roots`` each word's count ``word_n`` and probability
    ``root`` in the parent.  The same texts always give the same model.
    """

    def __init__(self, docs: DataFrame) -> None:
        counts = materialize(_counted(docs), "word-pairs")
        self.discount = _discount(counts)
        # A pair seen once has one table whatever is drawn; these are added up once.
        once, several = F.count_if(F.col("n") == 1).alias("once"), counts.where("n > 1")
        self._contexts = materialize(counts.groupBy("context").agg(F.sum("n").alias("customers"), once), "contexts")
        self._words = materialize(counts.groupBy("word").agg(F.sum("n").alias("n"), once), "words")
        words, types = self._words.agg(F.sum("n"), F.count("*")).first()
        self.totals = Totals(words or 0, types, 0.0, float(types), _discount(self._words))
        seating = several.withColumn("tables", F.lit(1.0))
        self._total(seating)
        for turn in range(PASSES):
            fresh = (STRENGTH + self.discount * F.col("room_tables")) * F.col("root")
            drawn = _drawn(F.col("n"), fresh, self.discount, F.xxhash64("context", "word", F.lit(turn)))
            seating = materialize(self._known(several).select("context", "word", "n", drawn.alias("tables")), "seating")
            self._total(seating)
        self.pairs = counts.where("n = 1").withColumn("tables", F.lit(1.0)).unionByName(seating)

    def _total(self, seating: DataFrame) -> None:
        """Sums up the tables by context and by word, and seats the parent's customers: one for each table."""
        tables = lambda key: seating.groupBy(key).agg(F.sum("tables").alias("more"))
        all_tables = F.col("once") + F.coalesce("more", F.lit(0.0))
        rooms = self._contexts.join(tables("context"), "context", "left").select("context", "customers", all_tables.alias("room_tables"))
        share = (STRENGTH + self.discount * F.col("room_tables")) / (STRENGTH + F.col("customers"))
        self.rooms = materialize(rooms.withColumn("share", share), "contexts")
        totals = self.totals
        fresh = F.lit((STRENGTH + totals.root_discount * totals.root_tables) / (totals.types + 1))
        words = self._words.join(tables("word"), "word", "left").select("word", F.col("n").alias("word_n"), all_tables.alias("sent"))
        root_tables = _drawn(F.ceil("sent"), fresh, totals.root_discount, F.col("word"))
        words = materialize(words.withColumn("root_tables", root_tables), "words")
        sent, opened = words.agg(F.sum("sent"), F.sum("root_tables")).first()
        self.totals = totals = replace(totals, tables=sent or 0.0, root_tables=opened or 0.0)
        root = (F.col("sent") - totals.root_discount * F.col("root_tables")) / (STRENGTH + totals.tables) + totals.new_word
        self.roots = words.select("word", "word_n", root.alias("root"))

    def _known(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with what is known of their words and contexts, null where nothing is."""
        return pairs.join(self.roots, "word", "left").join(self.rooms, "context", "left")

    def odds(self, asked: DataFrame) -> DataFrame:
        """``asked`` (context, word) with the word's count ``word_n``, 0 if unknown, and its probability ``odds`` after the context."""
        own = (F.col("n") - self.discount * F.col("tables")) / (STRENGTH + F.col("customers"))
        parent = F.coalesce("share", F.lit(1.0)) * F.coalesce("root", F.lit(self.totals.new_word))
        found = self._known(asked.join(self.pairs, ["context", "word"], "left"))
        return found.select("context", "word", F.coalesce("word_n", F.lit(0)).alias("word_n"), (F.coalesce(own, F.lit(0.0)) + parent).alias("odds"))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score and score.

        Scores are log10 probabilities of the whole text with its end token;
        base_score is that of add-one word frequencies.  Rows that share a
        doc_id (null is one too) are scored as one text each but returned as
        their mean.  Other columns are ignored.
        """

        def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, texts in byte_groups(batch["text"].tolist()):
                    found, text = tokens(texts)
                    doc = batch["doc_id"].iloc[first : first + len(texts)].array
                    yield pd.DataFrame({"doc_id": doc.take(text), "pair": pairs_of(found)[1].view(np.int64)})

        @F.pandas_udf("long")
        def hashed(context: pd.Series, word: pd.Series) -> pd.Series:
            return pd.Series(pair_hash(*(c.to_numpy().view(np.uint64) for c in (context, word))).view(np.int64))

        rows = docs.select(F.col("doc_id").cast("long"), "text")
        odds = self.odds(_counted(docs).drop("n")).select(hashed("context", "word").alias("pair"), "word_n", F.log10("odds").alias("score"))
        found = rows.mapInPandas(places, "doc_id long, pair long").join(materialize(odds, "pair-scores"), "pair")
        base = F.log10(F.col("word_n") + 1) - float(np.log10(self.totals.words + self.totals.types + 1))
        found = found.select("doc_id", (F.col("word_n") > 0).cast("long").alias("known"), base.alias("base"), "score")
        sums = found.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("tokens"), *[F.sum(c).alias(c) for c in ("known", "base", "score")])
        copies = rows.groupBy("doc_id").agg(F.count("*").alias("copies"))
        mean = lambda c: F.col(c) / F.col("copies")
        return copies.join(sums, F.col("doc_id").eqNullSafe(F.col("id"))).select(
            "doc_id",
            F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
            mean("tokens").cast("long").alias("n_tokens"),
            mean("known").cast("long").alias("n_known"),
            mean("base").alias("base_score"),
            mean("score").alias("score"),
        ).drop("copy")
