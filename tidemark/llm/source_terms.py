"""How the sources of a language differ in the words they use.

The words that enough documents of a language hold are its vocabulary, kept as
sorted transducers (see ``automaton``).  All texts stream through them to count
each source's words; a word is then known by its place in the sorted
vocabulary, which also settles ties.  A source's smoothed word shares are
compared with those of its language and of every other source.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import automaton
from tidemark.llm.words import byte_groups
from tidemark.sources.tables import materialize

#: A word: ASCII letters and all characters beyond ASCII.
WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers out of this many.
SCALE = 10**9
#: Words per transducer; a larger vocabulary has several, built in tasks of their own.
PIECE_WORDS = 500_000
#: Bytes of transducers that workers hold at a time; texts are read once for each such pack.
PACK_BYTES = 256 << 20
#: Numbers per table in which the sources of a language are compared, for a range of words.
CELLS = 1 << 21

_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted words of a partition with their places, and for each language one row with their transducer."""
    piece = TaskContext.get().partitionId() << 32
    rows = pd.concat([*batches, pd.DataFrame({"lang": [], "word": []}, dtype=object)])
    for lang, group in rows.groupby("lang", sort=False):
        words = group["word"].tolist()
        yield pd.DataFrame({"lang": lang, "piece": piece, "place": piece + np.arange(len(words)), "word": words, "built": None})
        built = pickle.dumps(automaton.build(w.encode() for w in words))
        yield pd.DataFrame({"lang": [lang], "piece": piece, "place": None, "word": None, "built": [built]})


def _word_counts(texts: list[str], sources: np.ndarray, pieces: list[tuple[int, automaton.Automaton]]):
    """``(source, place, count)`` arrays of the vocabulary's words in ``texts``, a few megabytes of text at a time."""
    for first, group in byte_groups(texts, 3_000_000):
        data = _LETTERS[np.frombuffer(b" ".join([b"", *group, b""]), dtype=np.uint8)]
        edges = np.flatnonzero((data[1:] > 0) != (data[:-1] > 0)) + 1
        starts, stops = edges[::2], edges[1::2]
        text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in group]), starts, side="right") - 1
        source = sources[first + text]
        for piece, words in pieces:
            place = words.places(data, starts, stops)
            held = np.flatnonzero(place >= 0)
            keys, counts = np.unique(source[held] << 32 | place[held], return_counts=True)
            yield keys >> 32, piece + (keys & 0xFFFFFFFF), counts


def _share(count: str, total: str, words: str) -> Column:
    """A count's smoothed share of ``total``, exact at any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    part = F.lit(SCALE).cast("decimal(10,0)") * wide(F.col(count) + 5)
    return F.call_function("div", part, wide(F.col(total) + 5 * F.col(words))) + 1


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of the shares of every two sources, over one range of words.

    Rows with place -1 give a source's share for words that it does not hold.
    """
    absent = (rows["place"] < 0).to_numpy()
    base = rows[absent].sort_values("source")
    names, rest = base["source"].to_numpy(), rows[~absent]
    places, column = np.unique(rest["place"].to_numpy(), return_inverse=True)
    shares = np.repeat(base["share"].to_numpy(dtype=np.int64)[:, None], len(places), axis=1)
    shares[pd.Index(names).get_indexer(rest["source"]), column] = rest["share"].to_numpy(dtype=np.int64)
    one, other = np.triu_indices(len(names), 1)
    apart = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(names))]
    value = np.concatenate([*apart, np.zeros(0, dtype=np.int64)])
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "one": names[one], "other": names[other], "value": value})


class SourceTerms:
    """The vocabulary of each language of ``docs`` (text, lang, source) and how often each source uses it.

    Null text, lang and source count as empty.  Every row is a document of
    its own, repeated rows too.  A vocabulary holds the words found in
    at least ``min_docs`` documents of the language, A-Z in lower case.
    """

    def __init__(self, docs: DataFrame, min_docs: int = 30) -> None:
        self.spark, self.min_docs = docs.sparkSession, min_docs
        self.docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    @cached_property
    def vocabulary(self) -> DataFrame:
        """(lang, piece, place, word): places rise in the byte order of a language's words; ``built`` holds transducers."""
        words = F.array_distinct(F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0)))
        held = self.docs.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
        kept = materialize(held.where(F.col("count") >= self.min_docs).select("lang", "word"), "vocabulary")
        parts = max(1, -(-kept.count() // PIECE_WORDS))
        ordered = kept.repartitionByRange(parts, "lang", "word").sortWithinPartitions("lang", "word")
        numbered = ordered.mapInPandas(_numbered, "lang string, piece long, place long, word string, built binary")
        return materialize(numbered, "numbered-words")

    def _packs(self) -> Iterator[dict[str, list[tuple[int, bytes]]]]:
        """Transducers by language, in groups of bounded size."""
        pack, held = {}, 0
        built = self.vocabulary.where("built is not null").select("lang", "piece", "built")
        for lang, piece, raw in built.orderBy("lang", "piece").toLocalIterator():
            if pack and held + len(raw) > PACK_BYTES:
                yield pack
                pack, held = {}, 0
            pack.setdefault(lang, []).append((piece, bytes(raw)))
            held += len(raw)
        if pack:
            yield pack

    def _counted(self, pack: dict[str, list[tuple[int, bytes]]]) -> DataFrame:
        """Occurrences of a pack's words in all texts of their languages, by source."""
        shared = self.spark.sparkContext.broadcast(pack)

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            loaded: dict[str, list] = {}
            for batch in batches:
                for lang, group in batch.groupby("lang"):
                    if lang not in loaded:
                        loaded[lang] = [(piece, pickle.loads(raw)) for piece, raw in shared.value[lang]]
                    codes, names = pd.factorize(group["source"])
                    for source, place, n in _word_counts(group["text"].tolist(), codes, loaded[lang]):
                        yield pd.DataFrame({"lang": lang, "source": names.to_numpy()[source], "place": place, "n": n})

        texts = self.docs.where(F.col("lang").isin(list(pack)))
        counts = texts.mapInPandas(count, "lang string, source string, place long, n long")
        return counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))

    @cached_property
    def counts(self) -> DataFrame:
        """(lang, source, place, n): occurrences of each kept word in each source that holds it."""
        found = self.spark.createDataFrame([], "lang string, source string, place long, n long")
        for pack in self._packs():
            found = found.union(self._counted(pack))
        return materialize(found, "source-words")

    @cached_property
    def sources(self) -> DataFrame:
        """(lang, source, total, words): every source of each language, its kept words' occurrences and the vocabulary's size."""
        totals = self.counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sizes = self.vocabulary.where("word is not null").groupBy("lang").agg(F.count("*").alias("words"))
        every = self.docs.select("lang", "source").distinct()
        return materialize(every.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0), "sources")

    def pairs(self) -> DataFrame:
        """(lang, source, item, value): how far each source is from each other one of its language, over all kept words."""
        size = self.sources.groupBy("lang").agg(F.greatest(F.lit(1), F.lit(CELLS) / F.count("*")).cast("long").alias("width"))
        sources = self.sources.join(size, "lang")
        held = self.counts.join(sources, ["lang", "source"])
        held = held.select("lang", "source", "place", _share("n", "total", "words").alias("share"), F.expr("place div width").alias("range"))
        ranges = held.select("lang", "range").union(sources.select("lang", F.lit(0).cast("long"))).distinct()
        none = F.when(F.col("words") > 0, _share("n", "total", "words")).otherwise(0)
        absent = sources.withColumn("n", F.lit(0)).join(ranges, "lang")
        absent = absent.select("lang", "source", F.lit(-1).cast("long").alias("place"), none.alias("share"), "range")
        parts = held.union(absent).groupBy("lang", "range")
        apart = parts.applyInPandas(_differences, "lang string, one string, other string, value long")
        apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
        side = lambda source, item: F.struct(F.col(source).alias("source"), F.col(item).alias("item"))
        sides = F.explode(F.array(side("one", "other"), side("other", "one"))).alias("side")
        return apart.select("lang", "value", sides).select("lang", "side.source", "side.item", "value")

    def terms(self, top: int = 50) -> DataFrame:
        """(lang, source, item, value, rank): the words that each source uses most beyond its language's share."""
        common = self.counts.groupBy("lang", "place").agg(F.sum("n").alias("all_n"))
        totals = self.sources.groupBy("lang").agg(F.sum("total").alias("all_total"))
        rows = self.counts.join(self.sources, ["lang", "source"]).join(common, ["lang", "place"]).join(totals, "lang")
        more = _share("n", "total", "words") - _share("all_n", "all_total", "words")
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
        rows = rows.withColumn("value", more).where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        words = self.vocabulary.where("word is not null").select("lang", "place", F.col("word").alias("item"))
        return rows.join(words, ["lang", "place"]).select("lang", "source", "item", "value", "rank")

    def report(self, top: int = 50) -> DataFrame:
        """(lang, source, part, item, value, rank): ``pairs`` in full and the ``top`` of ``terms``, largest value first."""
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        pairs = self.pairs().withColumn("rank", F.row_number().over(order))
        both = pairs.withColumn("part", F.lit("pair")).unionByName(self.terms(top).withColumn("part", F.lit("term")))
        return both.select("lang", "source", "part", "item", "value", "rank")
