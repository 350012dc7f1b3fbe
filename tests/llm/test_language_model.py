import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_model import LanguageModel, seated


def texts(n):
    """Made-up texts in two vocabularies whose words never meet in one text."""
    draw = random.Random(3)
    words = [[f"{side}{i}" for i in range(300)] for side in "xy"]
    return [(i, " ".join(draw.choice(words[i % 2])[: draw.choice([2, 4])] for _ in range(draw.randint(5, 80)))) for i in range(n)]


def test_counts_are_exact_and_the_model_beats_word_frequencies(make_docs):
    rows = texts(500) + [(900, None), (901, "")]
    docs = make_docs(rows)
    model = LanguageModel(docs.where("doc_id % 5 <> 0"))
    counts = Counter(w for i, t in rows if i % 5 for w in [*(t or "").split(), None])
    total, types = sum(counts.values()), len(counts)
    assert (model.totals.words, model.totals.types) == (total, types)
    found = {r.doc_id: r for r in model.scores(docs).collect()}
    for i, text in rows:
        words = [*(text or "").split(), None]
        assert found[i].n_tokens == len(words) and found[i].n_known == sum(w in counts for w in words)
        assert found[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + types + 1)) for w in words))
    held_out = [r for i, r in found.items() if i % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_probabilities_of_a_context_sum_to_one(spark, make_docs):
    model = LanguageModel(make_docs(texts(400)))
    words = model.roots.select("word").union(spark.createDataFrame([(1,)], "word long"))
    contexts = model.rooms.orderBy(F.desc("customers")).limit(20).union(model.rooms.orderBy("customers", "context").limit(20))
    sums = model.odds(contexts.select("context").join(words, how="cross")).groupBy("context").agg(F.sum("odds").alias("all")).collect()
    assert len(sums) == 40 and all(r["all"] == pytest.approx(1, abs=0.03) for r in sums)


def test_same_texts_give_the_same_scores_however_they_are_dealt(make_docs):
    docs = make_docs(texts(300))
    one, other = (
        {r.doc_id: r.score for r in LanguageModel(docs.repartition(n)).scores(docs.repartition(n)).collect()} for n in (1, 7)
    )
    assert one == pytest.approx(other, rel=1e-12)


def test_tables_of_small_restaurants_follow_the_seating_one_by_one():
    draw, n, weight, discount = random.Random(5), 20, 3.0, 0.4
    plain = []
    for _ in range(4000):
        tables = 1
        for seated_before in range(1, n):
            tables += draw.random() < weight / (weight + seated_before - discount * tables)
        plain.append(tables)
    seeds = np.arange(4000, dtype=np.uint64) << np.uint64(20)
    found = seated(np.full(4000, n), np.full(4000, weight), discount, seeds)
    assert found.mean() == pytest.approx(np.mean(plain), abs=0.15) and found.std() == pytest.approx(np.std(plain), abs=0.15)


def test_rare_words_are_contexts_too(make_docs):
    rows = [(i, f"rare{i} follower{i} " + "common " * 20) for i in range(50)] * 2
    asked = [(1, "rare7 follower7"), (2, "rare7 follower8")]
    found = {r.doc_id: r.score for r in LanguageModel(make_docs(rows)).scores(make_docs(asked)).collect()}
    assert found[1] > found[2] + 0.5


def test_tables_stay_within_customers():
    customers = np.array([1, 2, 5, 63, 64, 65, 5000, 10_000_000])
    for weight in (1e-9, 1.0, 1e9):
        tables = seated(customers, np.full(len(customers), weight), 0.5, np.arange(len(customers), dtype=np.uint64))
        assert (tables >= 1).all() and (tables <= customers).all()


def test_repeated_ids_and_empty_tables(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "c")])
    model = LanguageModel(docs)
    assert model.scores(docs).groupBy("doc_id").agg(F.count("*")).count() == 2 and model.scores(docs).count() == 3
    assert LanguageModel(make_docs([])).scores(docs).count() == 3
