import random

import numpy as np

from tidemark.llm.toxicity import learn, ngrams, train


def texts(n, seed):
    """Made-up texts; every third holds an invented insult."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice(["ba", "do", "ki", "lu", "me"]) for _ in range(3)) for _ in range(draw.randint(10, 120))]
        if i % 3 == 0:
            words[draw.randrange(len(words))] = "Zorkwit" + draw.choice(["", "s", "!"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark, make_docs):
    rows = texts(600, 1)
    docs = make_docs([r[:2] for r in rows] + [(9000, None), (9001, ""), (9002, "x")])
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 400] + [(1, None), (None, 1), (7777, 1)], "doc_id long, toxic int")
    scored = docs.select("doc_id", train(docs, labels).score(docs["text"]).alias("score")).collect()
    scores = {r.doc_id: r.score for r in scored}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == bool(t) for i, _, t in rows[400:]]
    assert np.mean(right) >= 0.97
    assert scores[9000] < 0.7 and scores[9001] < 0.7


def test_one_class_or_no_rows_tell_nothing(spark, make_docs):
    assert learn([], np.array([])).text_score("x") == 0.5
    assert learn([np.unique(ngrams("abcdefgh"))], np.array([1])).text_score("abcdefgh") == 0.5
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert train(make_docs([]), empty).text_score(None) == 0.5
