import random

import numpy as np
import pytest

from tidemark.llm.components import components
from tidemark.llm.near_copies import NearCopies, overlap


def classes(texts, words, percent):
    """Brute force over all pairs: doc_id -> (set size, smallest id reachable)."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_classes_match_brute_force(make_docs, words, percent):
    draw, texts = random.Random(4), {}
    for base in range(12):
        known = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([4, 40, 200]))]
        for _ in range(12):
            changed = [w if draw.random() > 0.012 else "new" + w for w in known]
            texts[len(texts)] = " ".join(changed)
    texts |= {500: None, 501: "", 502: " \n ", 503: "One", 504: "one ", 505: "one two", 506: "two one", 507: "z " * 30_000}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in NearCopies(words, percent).classes(make_docs(list(texts.items()))).collect()}
    assert found == classes(texts, words, percent)


def test_one_document_of_each_class_stays(make_docs):
    docs = make_docs([(2, "a b c d e f"), (1, "a b c d e f"), (3, "g h i j k l"), (None, "a b c d e f"), (4, None)])
    kept = NearCopies().without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, None}
    assert NearCopies().classes(make_docs([])).count() == 0


def test_large_bucket_is_compared_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr("tidemark.llm.near_copies.BLOCK_ROWS", 8)
    common = " ".join(f"w{i}" for i in range(300))
    rows = [(i, f"{common} own{i}") for i in range(60)]
    found = NearCopies().classes(make_docs(rows)).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 60


def test_sketches_rule_out_no_similar_pair():
    draw, task = np.random.default_rng(2), NearCopies(3, 85)
    for size in (20, 300, 5000):
        base = np.unique(draw.integers(0, 2**63, size=size, dtype=np.uint64))
        for _ in range(30):
            other = np.unique(np.r_[base[draw.random(len(base)) > 0.075], draw.integers(0, 2**63, size=size // 14, dtype=np.uint64)])
            same = overlap(base, other)
            if 100 * same >= 85 * (len(base) + len(other) - same):
                sketch = task.sketches([base, other])
                size_of = np.array([len(base), len(other)])
                assert task.may_be_alike(size_of[:1], sketch[:1], size_of[1:], sketch[1:]).all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(8, 40)] + [(39, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 181)} | {i: 3 for i in range(7, 40)}
