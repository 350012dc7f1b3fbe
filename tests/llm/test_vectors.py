import numpy as np

from tidemark.llm.vectors import near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, links int"


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.vectors.BLOCK_ROWS", 32)
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 32))
    vectors = np.concatenate([base, base[:10] + 0.15 * draw.normal(size=(10, 32)), base[0] + 0.1 * draw.normal(size=(80, 32))])
    vectors = np.concatenate([vectors, vectors[:5]]).astype(np.float32)
    labels = draw.integers(0, 2, size=len(vectors))
    rows = [(i, int(label), v.tolist(), 0) for i, (label, v) in enumerate(zip(labels, vectors))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    part = np.arange(len(near))
    for _ in range(len(near)):
        part = np.minimum(part, np.where(near, part[None, :], len(near)).min(axis=1))
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).orderBy("vec_id").collect()
    expected = near.sum(axis=1)
    assert all(r.n_links <= n for r, n in zip(found, expected))
    assert sum(r.n_links for r in found) >= 0.98 * expected.sum()
    assert np.mean([r.component_id == p for r, p in zip(found, part)]) >= 0.98


def test_unusable_vectors_link_with_nothing(spark):
    good = [1.0, 2.0]
    rows = [(1, 0, good), (2, 0, good), (3, 1, good), (4, None, good), (None, 0, good), (5, 0, None), (6, 0, []), (7, 0, [0.0, 0.0])]
    rows += [(8, 0, [float("nan"), 1.0]), (9, 0, [None, 1.0]), (10, 0, [float("inf"), 1.0]), (11, 0, [1.0, 2.0, 0.0])]
    found = near_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), 0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), None: (0, None)} | {
        i: (0, i) for i in range(3, 12)
    }
    assert near_vectors(spark.createDataFrame([], SCHEMA), 0.93).count() == 0
