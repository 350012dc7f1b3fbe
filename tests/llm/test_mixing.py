import pytest

from llm.conftest import rows_of
from tidemark.llm.mixing import Mix, targets, weights_by_name


def filled(sizes, weights, words, epochs):
    """Water-filling by hand: clamp, share the rest, repeat."""
    full = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full}
        left = words - sum(full.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: epochs * sizes[s] for s in free if share[s] > epochs * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_targets_match_rounds_by_hand(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 400, "e": 5}
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, "e": 2.0}
    table = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    found = {r.source: r.target for r in targets(table, 1.2 * sum(sizes.values()), 2).collect()}
    assert found == pytest.approx(filled(sizes, weights, 1.2 * sum(sizes.values()), 2))


def test_taken_words_are_near_targets_and_reruns_agree(make_docs):
    docs = make_docs([(i, "w " * (1 + i % 40), f"s{i % 4}" if i % 5 else None) for i in range(2000)] + [(-1, None), (-2, "")])
    rows = [Mix(docs, weights_by_name, 1.5).taken().collect() for _ in range(2)]
    assert sorted(map(str, rows[0])) == sorted(map(str, rows[1]))
    by_source = {}
    for r in rows[0]:
        assert r.taken in (0, r.size, 2 * r.size)
        target, taken = by_source.get(r.source, (0, 0))
        by_source[r.source] = (r.target, taken + r.taken)
    assert len(rows[0]) == 2002
    assert all(abs(target - taken) <= 40 for target, taken in by_source.values())


def test_mixed_rows_repeat_as_planned(make_docs):
    docs = make_docs([(i, "w " * (1 + i % 7), f"s{i % 3}") for i in range(300)])
    mix = Mix(docs, weights_by_name, 1.5)
    planned = [r.doc_id for r in mix.taken().collect() for _ in range(r.repeats)]
    mixed = mix.mixed(docs)
    assert mixed.columns == docs.columns
    assert [r[0] for r in rows_of(mixed, "doc_id")] == sorted(planned)


def test_empty_table(make_docs):
    assert Mix(make_docs([]), weights_by_name, 1.5).taken().count() == 0
