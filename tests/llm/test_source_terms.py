import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

import numpy as np

from tidemark.llm import source_terms
from tidemark.llm.automaton import build
from tidemark.llm.reference_sql import SOURCE_DIFFERENCES
from tidemark.llm.source_terms import SourceTerms

SCHEMA = "doc_id long, text string, lang string, source string, value int, word string"


@given(words=st.sets(st.binary(min_size=1, max_size=6) | st.text("ab", min_size=1, max_size=8).map(str.encode)), others=st.lists(st.binary(min_size=1, max_size=6)))
def test_places_are_those_in_the_sorted_list(words, others):
    ordered = sorted(words)
    asked = ordered + [w for w in others if w not in words]
    stops = np.cumsum([len(w) for w in asked], dtype=np.int64)
    starts = stops - [len(w) for w in asked] if asked else stops
    found = build(ordered).places(np.frombuffer(b"".join(asked), dtype=np.uint8), starts, stops)
    assert found.tolist() == [*range(len(ordered)), *[-1] * (len(asked) - len(ordered))]


def test_equal_endings_are_shared():
    words = sorted(a + b for a in (b"work", b"play", b"end") for b in (b"", b"ed", b"ing", b"s"))
    assert len(build(words).ends) < 16


def compare(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in SourceTerms(docs).report().collect())
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert found == sorted(con.execute(SOURCE_DIFFERENCES).fetchall())
    return found


def test_matches_sql(spark):
    common = "The cat, the DOG and 3 Äpfel; l'été naïve 日本"
    rows = [(i, f"{common} {'rare' if i % 3 else 'rarer ÄPFEL'} w{'xyz'[i % 3]}", "en", f"s{i % 4}", 1, "w") for i in range(120)]
    rows += [(i, common, None, [None, "", "b"][i % 3], 1, "w") for i in range(40)]
    rows += [(1, None, "de", "a", 1, "w"), (1, "", "de", "b", None, None), (2, "one two", "de", "c", 1, "w")]
    rows += [rows[0]] * 3
    found = compare(spark, rows)
    assert [r for r in found if r[0] == "de" and r[2] == "pair"] == [
        ("de", s, "pair", o, 0, rank) for s, *others in ("abc", "bac", "cab") for rank, o in enumerate(others, 1)
    ]


def test_small_pieces_and_packs_change_nothing(spark, monkeypatch):
    words = [f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    rows = [(i, " ".join(words[i % 5 :: 1 + i % 2]), "en" if i % 4 else "fr", f"s{i % 3}", 1, "w") for i in range(160)]
    whole = compare(spark, rows)
    monkeypatch.setattr(source_terms, "PIECE_WORDS", 20)
    monkeypatch.setattr(source_terms, "PACK_BYTES", 1)
    monkeypatch.setattr(source_terms, "CELLS", 30)
    assert compare(spark, rows) == whole


def test_no_documents(spark):
    assert compare(spark, []) == []


@pytest.mark.parametrize("lang", ["en", "de"])
def test_one_source_has_no_pairs(spark, lang):
    assert compare(spark, [(i, "same words", lang, "only", 1, "w") for i in range(30)]) == []
