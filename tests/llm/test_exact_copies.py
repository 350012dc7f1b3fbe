import hashlib

import pytest
from pyspark.sql import functions as F

from llm.conftest import rows_of
from tidemark.llm.exact_copies import chunk_id, copy_groups, without_copies

ROWS = [
    (3, "one  two\tthree"),
    (1, "one two three"),
    (2, "one two\n\nthree "),
    (5, None),
    (4, ""),
    (None, "one two three"),
    (6, "word end after " * 3000),
    (7, "word end after " * 3000 + "."),
    (8, "twice"),
    (8, "twice"),
]


def test_groups_follow_normalised_text(make_docs):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in copy_groups(make_docs(ROWS)).collect()}
    assert found == {
        (1, 1, 3, True),
        (3, 1, 3, False),
        (None, 1, 3, False),
        (2, 2, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
    }


def test_digest_is_of_the_normalised_text(make_docs):
    (row,) = copy_groups(make_docs([(1, "a \r\n b é")])).collect()
    assert row.text_sha256 == hashlib.sha256("a b é".encode()).hexdigest()


def test_clashing_identifiers_are_drawn_anew(make_docs):
    def weak_at_first(chunk, salt):
        strong = chunk_id(chunk, salt)
        return strong if salt else F.struct((strong["a"] % 2).alias("a"), F.lit(0).cast("long").alias("b"))

    docs = make_docs([(i, f"text {i // 2}") for i in range(20)])
    assert copy_groups(docs, weak_at_first).where("kept").count() == 10


def test_one_row_of_each_text_stays_with_its_columns(make_docs):
    docs = make_docs(ROWS)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert [r[0] for r in rows_of(kept, "doc_id")] == [1, 2, 4, 6, 7, 8]


@pytest.mark.parametrize("job", [copy_groups, without_copies])
def test_empty_table(make_docs, job):
    assert job(make_docs([])).count() == 0
