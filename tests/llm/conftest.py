"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, source string, group string, kept int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a document table from (doc_id, text) or (doc_id, text, source); two more columns carry names that operators use."""

    def make(rows):
        return spark.createDataFrame([(*r, "s")[:3] + ("x", 7) for r in rows], DOCS)

    return make


def rows_of(df, *columns):
    """Rows as a sorted list of tuples, nulls first."""
    rows = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])
