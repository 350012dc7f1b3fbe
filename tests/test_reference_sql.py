"""Every report with reference SQL returns what DuckDB computes from the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tidemark.plans import reference_sql, reports, runs
from compare import first_difference

TABLES = ("order_messages", "product_catalog", "shoppers", "shop_orders", "order_lines", "status_changes", "payment_auths")
STREAMING = {n for n in reference_sql.all_queries() if hasattr(runs, n)}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(reference_sql.all_queries()))
def test_report_matches_reference(spark, folder, name):
    if name in STREAMING and folder.endswith("odd"):
        pytest.skip("streaming jobs are checked on the smallest tables only")
    job = getattr(runs, name) if name in STREAMING else getattr(reports, name)
    expected = _duck(folder).sql(reference_sql.all_queries()[name]).fetchall()
    got = job(spark, folder).collect()
    diff = first_difference(got, expected, 4)
    assert diff is None, diff
