"""Approximate reports stay within their stated tolerances of the exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from tidemark.plans import reference_sql, reports


@pytest.fixture(scope="module")
def exact(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW order_messages AS SELECT * FROM '{data_dir}/sf0.01/order_messages.parquet'")
    return con


def _within_rank(sorted_values, value, q, tolerance=0.01):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(sorted_values) if abs(x - value) < 1e-9]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_approx_distinct_customers(spark, data_dir, exact):
    truth = {
        (r[0], r[1]): r[2]
        for r in exact.sql(
            reference_sql.with_silver(
                "SELECT CAST(event_time AS DATE), region, count(DISTINCT customer_id) FROM silver "
                "WHERE event_type = 'order.created' GROUP BY 1, 2"
            )
        ).fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in reports.approx_distinct_customers(spark, f"{data_dir}/sf0.01").collect()}
    assert set(got) == set(truth)
    for k, v in truth.items():
        assert abs(got[k] - v) <= (1 if v < 20 else 0.05 * v)


def test_order_value_quantiles(spark, data_dir, exact):
    values = {}
    for region, total in exact.sql(
        reference_sql.with_silver(
            "SELECT region, total_amount FROM silver WHERE event_type = 'order.created' "
            "AND total_amount IS NOT NULL AND NOT isnan(total_amount)"
        )
    ).fetchall():
        values.setdefault(region, []).append(total)
    rows = reports.approx_order_value_quantiles(spark, f"{data_dir}/sf0.01").collect()
    assert {r["region"] for r in rows} == set(values)
    for r in rows:
        s = sorted(values[r["region"]])
        assert r["orders"] == len(s)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            assert _within_rank(s, r[col], q)


def test_lateness_quantiles(spark, data_dir, exact):
    late = {}
    for topic, seconds in exact.sql(
        reference_sql.with_silver("SELECT topic, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 FROM silver")
    ).fetchall():
        late.setdefault(topic, []).append(seconds)
    for r in reports.event_lateness_quantiles(spark, f"{data_dir}/sf0.01").collect():
        s = sorted(late[r["topic"]])
        assert r["events"] == len(s) and abs(r["max_seconds"] - s[-1]) < 1e-6
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(s, r[col], q)
