"""Gold aggregates and metric definitions on the hand-made messages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parse import decode_envelope
from tidemark.operators import aggregates as agg
from tidemark.operators.metrics import MetricView, events_metric, orders_metric
from tidemark.operators.refine import refine
from fixture_messages import envelope_frame


@pytest.fixture()
def silver(spark):
    return refine(decode_envelope(envelope_frame(spark)))


def test_orders_by_region(silver):
    rows = {r["region"]: (r["order_count"], r["total_revenue"]) for r in agg.orders_by_region(silver).collect()}
    assert rows == {"north": (2, 300.3), "south": (1, 50.0), None: (1, None)}


def test_payments_by_method_counts_repeats(silver):
    rows = {r["payment_method"]: (r["payment_count"], r["total_amount"]) for r in agg.payments_by_method(silver).collect()}
    assert rows == {"card": (1, 200.2), "wallet": (2, 200.2)}


def test_event_counts_sum_to_silver(silver):
    total = sum(r["event_count"] for r in agg.event_counts_by_type(silver).collect())
    assert total == silver.count() == 15


def test_metric_query_grains(spark, silver):
    view = events_metric(silver)
    total = view.query(by=[]).collect()
    assert len(total) == 1 and total[0]["events"] == 15 and total[0]["orders"] == 4
    by_type = {r["event_type"]: r["orders"] for r in view.query(by=["event_type"], measures=["orders"]).collect()}
    assert by_type["order.updated"] == 2
    filtered = view.query(by=["topic"], measures=["events"], where="event_type = 'order.created'").collect()
    assert {r["topic"]: r["events"] for r in filtered} == {"orders.created": 4}


def test_metric_query_on_empty_input(spark, silver):
    empty = events_metric(silver.where(F.lit(False))).query(by=[]).collect()
    assert empty[0]["events"] == 0 and empty[0]["revenue"] is None


def test_metric_rejects_unknown_names(silver):
    with pytest.raises(KeyError):
        events_metric(silver).query(by=["nope"])
    with pytest.raises(KeyError):
        events_metric(silver).query(measures=["nope"])


def test_metric_over_aggregate_does_not_round_again(spark, silver):
    gold = agg.orders_by_region(silver)
    got = {r["region"]: r["total_revenue"] for r in orders_metric(gold).query(by=["region"]).collect()}
    assert got["north"] == 300.3


def test_cube_flags_tell_totals_from_nulls(spark):
    df = spark.createDataFrame([("a", None, "o1"), ("a", "t", "o1"), ("b", "t", "o2")], "event_type string, topic string, order_id string")
    view = MetricView(df, {"event_type": "event_type", "topic": "topic"}, {"events": "count(1)", "orders": "count(DISTINCT order_id)"})
    rows = {(r["event_type"], r["topic"], r["all_event_type"], r["all_topic"]): (r["events"], r["orders"]) for r in view.cube(["event_type", "topic"]).collect()}
    assert rows[("a", None, False, False)] == (1, 1)
    assert rows[(None, None, True, True)] == (3, 2)
    assert rows[("a", None, False, True)] == (2, 1)
    assert rows[(None, "t", True, False)] == (2, 2)


def test_a_filter_keeps_a_metrics_groups(spark):
    rows = spark.createDataFrame([("north", 1), ("NORTH", 2), ("south", 4)], "region string, n int")
    view = MetricView(rows, {"region": "upper(region)"}, {"total": F.sum("n")})
    found = {tuple(r) for r in view.query(["region"], where="region = 'NORTH'").collect()}
    assert found == {("NORTH", 3)}


def test_cube_counts_each_combination_apart(spark, capsys):
    rows = spark.createDataFrame([("a", "t", "O1"), ("a", None, "O1"), (None, "t", "O2")], "event_type string, topic string, order_id string")
    view = MetricView(rows, {"event_type": "event_type", "topic": "topic"}, {"orders": "count(DISTINCT order_id)"})
    cube = view.cube(["event_type", "topic"])
    cube.explain()
    # Expanded rows would put the distinct orders of all combinations into the same tasks.
    assert "Expand" not in capsys.readouterr().out
    found = {(r.event_type, r.topic, r.all_event_type, r.all_topic): r.orders for r in cube.collect()}
    pairs = {("a", "t", False, False): 1, ("a", None, False, False): 1, (None, "t", False, False): 1}
    types = {("a", None, False, True): 1, (None, None, False, True): 1}
    topics = {(None, "t", True, False): 2, (None, None, True, False): 1}
    assert found == pairs | types | topics | {(None, None, True, True): 2}
    assert MetricView(rows.limit(0), view.dimensions, view.measures).cube(["topic"]).count() == 0
