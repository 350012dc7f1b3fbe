"""Alerts on unpaid orders: any batching of random events ends in the alerts of one look at all events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tidemark.streaming import alerts, flows

START = datetime(2026, 3, 1)
EVENTS = "order_id string, event_type string, event_time timestamp"


def at(hour):
    return START + timedelta(hours=hour)


def expected(events):
    """The alerts by a plain loop over all events."""
    clock, found = max(t for *_, t in events), set()
    for order in {o for o, *_ in events if o is not None}:
        times = lambda kind: sorted(t for o, k, t in events if (o, k) == (order, kind))
        if times("order.created"):
            created = times("order.created")[0]
            due, paid = created + timedelta(hours=24), times("payment.authorized")
            if due <= clock and not any(t <= due for t in paid):
                found.add((order, created, due, paid[0] if paid else None))
    return found


def standing(layout):
    return {tuple(r) for r in alerts.read_alerts(layout).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batching_and_retry_gives_the_same_alerts(spark, scratch, seed):
    draw = random.Random(seed)
    kinds = ["order.created", "payment.authorized", "order.updated"]
    order = lambda: draw.choice([None, "hot", *map(str, range(25))])
    events = [(order(), draw.choice(kinds), at(draw.randint(0, 90))) for _ in range(90)]
    layout, first = flows.Layout(spark, scratch), 0
    fold = alerts.alert_folder(spark, layout, merge_after=2)
    for batch, size in enumerate([20, 1, 40, 0, 29]):
        rows = spark.createDataFrame(events[first : first + size], EVENTS)
        first += size
        fold(rows, batch)
        fold(rows, batch)
        assert standing(layout) == expected(events[:first])


def test_alerts_are_raised_changed_and_withdrawn_once(spark, scratch):
    layout = flows.Layout(spark, scratch)
    fold = alerts.alert_folder(spark, layout)
    batches = [
        [("a", "order.created", at(0)), ("b", "order.created", at(1))],
        [(None, "order.updated", at(26))],
        [("a", "payment.authorized", at(30)), ("b", "payment.authorized", at(25))],
        [("c", "order.updated", at(80))],
    ]
    for number, rows in enumerate(batches):
        fold(spark.createDataFrame(rows, EVENTS), number)
    log = sorted((r.batch_id, r.order_id, r.action) for r in alerts.read_log(layout).collect())
    assert log == [(1, "a", "raised"), (1, "b", "raised"), (2, "a", "changed"), (2, "b", "withdrawn")]
    assert standing(layout) == {("a", at(0), at(24), at(30))}
