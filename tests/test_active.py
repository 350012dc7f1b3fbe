"""Distinct customers and orders from stored bitmaps, over several updates."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from tidemark.functions.schemas import ENVELOPE_SCHEMA
from tidemark.sources.topics import TopicSource
from tidemark.streaming import active, flows


def test_counts_equal_plain_sets_however_events_arrive(spark, scratch):
    layout, source = flows.Layout(spark, f"{scratch}/tables"), TopicSource(path=f"{scratch}/topics")
    draw, start = random.Random(2), dt.datetime(2026, 3, 1, 22)
    # Made-up orders: few customers, some without a region, a customer or an order id.
    events = [
        (start + dt.timedelta(hours=draw.randrange(300)), draw.choice(["EU", "eu", None]), draw.choice([None, *"abcdefgh"]), draw.choice([None, *range(60)]))
        for _ in range(120)
    ]
    events += events[:20]
    customers, orders = defaultdict(set), defaultdict(set)
    for part in range(3):
        rows = []
        for offset, (time, region, customer, order) in list(enumerate(events))[part::3]:
            order = None if order is None else f"O{order}"
            event = {"event_type": "order.created", "event_time": f"{time.isoformat()}Z", "region": region, "customer_id": customer, "order_id": order}
            rows.append((b"k", json.dumps(event).encode(), "orders.created", 0, offset, time))
            if customer is None:
                continue
            day = time.date()
            for period in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("all", None)):
                for scope in ((False, region), (True, None)):
                    customers[*period, *scope].add(customer)
                    orders[*period, *scope] |= {order} - {None}
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(source.path)
        flows.start_raw_ingest(spark, source, layout)
        flows.start_silver_refine(spark, layout)
        found = {tuple(r)[:4]: tuple(r)[4:] for r in active.run_active_customers(spark, layout).collect()}
        assert found == {key: (len(ids), len(orders[key])) for key, ids in customers.items()}
