"""A hand-made set of order messages in two batches, with the expected results.

All messages are made up for the tests.  Times are on 2024-01-01 UTC; every
message is in partition 0 of its topic.
"""

from __future__ import annotations

import datetime as dt
import json

from tidemark.functions.schemas import ENVELOPE_SCHEMA


def _t(hhmm: str) -> str:
    return f"2024-01-01T{hhmm}:00+00:00"


def _ts(hhmm: str) -> dt.datetime:
    h, m = hhmm.split(":")
    return dt.datetime(2024, 1, 1, int(h), int(m))


def _created(order, region=None, total=None, time="10:00", **extra):
    body = {"event_type": "order.created", "event_time": _t(time), "order_id": order}
    if region is not None:
        body["region"] = region
    if total is not None:
        body["total_amount"] = total
    body.update(extra)
    return json.dumps(body)


def _updated(order, status, time, event_type="order.updated"):
    body = {"event_type": event_type, "event_time": _t(time), "new_status": status}
    if order is not None:
        body["order_id"] = order
    return json.dumps(body)


def _paid(order, method, amount, time):
    return json.dumps(
        {"event_type": "payment.authorized", "event_time": _t(time), "payment_id": f"P-{order}-{time}",
         "order_id": order, "amount": amount, "method": method}
    )


# (batch, topic, offset, key, value, broker time)
MESSAGES = [
    (1, "orders.created", 0, "A", _created("A", "north", 100.10), "10:00"),
    (1, "orders.created", 1, "B", _created("B", "north", 200.20), "10:00"),
    (1, "orders.created", 2, "C", _created("C", "south", 50), "10:00"),
    (1, "orders.created", 3, "D", _created("D"), "10:00"),
    (1, "orders.created", 4, None, "{bad", "10:00"),
    (1, "orders.created", 5, None, None, "10:00"),
    (1, "orders.created", 6, "E", json.dumps({"event_type": "order.created", "order_id": "E"}), "10:00"),
    (1, "orders.created", 7, "F", json.dumps({"event_time": _t("10:00"), "order_id": "F"}), "10:00"),
    (1, "orders.created", 8, "G", json.dumps({"event_type": "order.created", "event_time": "garbage", "order_id": "G"}), "10:00"),
    (1, "orders.updated", 0, "A", _updated("A", "pending", "10:01"), "10:01"),
    (1, "orders.updated", 1, "A", _updated("A", "shipped", "10:05"), "10:05"),
    (1, "orders.updated", 2, "B", _updated("B", "confirmed", "10:02"), "10:02"),
    (1, "payments.authorized", 0, "A", _paid("A", "wallet", 100.10, "10:04"), "10:04"),
    (1, "payments.authorized", 1, "B", _paid("B", "card", 200.20000000000002, "10:04"), "10:04"),
    (2, "orders.updated", 3, "A", _updated("A", "confirmed", "10:03"), "10:10"),
    (2, "orders.updated", 4, "B", _updated("B", "shipped", "10:02"), "10:11"),
    (2, "orders.updated", 5, "A", _updated("A", "shipped", "10:06"), "10:12"),
    (2, "orders.updated", 6, None, _updated(None, "pending", "10:07"), "10:13"),
    (2, "orders.updated", 7, "C", json.dumps({"event_type": "order.cancelled", "event_time": _t("10:09"), "order_id": "C"}), "10:14"),
    (2, "payments.authorized", 2, "A", _paid("A", "wallet", 100.10, "10:08"), "10:15"),
]


def envelope_rows(batches=(1, 2)):
    """Envelope rows (key and value as UTF-8 bytes) of the chosen batches."""
    rows = []
    for batch, topic, offset, key, value, broker in MESSAGES:
        if batch in batches:
            rows.append(
                (
                    None if key is None else bytearray(key.encode()),
                    None if value is None else bytearray(value.encode()),
                    topic,
                    0,
                    offset,
                    _ts(broker),
                )
            )
    return rows


def envelope_frame(spark, batches=(1, 2)):
    return spark.createDataFrame(envelope_rows(batches), ENVELOPE_SCHEMA)


def seq(hhmm: str, offset: int):
    return (_ts(hhmm), offset)


# Expected history after both batches: (order, status, start, end).
HISTORY = [
    ("A", "pending", seq("10:01", 0), seq("10:03", 3)),
    ("A", "confirmed", seq("10:03", 3), seq("10:05", 1)),
    ("A", "shipped", seq("10:05", 1), seq("10:06", 5)),
    ("A", "shipped", seq("10:06", 5), None),
    ("B", "confirmed", seq("10:02", 2), seq("10:02", 4)),
    ("B", "shipped", seq("10:02", 4), None),
]

# Expected history after the first batch only.
HISTORY_FIRST = [
    ("A", "pending", seq("10:01", 0), seq("10:05", 1)),
    ("A", "shipped", seq("10:05", 1), None),
    ("B", "confirmed", seq("10:02", 2), None),
]
