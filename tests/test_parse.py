"""Payload parsing, event-time parsing and the cleaning rules."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidemark.functions.parse import parse_event_time, parse_payload
from tidemark.operators.quality import CLEANING_RULES, failure_counts
from tidemark.operators.refine import parse_messages, refine
from tidemark.functions.parse import decode_envelope
from fixture_messages import envelope_frame


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return {r["i"]: r["p"] for r in df.select("i", parse_payload(F.col("v")).alias("p")).collect()}


def test_payload_parse_is_lenient(spark):
    # Made-up payloads covering malformed and mistyped input.
    out = _parse(
        spark,
        [
            None,
            "",
            "{bad",
            "null",
            '[{"event_type": "x"}]',
            '{"event_type": "a", "amount": "12.5", "order_id": 7}',
            '{"amount": 12}',
            '{"event_type": "x", "amount": NaN}',
            "{'event_type': 'sq'}",
            '{"Event_Type": "a", "event_type": "b"}',
            '{"event_type": "a", "event_type": "c"}',
            '{"event_type": ""}',
            '{"event_type": "t", "items": [{"product_id": "p", "name": ',
            '{"event_type": "x", "items": [{"product_id": 5, "price": "bad"}]}',
            '{"event_type": "x", "note": "' + "z" * 5000 + '"}',
        ],
    )
    for i in (0, 1, 2, 3, 4, 12):
        assert out[i] is None or all(v is None for v in out[i].asDict().values()), i
    assert out[5]["event_type"] == "a" and out[5]["amount"] is None and out[5]["order_id"] == "7"
    assert out[6]["amount"] == 12.0
    assert math.isnan(out[7]["amount"]) and out[7]["event_type"] == "x"
    assert out[8]["event_type"] == "sq"
    assert out[9]["event_type"] == "b"
    assert out[10]["event_type"] == "c"
    assert out[11]["event_type"] == ""
    assert out[13]["items"][0]["product_id"] == "5" and out[13]["items"][0]["price"] is None
    assert out[14]["event_type"] == "x"


def test_event_time_rules(spark):
    texts = [
        "2024-01-01T12:00:00+02:00",
        "2024-01-01T10:00:00Z",
        "2024-01-01T10:00:00.123456789Z",
        "2024-01-01T10:00:00",
        "2024-01-01",
        "2024",
        "garbage",
        "",
        "1704103200",
        "2024-01",
        "2024-01-01 10:00:00",
        "2024-01-01T25:00:00Z",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    ten = dt.datetime(2024, 1, 1, 10, 0, 0)
    assert got[0] == ten and got[1] == ten
    assert got[2] == dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got[3] == ten
    assert got[4] == dt.datetime(2024, 1, 1) and got[5] == dt.datetime(2024, 1, 1)
    assert all(g is None for g in got[6:])


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros(parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_rules_drop_and_count(spark):
    bronze = decode_envelope(envelope_frame(spark, batches=(1,)))
    silver = refine(bronze)
    assert silver.count() == 9
    counts = {r["rule_name"]: (r["failed"], r["checked"]) for r in failure_counts(parse_messages(bronze), CLEANING_RULES).collect()}
    assert counts["valid_event_type"] == (3, 14)
    assert counts["valid_event_time"] == (4, 14)
    assert counts["all_rules"] == (5, 14)


def test_unknown_types_and_null_ids_reach_silver(spark):
    silver = refine(decode_envelope(envelope_frame(spark)))
    types = {r[0]: r[1] for r in silver.groupBy("event_type").count().collect()}
    assert types == {"order.created": 4, "order.updated": 7, "payment.authorized": 3, "order.cancelled": 1}
    assert silver.where(F.col("order_id").isNull()).count() == 1


def test_payload_parsed_once_and_filters_pushed(spark, data_dir):
    from tidemark.plans import reports

    df = reports.orders_by_region(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One plan node parses the payload; the filters sit above it, not copies below it.
    assert len([line for line in plan.splitlines() if "from_json(" in line]) == 1
    assert "PushedFilters: [In(topic," in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_with_a_line_end_is_no_time(spark):
    times = spark.createDataFrame([("2026-03-02T10:00:00Z\n",), ("2026-03-02\n",), ("2026\n",)], "t string")
    assert all(r[0] is None for r in times.select(parse_event_time(F.col("t"))).collect())
