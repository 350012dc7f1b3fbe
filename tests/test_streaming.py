"""The streaming flows end to end on the hand-made messages, in two batches."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions.schemas import ENVELOPE_SCHEMA, extend_payload_schema
from tidemark.operators.history import status_update_stream
from tidemark.sources import storage
from tidemark.sources.topics import TopicSource
from tidemark.streaming import flows, stateful
from fixture_messages import HISTORY, HISTORY_FIRST, envelope_frame
from test_history import _rows


def _drop_batch(spark, folder, batch):
    envelope_frame(spark, (batch,)).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def pipeline(spark, scratch):
    topics = f"{scratch}/topics"
    _drop_batch(spark, topics, 1)
    layout = flows.Layout(spark, f"{scratch}/tables")
    return TopicSource(path=topics), layout, topics


def _counts(df):
    return {r["dataset"]: r["row_count"] for r in df.collect()}


def test_two_updates_equal_expected_and_rerun_adds_nothing(spark, pipeline):
    source, layout, topics = pipeline
    first = _counts(flows.run_update(spark, source, layout))
    assert first[flows.RAW] == 14 and first[flows.SILVER] == 9 and first[flows.HISTORY] == 3
    assert _rows(layout.read_history()) == sorted(HISTORY_FIRST, key=repr)
    _drop_batch(spark, topics, 2)
    second = _counts(flows.run_update(spark, source, layout))
    assert second[flows.RAW] == 20 and second[flows.SILVER] == 15 and second[flows.HISTORY] == 6
    assert _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert _counts(flows.run_update(spark, source, layout)) == second
    rejected = layout.read_quarantine().collect()
    assert len(rejected) == 5
    assert {tuple(r["failed_rules"]) for r in rejected} == {
        ("valid_event_type", "valid_event_time"), ("valid_event_time",), ("valid_event_type",)
    }
    failures = layout.read_rule_failures()
    by_rule = {r["rule_name"]: r["f"] for r in failures.groupBy("rule_name").agg(F.sum("failed").alias("f")).collect()}
    assert by_rule == {"valid_event_type": 3, "valid_event_time": 4, "all_rules": 5}


def test_copies_of_an_offset_land_once(spark, pipeline):
    source, layout, topics = pipeline
    _drop_batch(spark, topics, 1)
    flows.start_raw_ingest(spark, source, layout)
    assert layout.read_raw().count() == 14


def test_order_fact_table_is_written(spark, pipeline):
    source, layout, topics = pipeline
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    facts = {r["order_id"]: r for r in flows.refresh_order_facts(spark, layout).collect()}
    assert set(facts) == {"A", "B", "C", "D"}
    assert facts["A"]["current_status"] == "shipped" and facts["A"]["payments"] == 2 and facts["A"]["updates"] == 4
    assert facts["C"]["current_status"] is None and facts["D"]["region"] is None


def test_copies_arriving_in_a_later_run_land_once(spark, pipeline):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    _drop_batch(spark, topics, 1)
    counts = _counts(flows.run_update(spark, source, layout))
    assert counts[flows.RAW] == 14 and counts[flows.SILVER] == 9 and counts[flows.HISTORY] == 3


def test_full_refresh_rebuilds_and_protects_raw(spark, pipeline):
    source, layout, topics = pipeline
    _drop_batch(spark, topics, 2)
    before = _counts(flows.run_update(spark, source, layout))
    raw_before = sorted(layout.read_raw().drop("ingested_at").collect(), key=repr)
    with pytest.raises(flows.ProtectedTableError):
        flows.full_refresh(spark, layout, [flows.RAW, flows.SILVER])
    after = _counts(flows.full_refresh(spark, layout))
    assert after == {k: v for k, v in before.items() if k != flows.RAW}
    assert sorted(layout.read_raw().drop("ingested_at").collect(), key=repr) == raw_before
    assert _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert _counts(flows.full_refresh(spark, layout)) == after


def test_compaction_keeps_rows_and_checkpoints(spark, pipeline):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    before = sorted(layout.read_raw().collect(), key=repr)
    flows.compact_raw(spark, layout)
    assert sorted(layout.read_raw().collect(), key=repr) == before
    _drop_batch(spark, topics, 2)
    counts = _counts(flows.run_update(spark, source, layout))
    assert counts[flows.RAW] == 20 and counts[flows.SILVER] == 15
    assert _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert layout.read_quarantine().count() == 5
    again = _counts(flows.full_refresh(spark, layout))
    assert again == {k: v for k, v in counts.items() if k != flows.RAW}
    assert layout.read_quarantine().count() == 5


def test_schema_extension_backfills(spark, scratch):
    topics = f"{scratch}/topics"
    # A made-up creation event carrying the two newer producer fields.
    row = spark.createDataFrame(
        [(bytearray(b"X"), bytearray(b'{"event_type": "order.created", "event_time": "2024-01-01T10:00:00Z", "order_id": "X", "currency": "EUR", "channel": " App"}'), "orders.created", 0, 0, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    row.write.parquet(topics)
    layout = flows.Layout(spark, f"{scratch}/tables")
    flows.run_update(spark, TopicSource(path=topics), layout)
    wider = extend_payload_schema()
    flows.full_refresh(spark, layout, [flows.SILVER], payload=wider)
    got = layout.read_silver().select("currency", "channel").collect()
    assert [tuple(r) for r in got] == [("EUR", " App")]
    row.withColumn("offset", F.lit(1).cast("long")).write.mode("append").parquet(topics)
    flows.run_update(spark, TopicSource(path=topics), layout)
    got = layout.read_silver().select("currency", "channel").collect()
    assert [tuple(r) for r in got] == [("EUR", " App")] * 2


def test_stateful_views_match_batch(spark, pipeline):
    source, layout, topics = pipeline
    flows.start_raw_ingest(spark, source, layout)
    flows.start_silver_refine(spark, layout)
    stateful.run_orders_by_region(spark, layout)
    stateful.run_payment_dedup(spark, layout)
    _drop_batch(spark, topics, 2)
    flows.start_raw_ingest(spark, source, layout)
    flows.start_silver_refine(spark, layout)
    regions = {r["region"]: (r["order_count"], r["total_revenue"]) for r in stateful.run_orders_by_region(spark, layout).collect()}
    assert regions == {"north": (2, 300.3), "south": (1, 50.0), None: (1, None)}
    pays = stateful.run_payment_dedup(spark, layout).collect()
    assert len(pays) == 3 and len({r["payment_id"] for r in pays}) == 3


def test_continuous_run_equals_triggered(spark, pipeline):
    source, layout, topics = pipeline
    _drop_batch(spark, topics, 2)
    silver = stateful.run_continuous(spark, source, layout)
    assert silver.count() == 15
    assert silver.select("topic", "partition", "offset").distinct().count() == 15


def test_always_on_update_follows_new_messages_and_resumes(spark, pipeline):
    source, layout, topics = pipeline
    every = {"processingTime": "1 second"}
    flows.start_update(spark, source, layout, every).stop()
    update = flows.start_update(spark, source, layout, every)
    update.drain()
    first = _counts(flows.dataset_counts(spark, layout))
    _drop_batch(spark, topics, 2)
    update.drain()
    update.stop()
    totals = flows.dataset_totals(spark, layout).collect()
    assert first[flows.SILVER] == 9 and _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert {r["dataset"]: r["events"] for r in totals}[flows.GOLD_EVENTS] == 15
    flows.run_update(spark, source, layout)
    assert flows.dataset_totals(spark, layout).collect() == totals


def test_a_failing_flow_stops_the_others_and_is_reported(spark, pipeline, monkeypatch):
    source, layout, topics = pipeline

    def broken(*args):
        raise ValueError("no aggregates today")

    monkeypatch.setattr(flows.agg, "event_totals", broken)
    update = flows.start_update(spark, source, layout, {"processingTime": "1 second"})
    with pytest.raises(Exception, match="no aggregates today"):
        update.wait(0.5)
    assert not any(flow.isActive for flow in update.flows)


def test_windowed_counts_bounded_by_events(spark, pipeline):
    source, layout, topics = pipeline
    _drop_batch(spark, topics, 2)
    flows.start_raw_ingest(spark, source, layout)
    flows.start_silver_refine(spark, layout)
    rows = stateful.run_windowed_counts(spark, layout).collect()
    got = {(r["window_start"], r["region"]): r["order_count"] for r in rows}
    assert sum(got.values()) == 4
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 600 for r in rows)


def test_final_windows_are_written_once_and_open_ones_kept_apart(spark, scratch):
    layout, source = flows.Layout(spark, f"{scratch}/tables"), TopicSource(path=f"{scratch}/topics")
    moment = lambda minute: datetime(2026, 3, 2, 10 + minute // 60, minute % 60)
    final, offset = {}, 0
    # Made-up orders by minute; the one at minute 3 of the last delivery comes too late.
    for minutes, finished in (([1, 2, 15], 0), ([4, 50, 95], 2), ([80, 200], 5), ([3, 201], 5)):
        rows = []
        for minute in minutes:
            event = {"event_type": "order.created", "event_time": f"{moment(minute).isoformat()}Z", "order_id": f"O{offset}", "region": None}
            rows.append((b"k", json.dumps(event).encode(), "orders.created", 0, offset, moment(minute)))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(source.path)
        flows.start_raw_ingest(spark, source, layout)
        flows.start_silver_refine(spark, layout)
        rows = stateful.run_windowed_counts(spark, layout).collect()
        assert len({r.window_start for r in rows}) == len(rows)
        now = {r.window_start: r.order_count for r in rows if r.is_final}
        assert final.items() <= now.items() and len(now) == finished
        final = now
    assert final[moment(0)] == 3 and sum(r.order_count for r in rows) == offset - 1


@pytest.mark.parametrize("view", [stateful.run_orders_by_region, stateful.run_payment_dedup, stateful.run_windowed_counts])
def test_views_go_on_after_a_stop_between_writing_and_committing(spark, pipeline, view):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    view(spark, layout)
    (flow,) = [c for c in storage.children(spark, f"{layout.root}/_checkpoints") if "stream" in c or "windowed" in c]
    commits = f"{layout.root}/_checkpoints/{flow}/gen=0000/commits"
    # The commit of the last batch is put aside, as if the run had stopped just before it.
    last = max(int(c) for c in storage.children(spark, commits) if c.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.replace(f"{commits}/{name}", f"{layout.root}/stopped-{name.strip('.')}")
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    resumed = sorted(map(str, view(spark, layout).collect()))
    fresh = flows.Layout(spark, f"{layout.root}-fresh")
    flows.run_update(spark, source, fresh)
    assert resumed == sorted(map(str, view(spark, fresh).collect()))


def test_updates_and_views_go_on_after_silver_is_rebuilt(spark, pipeline):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    stateful.run_orders_by_region(spark, layout)
    flows.full_refresh(spark, layout, [flows.SILVER])
    _drop_batch(spark, topics, 2)
    counts = _counts(flows.run_update(spark, source, layout))
    assert counts[flows.SILVER] == 15 and _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert sum(r["order_count"] for r in stateful.run_orders_by_region(spark, layout).collect()) == 4


def test_a_stopped_compaction_or_refresh_changes_nothing(spark, pipeline, monkeypatch):
    source, layout, topics = pipeline
    before = _counts(flows.run_update(spark, source, layout))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_marker", stop)
        with pytest.raises(RuntimeError):
            flows.compact_raw(spark, layout)
    with monkeypatch.context() as patched:
        patched.setitem(flows.FILLED_BY, flows.HISTORY, stop)
        with pytest.raises(RuntimeError):
            flows.full_refresh(spark, layout)
    assert _counts(flows.dataset_counts(spark, layout)) == before
    assert flows.compact_raw(spark, layout) == 1 and flows.compact_raw(spark, layout) == 0
    _drop_batch(spark, topics, 2)
    assert _counts(flows.run_update(spark, source, layout))[flows.RAW] == 20


def test_every_raw_row_is_counted_once(spark, pipeline):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    flows.full_refresh(spark, layout)
    checked = layout.read_rule_failures().where("rule_name = 'all_rules'").agg(F.sum("checked")).first()[0]
    assert checked == layout.read_raw().count() == 20


def test_the_history_fold_reads_a_batch_twice(spark, pipeline):
    source, layout, _ = pipeline
    flows.run_update(spark, source, layout)
    updates, read = status_update_stream(layout.read_silver()), spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    fresh = flows.Layout(spark, f"{layout.root}-fresh")
    flows.history_folder(spark, fresh)(updates.mapInPandas(counted, updates.schema), 0)
    assert 0 < read.value <= 2 * updates.count()
    assert _rows(fresh.read_history()) == _rows(layout.read_history())


def test_history_batches_hold_only_changes(spark, pipeline):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    base = f"{layout.gen_path(flows.HISTORY)}/changes"
    versions = storage.complete_versions(spark, base)
    assert len(versions) == 2
    again = status_update_stream(layout.read_silver())
    flows.history_folder(spark, layout)(again, max(versions) + 1)
    assert spark.read.schema(flows.HISTORY_STORED).parquet(f"{base}/{storage.version_name(max(versions) + 1)}").count() == 0
    flows.merge_history(spark, layout, after=1)
    assert storage.complete_versions(spark, f"{layout.gen_path(flows.HISTORY)}/merged") == [max(versions) + 1]
    assert _rows(layout.read_history()) == sorted(HISTORY, key=repr)


@pytest.mark.parametrize("step", [flows.SILVER, flows.QUARANTINE, flows.HISTORY, flows.GOLD_TOTALS, "switch", "markers"])
def test_a_refresh_stopped_at_any_step_leaves_a_working_pipeline(spark, pipeline, monkeypatch, step):
    source, layout, topics = pipeline
    before = _counts(flows.run_update(spark, source, layout))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        if step == "switch":
            patched.setattr(flows.Layout, "switch", stop)
        elif step == "markers":
            patched.setattr(storage, "write_marker", stop)
        else:
            patched.setitem(flows.FILLED_BY, step, stop)
        with pytest.raises(RuntimeError):
            flows.full_refresh(spark, layout)
    assert _counts(flows.dataset_counts(spark, layout)) == before
    _drop_batch(spark, topics, 2)
    counts = _counts(flows.run_update(spark, source, layout))
    assert counts[flows.SILVER] == 15 and _rows(layout.read_history()) == sorted(HISTORY, key=repr)
    assert _counts(flows.full_refresh(spark, layout)) == {k: v for k, v in counts.items() if k != flows.RAW}
    assert set(layout.current().values()) == {2}


def _gold(layout):
    return {name: sorted(map(tuple, rows.collect()), key=repr) for name, rows in layout.read_gold().items()}


def test_aggregates_take_in_new_rows_only_and_equal_a_recomputation(spark, pipeline, monkeypatch):
    source, layout, topics = pipeline
    flows.run_update(spark, source, layout)
    taken_in, totals = [], flows.agg.event_totals
    monkeypatch.setattr(flows.agg, "event_totals", lambda batch: taken_in.append(batch.count()) or totals(batch))
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    flows.run_update(spark, source, layout)
    assert taken_in == [6]
    silver = layout.read_silver()
    whole = (flows.agg.orders_by_region(silver), flows.agg.payments_by_method(silver), flows.agg.event_counts_by_type(silver))
    expected = dict(zip((flows.GOLD_ORDERS, flows.GOLD_PAYMENTS, flows.GOLD_EVENTS), (sorted(map(tuple, w.collect()), key=repr) for w in whole)))
    assert _gold(layout) == expected
    # A batch that comes again, as after a stop before its commit, counts once.
    last = storage.latest_version(spark, layout.gen_path(flows.GOLD_TOTALS))
    flows.gold_folder(spark, layout)(silver, last)
    assert _gold(layout) == expected
    flows.full_refresh(spark, layout, [flows.GOLD_ORDERS])
    assert _gold(layout) == expected


def test_aggregates_read_only_their_columns(spark, pipeline, monkeypatch):
    source, layout, topics = pipeline
    columns, totals = [], flows.agg.event_totals
    monkeypatch.setattr(flows.agg, "event_totals", lambda batch: columns.append(set(batch.columns)) or totals(batch))
    flows.run_update(spark, source, layout)
    assert columns == [{"event_type", "region", "payment_method", "total_amount", "payment_amount"}]


def test_a_batch_reads_only_the_history_parts_of_its_orders(spark, scratch):
    schema = "order_id string, new_status string, event_time timestamp, topic string, partition int, offset long"
    when = F.timestamp_seconds(F.col("id") + 1_700_000_000)
    many = spark.range(2000).select(
        F.format_string("O%d", F.col("id") % 1000).alias("order_id"), F.lit("x").alias("new_status"), when.alias("event_time"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
    )
    layout = flows.Layout(spark, f"{scratch}/tables")
    fold = flows.history_folder(spark, layout)
    fold(many, 0)
    one = spark.createDataFrame([("O7", "late", None, "t", 0, 5000)], schema).withColumn("event_time", F.timestamp_seconds(F.lit(1_700_000_500)))
    (part,) = [r.part for r in one.select(flows.history_part()).collect()]
    narrow = layout.read_history(parts=[part])
    scans = narrow._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in scans
    assert 0 < narrow.count() < 2000 / 20
    read, history = [], flows.Layout.read_history
    flows.Layout.read_history = lambda self, **asked: read.append(asked) or history(self, **asked)
    try:
        fold(one, 1)
    finally:
        flows.Layout.read_history = history
    assert read[0] == {"before": 1, "parts": [part]}
    assert layout.read_history().count() == 2001
    assert layout.read_history().where("order_id = 'O7'").orderBy("event_time").select("new_status").collect() == [("x",), ("late",), ("x",)]


def test_a_backlog_lands_in_limited_batches_and_resumes(spark, scratch):
    rows = spark.range(100).select(
        F.lit(b"k").alias("key"), F.lit(b"{}").alias("value"), F.lit("orders.created").alias("topic"),
        (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    rows.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(f"{scratch}/topics")
    layout = flows.Layout(spark, f"{scratch}/tables")
    source = TopicSource(path=f"{scratch}/topics", max_offsets_per_trigger=35)
    first = flows.start_raw_ingest(spark, source, layout, {"processingTime": "1 hour"})
    while not first.recentProgress:
        time.sleep(0.2)
    first.stop()
    assert layout.read_raw().count() == 30
    flows.start_raw_ingest(spark, source, layout)
    landed = [r["count"] for r in layout.read_raw().groupBy("ingested_at").count().collect()]
    assert sorted(landed) == [10, 30, 30, 30]


def _envelope(offset, topic, value):
    stamp = datetime(2026, 3, 1, 11, 0, offset)
    return (bytearray(b"A"), bytearray(json.dumps(value).encode()), topic, 5, offset, stamp)


# Made up: messages without a usable type or time, and two that cannot be repaired.
REJECTED = [
    _envelope(0, "orders.updated", {"event_type": "order.updated", "event_time": "1772362800", "order_id": "A", "new_status": "returned"}),
    _envelope(1, "orders.created", {"event_time": "soon", "order_id": "Z", "region": "north", "total_amount": 5.0}),
    _envelope(2, "orders.created", {"event_time": "17723628000", "order_id": None}),
    _envelope(3, "orders.updated", "no object"),
]


@pytest.mark.parametrize("stopped", [False, True])
def test_repaired_messages_join_every_dataset_once(spark, pipeline, monkeypatch, stopped):
    source, layout, topics = pipeline
    spark.createDataFrame(REJECTED, ENVELOPE_SCHEMA).write.mode("append").parquet(topics)
    before = _counts(flows.run_update(spark, source, layout))
    mine = lambda table: {r.offset: r for r in table.where("partition = 5").collect()}
    assert set(mine(layout.read_quarantine())) == {0, 1, 2, 3}
    if stopped:
        with monkeypatch.context() as patch:
            patch.setattr(storage, "publish_folder", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                flows.replay_quarantine(spark, layout)
        assert _counts(flows.run_update(spark, source, layout)) == before
    added = flows.replay_quarantine(spark, layout)
    found = mine(layout.read_replayed())
    assert found[0].event_time == datetime(2026, 3, 1, 11) and (found[0].type_repaired, found[0].time_repaired) == (False, True)
    assert (found[1].event_type, found[1].event_time) == ("order.created", datetime(2026, 3, 1, 11, 0, 1))
    assert set(found) == {0, 1} and set(mine(layout.read_quarantine())) == {2, 3}

    def state():
        current = {r.order_id: r.new_status for r in layout.read_history().where("__END_AT is null").collect()}
        regions = {r.region: r.order_count for r in layout.read_gold()[flows.GOLD_ORDERS].collect()}
        return layout.read_silver().count(), current["A"], regions["north"]

    after = state()
    assert after[0] == before[flows.SILVER] + added and after[1] == "returned"
    assert flows.replay_quarantine(spark, layout) == 0 and state() == after
    flows.full_refresh(spark, layout)
    assert state() == after and set(mine(layout.read_quarantine())) == {2, 3}
    _drop_batch(spark, topics, 2)
    flows.run_update(spark, source, layout)
    assert layout.read_silver().count() == after[0] + 6


def test_quarantine_needs_no_raw_messages(spark, pipeline, monkeypatch):
    source, layout, _ = pipeline
    flows.start_raw_ingest(spark, source, layout)
    flows.start_silver_refine(spark, layout)
    stream_of = flows._stream_of

    def parsed_only(spark, layout, name, *rest):
        assert name != flows.RAW
        return stream_of(spark, layout, name, *rest)

    monkeypatch.setattr(flows, "_stream_of", parsed_only)
    flows.start_quarantine(spark, layout)
    positions = lambda table: {(r.topic, r.partition, r.offset) for r in table.collect()}
    cleaned, rejected = positions(layout.read_silver()), positions(layout.read_quarantine())
    assert len(rejected) == 5 and not cleaned & rejected and cleaned | rejected == positions(layout.read_raw())
    assert "unparsable" not in layout.read_silver().columns
