"""Status history: rebuild, incremental folding, late updates and hot orders."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.parse import decode_envelope
from tidemark.operators.history import (
    build_history,
    change_feed,
    changed_versions,
    current_order_status,
    hot_order_cuts,
    status_as_of,
    status_update_stream,
)
from tidemark.operators.refine import refine
from tidemark.operators.status import status_at_payments
from tidemark.streaming import flows
from fixture_messages import HISTORY, HISTORY_FIRST, envelope_frame

UPDATE_SCHEMA = "order_id string, new_status string, event_time timestamp, topic string, partition int, offset long"


def _rows(history):
    out = []
    for r in history.collect():
        end = None if r["__END_AT"] is None else (r["__END_AT"]["event_time"], r["__END_AT"]["offset"])
        out.append((r["order_id"], r["new_status"], (r["__START_AT"]["event_time"], r["__START_AT"]["offset"]), end))
    return sorted(out, key=repr)


def _updates(spark, batches):
    return status_update_stream(refine(decode_envelope(envelope_frame(spark, batches))))


def test_build_matches_hand_fixture(spark):
    assert _rows(build_history(_updates(spark, (1,)))) == sorted(HISTORY_FIRST, key=repr)
    assert _rows(build_history(_updates(spark, (1, 2)))) == sorted(HISTORY, key=repr)


def _folded(spark, batches):
    """The stored history after the pipeline's history fold has taken in ``batches`` one by one."""
    layout = flows.Layout(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    fold = flows.history_folder(spark, layout)
    for batch_id, batch in enumerate(batches):
        fold(batch, batch_id)
    return layout.read_history()


def test_fold_reopens_closed_versions(spark):
    assert _rows(_folded(spark, [_updates(spark, (1,)), _updates(spark, (2,))])) == sorted(HISTORY, key=repr)


def test_fold_of_replayed_batch_changes_nothing(spark):
    again = _folded(spark, [_updates(spark, (1, 2)), _updates(spark, (2,))])
    assert _rows(again) == sorted(HISTORY, key=repr)


def test_fold_in_reverse_order(spark):
    assert _rows(_folded(spark, [_updates(spark, (2,)), _updates(spark, (1,))])) == sorted(HISTORY, key=repr)


def test_current_status_and_as_of(spark):
    h = build_history(_updates(spark, (1, 2)))
    current = {r["order_id"]: r["new_status"] for r in current_order_status(h).collect()}
    assert current == {"A": "shipped", "B": "shipped"}
    at = {r["order_id"]: r["new_status"] for r in status_as_of(h, "2024-01-01T10:04:00Z").collect()}
    assert at == {"A": "confirmed", "B": "shipped"}


def test_change_feed_turns_old_into_new(spark):
    old = build_history(_updates(spark, (1,)))
    new = build_history(_updates(spark, (1, 2)))
    feed = change_feed(old, new).collect()
    kinds = sorted((r["change_type"], r["order_id"], r["__START_AT"]["offset"]) for r in feed)
    assert ("update_preimage", "A", 0) in kinds and ("update_postimage", "A", 0) in kinds
    assert ("insert", "A", 3) in kinds and ("insert", "B", 4) in kinds
    assert not [k for k in kinds if k[0] == "delete"]
    # Applying the feed to the old rows gives the new rows.
    keep = {(r["order_id"], r["__START_AT"]) : r for r in old.collect()}
    for r in feed:
        k = (r["order_id"], r["__START_AT"])
        if r["change_type"] in ("delete", "update_preimage"):
            keep.pop(k, None)
    for r in feed:
        if r["change_type"] in ("insert", "update_postimage"):
            keep[(r["order_id"], r["__START_AT"])] = r
    assert sorted((k[0], k[1]["offset"], v["__END_AT"]) for k, v in keep.items()) == sorted(
        (r["order_id"], r["__START_AT"]["offset"], r["__END_AT"]) for r in new.collect()
    )


def _random_updates(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        order = "HOT" if rnd.random() < 0.4 else f"O{rnd.randrange(12)}"
        when = base + dt.timedelta(minutes=rnd.randrange(200))
        status = rnd.choice(["pending", "confirmed", "shipped", None, "Shipped "])
        rows.append((order, status, when, "orders.updated", rnd.randrange(3), i))
    # Exact copies and repeated sequences on another partition.
    rows += rows[: n // 10]
    rows += [(o, s, t, tp, p + 1, off) for (o, s, t, tp, p, off) in rows[: n // 20]]
    return rows


def _brute_force(rows):
    best = {}
    for o, s, t, tp, p, off in rows:
        k = (o, t, off)
        if k not in best or (p, tp, s or "") > (best[k][4], best[k][3], best[k][1] or ""):
            best[k] = (o, s, t, tp, p, off)
    by_order = {}
    for v in best.values():
        by_order.setdefault(v[0], []).append(v)
    out = []
    for o, vs in by_order.items():
        vs.sort(key=lambda v: (v[2], v[5]))
        for i, v in enumerate(vs):
            end = (vs[i + 1][2], vs[i + 1][5]) if i + 1 < len(vs) else None
            out.append((o, v[1], (v[2], v[5]), end))
    return sorted(out, key=repr)


def test_any_number_of_ranges_matches_brute_force(spark):
    rows = _random_updates(7, 600)
    df = spark.createDataFrame(rows, UPDATE_SCHEMA)
    expected = _brute_force(rows)
    for ranges in (None, 1, 40):
        assert _rows(build_history(df, ranges=ranges)) == expected


def test_updates_of_one_order_at_one_instant_are_spread(spark):
    when = dt.datetime(2026, 3, 2)
    rows = [("HOT", "x", when, "orders.updated", 0, i) for i in range(9000)] + [(f"O{i}", "x", when, "orders.updated", 0, i) for i in range(1000)]
    history = build_history(spark.createDataFrame(rows, UPDATE_SCHEMA), ranges=10)
    assert _rows(history) == _brute_force(rows)
    stored = [f for f in history.inputFiles() if f.endswith(".parquet")]
    sizes = [r["count"] for r in spark.read.parquet(*stored).groupBy("_range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2000


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), cuts=st.lists(st.floats(0.05, 0.95), min_size=1, max_size=3))
def test_any_batching_gives_the_rebuild(spark, seed, cuts):
    rows = _random_updates(seed, 120)
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    bounds = sorted({int(c * len(rows)) for c in cuts})
    pieces = [rows[a:b] for a, b in zip([0] + bounds, bounds + [len(rows)])]
    history = _folded(spark, [spark.createDataFrame(piece, UPDATE_SCHEMA) for piece in pieces])
    assert _rows(history) == _brute_force(rows)
    opens = {}
    for o, _, _, end in _rows(history):
        opens[o] = opens.get(o, 0) + (end is None)
    assert set(opens.values()) == {1}


def test_changes_do_not_depend_on_chunks_of_a_hot_order(spark):
    rows = _random_updates(3, 400)
    first, second = (spark.createDataFrame(some, UPDATE_SCHEMA) for some in (rows[:250], rows[250:]))
    cuts, looked_at = hot_order_cuts([first, second], one_in=1, per_chunk=20)
    assert len(cuts["HOT"]) > 3 and looked_at == len({(r[0], r[2], r[5]) for r in rows})
    old = changed_versions(None, first, cuts=hot_order_cuts([first], one_in=1, per_chunk=20)[0], pieces=2)
    assert _rows(old) == _brute_force(rows[:250])
    changes = changed_versions(old, second, cuts=cuts, pieces=2)
    replaced = {row[0::2][:2]: row for row in _rows(old)}
    known = set(replaced)
    replaced.update({row[0::2][:2]: row for row in _rows(changes)})
    assert sorted(replaced.values(), key=repr) == _brute_force(rows)
    start = lambda r: (r.order_id, (r["__START_AT"].event_time, r["__START_AT"].offset))
    assert all((r.was is not None) == (start(r) in known) for r in changes.collect())


def test_updates_are_shuffled_once_before_they_are_sorted(spark, monkeypatch, capsys):
    frames = []
    monkeypatch.setattr("tidemark.operators.history.materialize", lambda rows, job: frames.append(rows) or rows)
    at = dt.datetime(2026, 3, 2)
    rows = [("A", "x", at, "t", 0, 1), ("A", "y", at, "t", 1, 1), ("A", "y", at, "t", 1, 1), ("A", None, at, "t", 0, 2)]
    history = build_history(spark.createDataFrame(rows, UPDATE_SCHEMA))
    frames[0].explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    versions = [(r.new_status, r.partition, r.offset, r["__END_AT"] and r["__END_AT"].offset) for r in history.orderBy("offset").collect()]
    assert versions == [("y", 1, 1, 2), (None, 0, 2, None)]


def test_null_keys_are_left_out(spark):
    rows = [("A", "x", dt.datetime(2026, 3, 2), "orders.updated", 0, 1), (None, "y", dt.datetime(2026, 3, 2), "orders.updated", 0, 2)]
    h = build_history(spark.createDataFrame(rows, UPDATE_SCHEMA))
    assert h.count() == 1 and h.where(F.col("order_id").isNull()).count() == 0


def _brute_overtaken(rows):
    best = {}
    for o, s, t, tp, p, off, k in rows:
        key = (o, t, off)
        if key not in best or (p, tp, s or "", k) > (best[key][4], best[key][3], best[key][1] or "", best[key][6]):
            best[key] = (o, s, t, tp, p, off, k)
    out = []
    for u in best.values():
        later = [v for v in best.values() if v[0] == u[0] and (v[2], v[5]) > (u[2], u[5]) and v[6] < u[6]]
        if later:
            lag = (u[6] - min(v[6] for v in later)).total_seconds()
            out.append((u[0], u[3], u[4], u[5], len(later), round(lag, 6)))
    return sorted(out)


def test_overtaken_updates_match_brute_force_with_hot_order(spark):
    from tidemark.operators.overtaking import overtaken_updates

    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for r in _random_updates(5, 400):
        rows.append(r + (r[2] + dt.timedelta(minutes=rnd.randrange(-30, 120)),))
    schema = UPDATE_SCHEMA + ", kafka_timestamp timestamp"
    df = spark.createDataFrame(rows, schema)
    expected = _brute_overtaken(rows)
    for per_chunk in (500_000, 16):
        got = sorted(
            (r["order_id"], r["topic"], r["partition"], r["offset"], r["overtaken_by"], round(r["lag_seconds"], 6))
            for r in overtaken_updates(df, rows_per_chunk=per_chunk).collect()
        )
        assert got == expected
    assert base


def test_ranking_a_hot_order_reads_each_update_once(spark, capsys):
    from tidemark.operators.overtaking import _ranked, collapse_with_broker_time

    at = dt.datetime(2026, 3, 2)
    updates = spark.createDataFrame([("A", "x", at, "t", 0, 1, at)], UPDATE_SCHEMA + ", kafka_timestamp timestamp")
    _ranked(collapse_with_broker_time(updates), "order_id", 500_000).explain()
    plan = capsys.readouterr().out.lower()
    # A frame from the next row to the last is read again for every row of the order.
    assert "rowframe, unboundedpreceding$(), -1" in plan and "rowframe, 1, unboundedfollowing" not in plan


def test_statuses_at_payment_do_not_depend_on_chunks(spark):
    moment = lambda minute: dt.datetime(2024, 1, 1, 10, minute)
    changes = [("A", f"s{m}", moment(m), "t", 0, m) for m in (10, 20, 20, 30, 40)] + [("B", None, moment(5), "t", 0, 99)]
    history = build_history(spark.createDataFrame(changes, UPDATE_SCHEMA))
    times = [("A", m) for m in (1, 10, 25, 35, 36, 37, 38, 59)] + [("B", 6), ("C", 6), (None, 6)]
    paid = [(o, moment(m), "p", 0, i, f"P{i}", 1.0) for i, (o, m) in enumerate(times)]
    payments = spark.createDataFrame(
        paid, "order_id string, event_time timestamp, topic string, partition int, offset long, payment_id string, payment_amount double"
    )
    expected = [(False, None), (True, "s10"), (True, "s20"), *[(True, "s30")] * 4, (True, "s40"), (True, None), (False, None), (False, None)]
    for rows_per_chunk in (2, 1000):
        found = status_at_payments(payments, history, rows_per_chunk).orderBy("offset").collect()
        assert [(r.has_status, r.new_status) for r in found] == expected


def test_a_first_fold_looks_for_successors_only(spark, capsys):
    first = changed_versions(None, spark.createDataFrame(_random_updates(5, 60), UPDATE_SCHEMA))
    first.explain()
    plan = capsys.readouterr().out
    assert "lead(" in plan and "last(" not in plan
