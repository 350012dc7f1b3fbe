"""Physical plans: no window over a whole order, shuffles only where needed."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.history import build_history
from tidemark.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_windows_run_per_range(spark):
    rows = [("A", "x", dt.datetime(2026, 3, 2, 0, i), "orders.updated", 0, i) for i in range(30)]
    df = spark.createDataFrame(rows, "order_id string, new_status string, event_time timestamp, topic string, partition int, offset long")
    plan = _plan(build_history(df, ranges=5))
    windows = [line for line in plan.splitlines() if "Window [lead(" in line]
    assert windows and all("_range" in w and "order_id" not in w.rpartition("], [")[0].rpartition("[")[2] for w in windows)


def test_flagship_shuffles_twice_and_prunes_columns(spark, data_dir):
    plan = _plan(reports.orders_by_region(spark, f"{data_dir}/sf0.01"))
    assert plan.count("Exchange ") == 2
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_order_facts_groups_once_per_order(spark, data_dir):
    plan = _plan(reports.order_facts(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
