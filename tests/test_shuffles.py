"""Where rows are shuffled: each once, and before most of them would be held in memory for nothing (made-up samples)."""

import datetime as dt
import re

from fleetcast.operators import ingest
from fleetcast.operators import trace as tr
from fleetcast.streaming.trace_stream import TRACE_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _trace(spark):
    values = (5.0, 6.0, None, 1, 2.0, None, 3.0)
    return spark.createDataFrame([(9, "m_1", 100, *values), (4, "m_1", 100, *values), (5, "m_1", 160, *values), (6, "m_2", 100, *values)], TRACE_SCHEMA)


def _groups_before_shuffle(df) -> bool:
    plan = _plan(df)
    return "Aggregate" in plan[plan.rindex("Exchange"):]


def test_repeated_samples_are_grouped_after_the_shuffle(spark):
    clean = tr.clean_trace(_trace(spark))
    assert not _groups_before_shuffle(clean)
    assert sorted(r.seq for r in clean.collect()) == [4, 5, 6]


def test_positions_read_the_shuffled_trace_again(spark):
    tail = tr.tail(tr.clean_trace(_trace(spark)), 2)
    assert sorted((r.machine_id, r.pos, r.seq) for r in tail.collect()) == [("m_1", 0, 4), ("m_1", 1, 5), ("m_2", 0, 6)]
    assert "ReusedExchange" in _plan(tail)


def test_tasks_hold_equally_many_samples_of_any_trace(spark, monkeypatch):
    monkeypatch.setattr(tr, "TASK_SAMPLES", 5)
    rows = [(i, f"m_{i % 3}", 1800 * i, float(i), *[None] * 6) for i in range(60)]
    raw = spark.createDataFrame(rows, TRACE_SCHEMA)
    tail = tr.tail(tr.clean_trace(raw), 10)
    filled = tr.interpolate_trace(tail, tr.task_count(raw))
    # One shuffle by hour for cleaning and numbering, one by machine for filling.
    assert re.search(r"hashpartitioning\(machine_id#\d+, hour#\d+L, 12\)", _plan(tail))
    assert re.search(r"hashpartitioning\(machine_id#\d+, 12\)", _plan(filled))
    assert sorted((r.machine_id, r.pos, r.seq) for r in filled.collect()) == [(f"m_{m}", pos, 30 + 3 * pos + m) for m in range(3) for pos in range(10)]


def test_reported_duplicates_are_grouped_after_the_shuffle(spark):
    time = dt.datetime(2026, 11, 2, 10, 0)
    cpu = spark.createDataFrame([(time, "h-1", "10"), (time, "h-1", "10"), (time, "h-2", "1"), (time, "h-2", "2"), (time, "h-3", "3")],
                                "datetime timestamp_ntz, host_name string, mean_cpu_usage string")
    found = ingest.duplicate_samples({"cpu_usage": cpu})
    assert not _groups_before_shuffle(found)
    assert sorted((r.host_name, r.kind) for r in found.collect()) == [("h-1", "repeat"), ("h-2", "conflict")]


def test_a_time_axis_needs_no_values_in_its_shuffle(spark):
    nan = float("nan")
    values = [(1.0, 2.0, None, 3, 4.0, None, 5.0), (1.0, None, 2.0, 3, 4.0, None, 5.0), (1.0, None, 2.0, None, 4.0, nan, 5.0),
              (0.0, 2.0, 3.0, 0, 4.0, 4.0, 5.0), (-0.0, 2.0, 3.0, 0, 4.0, 4.0, 5.0), (0.0, 2.0, 3.0, None, 4.0, 4.0, 5.0),
              (None,) * 7, (nan, None, None, None, None, None, nan)]
    rows = [(i, machine, second, *v) for i, (machine, second, v) in enumerate((m, s, v) for m in "ab" for s in (5, 7200) for v in values + values[:3])]
    raw = spark.createDataFrame(rows, TRACE_SCHEMA)
    found = tr.distinct_samples(raw)
    keys = ["seq", "machine_id", "time_stamp", "hour"]
    assert sorted(found.select(keys).collect()) == sorted(tr.clean_trace(raw).select(keys).collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = next(i for i, step in enumerate(plan) if "Repartition" in step)
    assert "xxhash64" in plan[dealt + 1] and found.count() == 4 * 6
