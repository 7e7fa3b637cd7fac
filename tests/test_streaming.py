"""Idempotent merges behind the streams, on small batches built here (made-up hosts and values)."""

import datetime as dt

from fleetcast.streaming import trace_stream
from fleetcast.streaming.merge import SeriesTables, write_table

T0 = dt.datetime(2026, 11, 2, 10, 0)
CPU_SCHEMA = "datetime timestamp_ntz, host_name string, mean_cpu_usage string"


def _cpu(spark, rows):
    return {"cpu_usage": spark.createDataFrame(rows, CPU_SCHEMA)}


def _values(tables: SeriesTables):
    return {(r.host_id, r.timestamp): r.value for r in tables.series_table().collect()}


def test_merge_averages_distinct_values_and_ignores_replays(spark, tmp_path):
    tables = SeriesTables(spark, str(tmp_path / "out"))
    b0 = [(T0, "h-1", "10"), (T0, "h-1", "10"), (T0 + dt.timedelta(minutes=5), "h-1", "x"), (T0, None, "3")]
    b1 = [(T0, "h-1", " 20 "), (T0 - dt.timedelta(days=2), "h-2", "1.5e+01")]
    tables.merge(_cpu(spark, b0), 0)
    tables.merge(_cpu(spark, b1), 1)
    tables.merge(_cpu(spark, b1), 1)
    tables.merge(_cpu(spark, b0), 2)
    got = _values(tables)
    assert got == {("h-1", T0): 15.0, ("h-1", T0 + dt.timedelta(minutes=5)): None,
                   ("h-2", T0 - dt.timedelta(days=2)): 15.0}
    latest = {r.host_id: (r.last_ts, r.last_value) for r in tables.latest_table().collect()}
    assert latest == {"h-1": (T0, 15.0), "h-2": (T0 - dt.timedelta(days=2), 15.0)}
    buckets = {(r.host_id, r.bucket): (r.value, r.n_samples) for r in tables.read("resample").collect()}
    assert buckets[("h-1", T0)] == (15.0, 1)
    bad = tables.read("quarantine").select("reason").collect()
    assert sorted(r.reason for r in bad) == ["not_a_number", "not_a_number", "null_host", "null_host"]


def test_late_older_row_never_replaces_latest(spark, tmp_path):
    tables = SeriesTables(spark, str(tmp_path / "out"))
    tables.merge(_cpu(spark, [(T0, "h-1", "5")]), 0)
    tables.merge(_cpu(spark, [(T0 - dt.timedelta(hours=1), "h-1", "9")]), 1)
    latest = tables.latest_table().collect()
    assert [(r.last_ts, r.last_value) for r in latest] == [(T0, 5.0)]


def test_trace_merge_keeps_smallest_seq_across_batches(spark, tmp_path):
    schema = trace_stream.TRACE_SCHEMA
    row = ("m_1", 100, 5.0, float("nan"), None, None, None, None, None)
    b0 = spark.createDataFrame([(7, *row), (8, "m_1", 101, *[None] * 7)], schema)
    b1 = spark.createDataFrame([(3, "m_1", 100, 5.0, None, None, None, None, None, None)], schema)
    out = str(tmp_path / "trace")
    trace_stream.merge_trace_batch(b0, out)
    trace_stream.merge_trace_batch(b1, out)
    trace_stream.merge_trace_batch(b1, out)
    got = sorted((r.seq, r.time_stamp) for r in trace_stream.read_clean_trace(spark, out).collect())
    assert got == [(3, 100), (8, 101)]


def test_peak_aggregation_treats_nan_as_null(spark):
    schema = trace_stream.TRACE_SCHEMA
    rows = [(1, "m_1", 10, float("nan"), 2.0, None, None, 1.0, None, None),
            (2, "m_1", 20, 3.0, None, None, None, None, None, None),
            (3, "m_1", 20, 3.0, None, None, None, None, None, None)]
    r = trace_stream.peak_aggregation(spark.createDataFrame(rows, schema)).first()
    assert (r.max_cpu, r.max_mem, r.max_net_in, r.max_net_out, r.last_time_stamp, r.n_rows) == (3.0, 2.0, 1.0, None, 20, 3)


def test_batches_without_a_valid_row_store_nothing_and_later_ones_go_on(spark, tmp_path):
    tables = SeriesTables(spark, str(tmp_path / "out"))
    tables.merge(_cpu(spark, [(T0, None, "3")]), 0)
    tables.merge(_cpu(spark, [(T0, "h-1", "junk")]), 1)
    assert tables.latest_table().count() == 0 and _values(tables) == {("h-1", T0): None}
    tables.merge(_cpu(spark, [(T0, "h-1", "4")]), 2)
    assert [(r.last_ts, r.last_value) for r in tables.latest_table().collect()] == [(T0, 4.0)]


def test_a_stored_day_gets_one_file_however_many_tasks_hold_its_rows(spark, tmp_path):
    rows = spark.range(400).selectExpr("id", "cast(id % 5 as int) as day").repartition(8)
    write_table(rows, str(tmp_path / "days"), ["day"])
    assert len(list((tmp_path / "days").glob("day=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "days")).count() == 400
