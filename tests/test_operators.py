"""Hand-worked cases and properties of individual operators, on small rows built here.

All host, machine and registry rows below are made up for the tests.
"""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.cells import parse_number
from fleetcast.operators import  forecast, models, registry, series, trace

T0 = dt.datetime(2026, 11, 2, 0, 0)


def _series(spark, values, host="h-1", step_minutes=5):
    rows = [("vm", "cpu", host, T0 + dt.timedelta(minutes=step_minutes * i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "provider string, metric string, host_id string, timestamp timestamp_ntz, value double")


def test_cell_parsing(spark):
    cells = [(" 1.5 ",), ("x",), ("NaN",), ("1e400",), ("1.234567e+06",), ("",), (None,), ("-",), ("inf",)]
    got = [r[0] for r in spark.createDataFrame(cells, "c string").select(parse_number("c")).collect()]
    assert got == [1.5, None, None, None, 1234567.0, None, None, None, None]


def test_interpolation_by_position(spark):
    df = _series(spark, [None, 1, None, None, 4, None])
    out = series.interpolate_linear(df, series.KEY, "timestamp", ["value"]).orderBy("timestamp")
    assert [r.value for r in out.collect()] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]
    empty = series.interpolate_linear(_series(spark, [None, None]), series.KEY, "timestamp", ["value"])
    assert [r.value for r in empty.collect()] == [None, None]


def test_grid_fill_matches_generic_interpolation(spark):
    df = _series(spark, [1, None, None, 7, 3, None, 5], step_minutes=5).where(F.col("value").isNotNull())
    resampled = series.resample(df)
    filled = series.gridded_interpolated(resampled).orderBy("timestamp")
    assert [r.value for r in filled.collect()] == [1.0, 3.0, 5.0, 7.0, 3.0, 4.0, 5.0]


def test_holdout_split(spark):
    out = series.holdout_split(_series(spark, range(1, 11)), horizon=3).orderBy("timestamp").collect()
    assert [r.split for r in out] == ["train"] * 7 + ["validate"] * 3


def test_autoreg_worked_example(spark):
    df = _series(spark, [0, 8, 12, 14, 15])
    fit = forecast.autoreg_fit(df).first()
    assert fit.c == pytest.approx(8.0) and fit.phi == pytest.approx(0.5)
    rows = forecast.autoreg_forecast(df, horizon=2).orderBy("timestamp").collect()
    assert [r.predict_value for r in rows] == pytest.approx([15.5, 15.75])
    assert all(r.predict_min <= r.predict_value <= r.predict_max for r in rows)
    numpy = models.autoreg(np.array([0, 8, 12, 14, 15.0]), 2)
    assert list(numpy.value) == pytest.approx([15.5, 15.75])
    assert list(numpy.lower) == pytest.approx([r.predict_min for r in rows])


def test_short_series_get_naive_forecast(spark):
    rows = forecast.autoreg_forecast(_series(spark, [3, 5]), horizon=3).collect()
    assert {(r.model, r.predict_value, r.predict_min, r.predict_max) for r in rows} == {("Naive", 5.0, 5.0, 5.0)}


def test_grouped_forecast_ignores_row_order(spark):
    df = _series(spark, [1, 2, 3, 4, 9]).orderBy(F.col("timestamp").desc())
    rows = forecast.grouped_forecast(df, "Naive", horizon=4).collect()
    assert len(rows) == 4 and {r.predict_value for r in rows} == {9.0}
    assert max(r.timestamp for r in rows) == T0 + dt.timedelta(minutes=5 * 4 + 5 * 4)


@pytest.mark.parametrize("name", ["Prophet", "Auto arima", "Autoreg", "Naive"])
def test_models_return_horizon_with_ordered_interval(name):
    rng = np.random.default_rng(7)
    t = np.arange(3 * models.DAY_POINTS)
    y = 50 + 10 * np.sin(2 * np.pi * t / models.DAY_POINTS) + rng.normal(0, 1, len(t))
    fc = models.run_model(name, y, 288)
    assert len(fc.value) == 288
    assert np.all(fc.lower <= fc.value + 1e-9) and np.all(fc.value <= fc.upper + 1e-9)


def test_prophet_like_beats_last_value_on_seasonal_data():
    rng = np.random.default_rng(3)
    t = np.arange(4 * models.DAY_POINTS)
    y = 50 + 20 * np.sin(2 * np.pi * t / models.DAY_POINTS) + rng.normal(0, 1, len(t))
    train, test = y[:-288], y[-288:]
    err_p = np.abs(models.prophet_like(train, 288).value - test).mean()
    err_n = np.abs(models.naive(train, 288).value - test).mean()
    assert err_p < err_n


def _registry(spark, rows):
    return spark.createDataFrame(rows, "row_seq bigint, PVDR_ID string, USG_AT string, ALGORITHM_NM string")


def test_registry_resolution_cases(spark):
    rows = [(1, "my-openstack-1", "Y", "Prophet"), (2, "openstack-a", "Y", "Autoreg"), (3, "k8s", "Y", "Auto arima"),
            (4, "OpenStack", "Y", "LSTM"), (5, "openstack-b", "y", "Prophet"), (6, None, "Y", "Autoreg")]
    got = {r.provider: (r.algorithm_nm, r.model) for r in registry.resolve_models(_registry(spark, rows)).collect()}
    assert got == {"vm": ("Autoreg", "Autoreg"), "pod": ("LSTM", "Prophet")}
    only_vm = registry.resolve_models(_registry(spark, [(1, "openstack", "Y", "Autoreg")])).collect()
    assert {(r.provider, r.model) for r in only_vm} == {("vm", "Prophet"), ("pod", "Prophet")}
    empty = registry.resolve_models(_registry(spark, [])).collect()
    assert {(r.provider, r.algorithm_nm, r.model) for r in empty} == {("vm", "Prophet", "Prophet"), ("pod", "Prophet", "Prophet")}
    active = registry.active_algorithms(_registry(spark, rows)).collect()
    assert sorted(r.row_seq for r in active) == [1, 2, 3, 4]


def _trace(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, machine_id string, time_stamp bigint, cpu_util_percent double, mem_util_percent double, "
              "mem_gps double, mkpi bigint, net_in double, net_out double, disk_io_percent double")


def test_net_mean_and_time_axis(spark):
    rows = [(1, "m_1", 10, 1.0, 1.0, None, None, 2.0, 4.0, None), (2, "m_1", 20, 1.0, 1.0, None, None, None, 6.0, None),
            (3, "m_1", 30, 1.0, 1.0, None, None, None, None, None)]
    clean = trace.clean_trace(_trace(spark, rows))
    assert [r.net for r in trace.net_mean(clean).orderBy("seq").collect()] == [3.0, 6.0, None]
    axis = trace.time_axis(clean, as_of=dt.datetime(2026, 1, 1, 12, 0)).orderBy("seq").collect()
    assert [r.synthetic_ts.strftime("%H:%M") for r in axis] == ["11:58", "11:59", "12:00"]


def test_tail_and_repeats(spark):
    # A hot machine with repeats and ties at one time stamp, and a second small machine.
    rows = [(i, "m_hot", 100 + i // 3, float(i), None, None, None, None, None, None) for i in range(30)]
    rows += [(100, "m_hot", 100, 0.0, None, None, None, None, None, None)]
    rows += [(200 + i, "m_2", i, 1.0, None, None, None, None, None, None) for i in range(3)]
    clean = trace.clean_trace(_trace(spark, rows))
    assert clean.count() == len(rows) - 1
    tail = trace.tail(clean, 5).collect()
    hot = sorted((r.pos, r.seq) for r in tail if r.machine_id == "m_hot")
    assert hot == [(0, 25), (1, 26), (2, 27), (3, 28), (4, 29)]
    assert sorted(r.pos for r in tail if r.machine_id == "m_2") == [0, 1, 2]


def test_late_samples_across_chunks(spark):
    rows = [(1, "m_1", 50, *[None] * 7), (2, "m_1", 60, *[None] * 7), (3, "m_1", 40, *[None] * 7),
            (4, "m_1", 70, *[None] * 7), (5, "m_1", 65, *[None] * 7)]
    got = {(r.seq, r.lateness_s) for r in trace.late_samples(_trace(spark, rows), chunk_size=2).collect()}
    assert got == {(3, 20), (5, 5)}
