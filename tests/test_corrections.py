"""Behaviour at the edges of model choice, pairs of metrics and separate runs."""

import datetime as dt

import numpy as np
from fleetcast.operators.forecast import model_backtest, select_models
from fleetcast.operators.models import auto_arima


def test_arima_ignores_the_unit_and_continues_a_line():
    noise = np.random.default_rng(3).normal(size=400)
    small, large = auto_arima(noise * 1e-3, 20), auto_arima(noise * 1e3, 20)
    assert np.allclose(small.value * 1e6, large.value, rtol=1e-6, atol=1e-6)
    line = auto_arima(np.arange(500.0), 5)
    assert line.model == "Auto arima" and np.allclose(line.value, [500, 501, 502, 503, 504])


def test_short_series_get_the_last_value_model(spark):
    start = dt.datetime(2026, 9, 1)
    rows = [("vm", "cpu", "short", start + dt.timedelta(minutes=5 * i), float(i), "validate") for i in range(7)]
    split = spark.createDataFrame(rows, "provider string, metric string, host_id string, timestamp timestamp_ntz, value double, split string")
    found = select_models(model_backtest(split)).collect()
    assert [(r["host_id"], r["model"], r["rmse"]) for r in found] == [("short", "Naive", None)]
