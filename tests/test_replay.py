"""The replay equals forecasts made from a cut copy of the table, on made-up samples."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.operators import forecast, replay, series


def test_each_run_sees_only_what_came_before(spark):
    rng, start = np.random.default_rng(9), dt.datetime(2026, 1, 30, 3)
    rows = [("vm", "cpu", host, start + dt.timedelta(minutes=float(m)), float(rng.normal(40, 9)) if rng.random() < 0.95 else None)
            for host, days, every in (("a", 45, 61), ("b", 20, 97), ("c", 2, 333)) for m in range(0, days * 1440, every)]
    rows = [r for r in rows if not dt.datetime(2026, 2, 10) < r[3] < dt.datetime(2026, 2, 12, 20)]
    # Samples a few seconds apart around the place where one run's look-back starts.
    rows += [("vm", "cpu", "a", dt.datetime(2026, 2, 7, 16, 1, s), float(s)) for s in range(0, 60, 7)]
    rows += [("vm", "cpu", "a", dt.datetime(2026, 3, 7, 16, 59, 59), 1.0), ("vm", "cpu", "a", dt.datetime(2026, 2, 7, 16, 59, 59), 500.0),
             ("vm", "cpu", "a", dt.datetime(2026, 2, 7, 16, 58, 0), 300.0)]
    table = spark.createDataFrame(rows, "provider string, metric string, host_id string, timestamp timestamp_ntz, value double").cache()
    got = {(r.host_id, r.run_at): r for r in replay.forecast_replay(table, months=1).collect()}
    assert {h for h, _ in got} == {"a", "b", "c"} and not any(t.hour != 17 for _, t in got)
    actual = series.resample(table).select(*forecast.KEY, F.col("bucket").alias("timestamp"), F.col("value").alias("actual"))
    for run_at in (dt.datetime(2026, 1, 30, 17), dt.datetime(2026, 2, 11, 17), dt.datetime(2026, 2, 12, 17), dt.datetime(2026, 3, 7, 17), dt.datetime(2026, 3, 11, 17)):
        prepared = series.prepared_series(table.where(F.col("timestamp") < F.lit(run_at)), months=1)
        scored = forecast._score(forecast.autoreg_forecast(prepared).join(actual, forecast.KEY + ["timestamp"]), F.first("model")).collect()
        assert {r.host_id for r in scored} == {h for h, t in got if t == run_at}
        for r in scored:
            row = got[r.host_id, run_at]
            assert (row.model, row.n_eval) == (r.model, r.n_eval)
            assert (row.mae, row.rmse, row.coverage) == pytest.approx((r.mae, r.rmse, r.coverage))
    assert replay.forecast_replay(table.limit(0)).count() == 0
