"""Higher-order autoregression, accuracy by model, and worked examples of outlooks, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from fleetcast.operators import forecast, models
from fleetcast.plans import forecasting

SERIES = "provider string, metric string, host_id string, timestamp timestamp_ntz, value double"


def test_order_one_equals_the_first_order_model():
    y = np.random.default_rng(1).normal(50, 5, 200).cumsum() / 50
    for values in (y, np.full(9, 3.0), np.array([3.0, 3.0, 3.0, 3.0, 7.0]), y[:3]):
        one, plain = models.autoreg_of_order(1)(values, 20), models.autoreg(values, 20)
        assert one.model == plain.model
        for part in ("value", "lower", "upper"):
            assert getattr(one, part) == pytest.approx(getattr(plain, part))


def test_higher_order_continues_a_wave_and_widens_by_the_rule():
    t = np.arange(400)
    wave = 1e6 * (5 + np.sin(t / 7))
    got = models.autoreg_of_order(2)(wave[:300], 100)
    assert got.value == pytest.approx(wave[300:], rel=1e-5)
    noisy = wave[:300] / 1e6 + np.random.default_rng(2).normal(0, 0.1, 300)
    got = models.autoreg_of_order(2)(noisy, 3)
    design = np.column_stack([np.ones(298), noisy[1:-1], noisy[:-2]])
    beta = np.linalg.solve(design.T @ design, design.T @ noisy[2:])
    sigma = np.sqrt(((noisy[2:] - design @ beta) ** 2).sum() / (300 - 5))
    psi = np.array([1, beta[1], beta[1] ** 2 + beta[2]])
    assert got.upper - got.value == pytest.approx(1.2816 * sigma * np.sqrt(np.cumsum(psi ** 2)))


def test_equally_good_fits_take_the_smallest_coefficients():
    y = np.tile([1.0, 3.0], 10)
    got = models.autoreg_of_order(4)(y, 4)
    assert got.value == pytest.approx([1, 3, 1, 3])
    assert got.upper == pytest.approx(got.value, abs=1e-6)


def test_accuracy_equals_the_backtest_means(spark):
    rng = np.random.default_rng(3)
    rows = [("vm", "cpu", h, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=5 * i), float(v))
            for h, n in (("a", 60), ("b", 30), ("short", 12)) for i, v in enumerate(np.round(rng.normal(5, 3, n)))]
    split = forecasting.series.holdout_split(spark.createDataFrame(rows, SERIES), 10)
    got = {r.model: r for r in forecast.model_accuracy(forecast.model_backtest(split, 10)).collect()}
    assert set(got) == set(forecast.CANDIDATE_MODELS) and {r.n_hosts for r in got.values()} == {2}
    scored = forecast.backtest(split, 10).collect()
    for name in ("Autoreg", "Naive"):
        for c in ("mae", "rmse", "mape", "coverage"):
            assert got[name][f"mean_{c}"] == pytest.approx(np.mean([r[c] for r in scored if r.model == name]))


def test_fill_time_examples(spark):
    peaks = {"rising": [70, 72, 74], "full": [100, 101], "flat": [50, 50], "single": [60]}
    rows = [("vm", "filesystem", h, dt.datetime(2026, 1, 1 + i, 12), float(v)) for h, vs in peaks.items() for i, v in enumerate(vs)]
    got = {r.host_id: (r.n_days, r.slope, r.level, r.days_to_full) for r in forecast.fill_time(spark.createDataFrame(rows, SERIES)).collect()}
    assert got["rising"] == pytest.approx((3, 2, 74, 13))
    assert got["full"][3] == 0 and got["flat"][3] is None and got["single"] == (1, None, 60, None)


def test_service_load_fills_times_without_pods(spark):
    at = lambda i: dt.datetime(2026, 1, 1, 0, 5 * i)
    rows = [("pod", "cpu", "queue-relay-01ab-x7", at(0), 50.0), ("pod", "cpu", "queue-relay-02cd-y8", at(0), 100.0),
            ("pod", "cpu", "queue-relay-02cd-y8", at(2), 20.0), ("pod", "cpu", "a-b", at(0), 10.0)]
    got = {(r.host_id, r.timestamp): r.value for r in forecast.service_load(spark.createDataFrame(rows, SERIES)).collect()}
    assert got == pytest.approx({("queue-relay", at(0)): 1.5, ("queue-relay", at(1)): 0.0, ("queue-relay", at(2)): 0.2, ("a-b", at(0)): 0.1})
