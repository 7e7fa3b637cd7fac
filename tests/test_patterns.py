"""Periods, level shifts and peaks of series made up for the test."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from fleetcast.operators import peaks


def best_by_trial(values):
    """Every split of a few days, by the same rule."""
    n, noise = len(values), np.mean(np.diff(values) ** 2) / 2
    cost = lambda cuts: sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) for a, b in zip((0, *cuts), (*cuts, n))) + len(cuts) * 3 * noise * np.log(n)
    splits = [cuts for size in range(n) for cuts in combinations(range(1, n), size)]
    least = min(map(cost, splits))
    return next([0, *cuts] for cuts in splits if cost(cuts) <= least + 1e-9)


def test_peak_quantiles_cover_their_share_of_true_peaks():
    rng = np.random.default_rng(4)
    for c, phi, sigma, last in ((5.0, 0.9, 2.0, 20.0), (0.0, 1.0, 1.0, 50.0), (10.0, -0.3, 4.0, 9.0)):
        level, highest = np.full(40_000, last), np.full(40_000, -np.inf)
        for _ in range(288):
            level = c + phi * level + rng.normal(0, sigma, len(level))
            highest = np.maximum(highest, level)
        for q in (0.5, 0.9, 0.99):
            assert np.mean(highest <= np.quantile(peaks.path_maxima(c, phi, sigma, last, 288), q)) == pytest.approx(q, abs=0.01)


def test_peaks_of_short_and_exact_series(spark):
    start = dt.datetime(2026, 9, 1)
    series = {"short": [3.0, 9.0], "flat": [4.0] * 8, "noisy": [1.0, 5.0, 2.0, 6.0, 1.0, 7.0]}
    rows = [("vm", "cpu", h, start + dt.timedelta(minutes=5 * i), v) for h, values in series.items() for i, v in enumerate(values)]
    found = peaks.forecast_peak_quantiles(spark.createDataFrame(rows, "provider string, metric string, host_id string, timestamp timestamp_ntz, value double"))
    got = {r.host_id: (r.p50, r.p90, r.p99) for r in found.collect()}
    assert got["short"] == (9.0,) * 3 and got["flat"] == (4.0,) * 3
    assert got["noisy"][0] < got["noisy"][1] < got["noisy"][2]
