"""Intervals of the trend model on made-up series whose slope changes now and then."""

import numpy as np
import pytest

from fleetcast.operators import models

HORIZON = 288


def bending(seed: int, n: int, change: float) -> np.ndarray:
    """About 12 changes of slope over the history, a daily wave and noise; changes go on after it."""
    rng = np.random.default_rng(seed)
    t = np.arange(n + HORIZON)
    slope = np.cumsum((rng.random(len(t)) < 12 / n) * rng.laplace(0, change, len(t))) / n
    return 50 + 10 * np.cumsum(slope) + 5 * np.sin(2 * np.pi * t / models.DAY_POINTS) + rng.normal(0, 1, len(t))


@pytest.mark.parametrize("change", [1.0, 5.0])
def test_intervals_cover_about_four_fifths(change):
    inside = []
    for seed in range(60):
        y = bending(seed, 3000, change)
        got = models.prophet_like(y[:3000], HORIZON)
        inside.append(np.mean((y[3000:] >= got.lower) & (y[3000:] <= got.upper)))
    assert 0.75 <= np.mean(inside) <= 0.85


def test_a_straight_line_goes_on_without_changes():
    got = models.prophet_like(3 + 0.5 * np.arange(400.0), 10)
    assert got.value == pytest.approx(3 + 0.5 * np.arange(400, 410), rel=1e-4)
    assert got.upper - got.lower == pytest.approx(np.zeros(10), abs=0.1)


@pytest.mark.parametrize("y", [np.full(600, 7.0), np.arange(10.0), np.r_[np.zeros(300), np.ones(300)]])
def test_odd_series_give_finite_ordered_intervals(y):
    got = models.prophet_like(y, 20)
    assert np.isfinite(got.value).all() and (got.lower <= got.value + 1e-9).all() and (got.value <= got.upper + 1e-9).all()
