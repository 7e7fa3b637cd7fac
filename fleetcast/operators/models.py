"""Per-series forecasting models used through the grouped forecasting interface.

Each model maps the ordered values of one series (a NumPy array without gaps) and a horizon to
point forecasts and an 80% interval. They run inside Spark tasks on one series at a time; a
series is bounded by the look-back window, so a group never grows with the fleet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

Z80 = 1.2816  # two-sided 80% normal quantile

DAY_POINTS = 288
WEEK_POINTS = 2016


@dataclass
class Forecast:
    value: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    model: str


def naive(y: np.ndarray, horizon: int) -> Forecast:
    """Repeat the last value; also the fallback for series too short for a model."""
    last = np.full(horizon, float(y[-1]) if len(y) else np.nan)
    return Forecast(last, last.copy(), last.copy(), "Naive")


def autoreg(y: np.ndarray, horizon: int) -> Forecast:
    """First-order autoregression by least squares with an intercept (see autoreg_forecast)."""
    n = len(y)
    if n < 4:
        return naive(y, horizon)
    x, t = y[:-1], y[1:]
    xm, tm = x.mean(), t.mean()
    sxx = float(((x - xm) ** 2).sum())
    h = np.arange(1, horizon + 1)
    if sxx == 0.0:
        rss = float(((t - x) ** 2).sum())
        sigma = np.sqrt(max(rss, 0.0) / (n - 3))
        point = np.full(horizon, float(y[-1]))
        width = Z80 * sigma * np.sqrt(h)
        return Forecast(point, point - width, point + width, "Autoreg")
    sxy = float(((x - xm) * (t - tm)).sum())
    syy = float(((t - tm) ** 2).sum())
    phi = sxy / sxx
    c = tm - phi * xm
    sigma = np.sqrt(max(syy - sxy * sxy / sxx, 0.0) / (n - 3))
    point = np.empty(horizon)
    prev = float(y[-1])
    for i in range(horizon):
        prev = c + phi * prev
        point[i] = prev
    psi2 = np.cumsum(phi ** (2 * np.arange(horizon)))
    width = Z80 * sigma * np.sqrt(psi2)
    return Forecast(point, point - width, point + width, "Autoreg")


def autoreg_of_order(order: int) -> Callable[[np.ndarray, int], Forecast]:
    """An autoregression on the last ``order`` values, fitted by least squares with an intercept.

    Of several equally good fits the one with the smallest coefficients counts. A series of fewer than
    2 * order + 2 points repeats its last value; constant regressors are handled as in ``autoreg``.
    """
    def fit(y: np.ndarray, horizon: int) -> Forecast:
        n = len(y)
        if n < 2 * order + 2:
            return naive(y, horizon)
        if np.all(y[:-1] == y[0]):
            return autoreg(y, horizon)
        lags = np.column_stack([y[order - i:n - i] for i in range(1, order + 1)])
        target = y[order:]
        centre, mean = lags.mean(axis=0), target.mean()
        phi, _, rank, _ = np.linalg.lstsq(lags - centre, target - mean, rcond=None)
        c = mean - centre @ phi
        if rank < order:
            c, *phi = np.linalg.lstsq(np.column_stack([np.ones(len(target)), lags]), target, rcond=None)[0]
            phi = np.asarray(phi)
        residual = target - c - lags @ phi
        sigma = np.sqrt(residual @ residual / (n - 2 * order - 1))
        known, psi = np.concatenate([y[-order:], np.empty(horizon)]), np.concatenate([np.zeros(order - 1), [1.0], np.empty(horizon - 1)])
        for h in range(horizon):
            known[order + h] = c + phi @ known[h:order + h][::-1]
            if h:
                psi[order - 1 + h] = phi @ psi[h - 1:order - 1 + h][::-1]
        point, width = known[order:], Z80 * sigma * np.sqrt(np.cumsum(psi[order - 1:] ** 2))
        return Forecast(point, point - width, point + width, "Autoreg")
    return fit


def _fourier(t: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    ang = 2.0 * np.pi * np.outer(t, k) / period
    return np.hstack([np.sin(ang), np.cos(ang)])


def _sparse_changes(slopes: np.ndarray, z: np.ndarray, penalty: float, rounds: int = 200) -> np.ndarray:
    """Coefficients that minimise half the squared error plus ``penalty`` times their absolute sum (coordinate descent)."""
    gram, target = slopes.T @ slopes, slopes.T @ z
    found, size = np.zeros(len(target)), np.maximum(np.diag(gram), 1e-12)
    for _ in range(rounds):
        before = found.copy()
        for j in range(len(found)):
            pull = target[j] - gram[j] @ found + size[j] * found[j]
            found[j] = np.sign(pull) * max(abs(pull) - penalty, 0.0) / size[j]
        if np.abs(found - before).max(initial=0.0) <= 1e-6 * np.abs(found).max(initial=1e-12):
            break
    return found


@cache
def _future_changes(horizon: int, paths: int = 1000, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers that all series share: uniform (path, step), Laplace (path, step) and normal (path, step)."""
    rng = np.random.default_rng(seed)
    return rng.random((paths, horizon)), rng.laplace(size=(paths, horizon)), rng.standard_normal((paths, horizon))


def prophet_like(y: np.ndarray, horizon: int, n_changepoints: int = 25, changepoint_range: float = 0.95,
                 daily_order: int = 10, weekly_order: int = 3, change_scale: float = 0.5) -> Forecast:
    """Additive piecewise-linear trend plus daily and weekly Fourier seasonality.

    Follows Taylor and Letham (2018): changepoints spread over the history, with a penalty on the absolute changes of
    slope that leaves those at zero which the data don't call for, and seasonal terms once two full periods are seen. The 80%
    interval comes from simulated futures, in which the slope goes on changing as often and as much as it did, plus the residual
    spread and what is uncertain about the coefficients. Changepoints reach up to the last 5% of the history: with a longer
    stretch without any, recent changes are missed and intervals are too narrow.
    """
    n = len(y)
    if n < 10:
        return naive(y, horizon)
    t_all = np.arange(n + horizon, dtype=float)
    ts = t_all / (n - 1)
    cols, penal = [np.ones_like(ts), ts], [0.0, 0.0]
    for period, order in ((DAY_POINTS, daily_order), (WEEK_POINTS, weekly_order)):
        if n >= 2 * period:
            cols += list(_fourier(t_all, period, order).T)
            penal += [1e-3] * (2 * order)
    X = np.column_stack(cols)
    low, spread = float(np.mean(y)), float(np.max(np.abs(y - np.mean(y)))) or 1.0
    z = (y - low) / spread
    places = np.linspace(0, changepoint_range, n_changepoints + 2)[1:-1] if n >= 3 * n_changepoints else np.array([])
    bends = np.maximum(ts[:, None] - places, 0.0)
    # The other terms are fitted along with any changes: what they explain is taken out of the bends and the values first.
    solve = np.linalg.solve(X[:n].T @ X[:n] + np.diag(penal), X[:n].T @ np.column_stack([z, bends[:n]]))
    rest = np.column_stack([z, bends[:n]]) - X[:n] @ solve
    changes, free = np.zeros(len(places)), max(n - X.shape[1], 1)
    noise = float(rest[:, 0] @ rest[:, 0]) / free
    for _ in range(5 if len(places) else 0):
        changes = _sparse_changes(rest[:, 1:], rest[:, 0], noise / change_scale)
        resid = rest[:, 0] - rest[:, 1:] @ changes
        noise = float(resid @ resid) / max(free - np.count_nonzero(changes), 1)
    # The penalty also shrinks the changes that it keeps, so these are fitted once more without it.
    kept = changes != 0
    design = np.column_stack([X, bends[:, kept]])
    inverse = np.linalg.inv(design[:n].T @ design[:n] + np.diag(penal + [1e-6] * int(kept.sum())))
    beta = inverse @ (design[:n].T @ z)
    resid = z - design[:n] @ beta
    noise = float(resid @ resid) / max(n - design.shape[1], 1)
    changes[kept] = beta[X.shape[1]:]
    ahead = design[n:]
    point = ahead @ beta * spread + low
    chance, size, errors = _future_changes(horizon)
    rate = kept.sum() / (changepoint_range * n)
    happens = chance[:, 1:] < rate
    typical = float(np.abs(changes[kept]).mean()) if kept.any() else 0.0
    # A change after the last changepoint can't be told from noise yet, so the slope may have changed already.
    unseen = chance[:, :1] < 1 - np.exp(-rate * (n - places[-1] * n if len(places) else 0.0))
    drift = np.cumsum(np.cumsum(np.where(np.hstack([unseen, happens]), size * typical, 0.0), axis=1), axis=1) / (n - 1)
    unsure = np.sqrt(noise * (1 + np.einsum("ij,jk,ik->i", ahead, inverse, ahead)))
    lower, upper = np.quantile(drift + unsure * errors, [0.1, 0.9], axis=0) * spread
    return Forecast(point, point + np.minimum(lower, 0.0), point + np.maximum(upper, 0.0), "Prophet")


def _kpss_level(y: np.ndarray) -> float:
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(np.floor(4 * (n / 100.0) ** 0.25))
    gamma0 = float(e @ e) / n
    lrv = gamma0
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


KPSS_CRITICAL_5PCT = 0.463


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    return beta, y - X @ beta


def _lagmat(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else np.empty((len(x) - start, 0))


def _stable(coefs: np.ndarray) -> bool:
    if len(coefs) == 0:
        return True
    roots = np.roots(np.r_[1.0, -coefs][::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _psi(ar: np.ndarray, ma: np.ndarray, d: int, horizon: int) -> np.ndarray:
    phi = np.r_[1.0, -ar]
    for _ in range(d):
        phi = np.convolve(phi, [1.0, -1.0])
    theta = np.r_[1.0, ma]
    psi = np.zeros(horizon)
    for j in range(horizon):
        acc = theta[j] if j < len(theta) else 0.0
        for i in range(1, min(j, len(phi) - 1) + 1):
            acc -= phi[i] * psi[j - i]
        psi[j] = acc
    return psi


def auto_arima(y: np.ndarray, horizon: int, max_p: int = 3, max_q: int = 3, max_d: int = 2) -> Forecast:
    """Non-seasonal ARIMA with orders chosen per series (after Hyndman and Khandakar, 2008).

    The differencing order comes from repeated KPSS tests, p and q (up to 3) minimise AICc with
    Hannan-Rissanen estimates, unstable or non-invertible fits are rejected, and the interval
    comes from the psi weights of the integrated model.
    """
    n = len(y)
    if n < 20:
        return naive(y, horizon)
    d, w = 0, y.astype(float)
    flat = 1e-9 * float(np.max(np.abs(w)))  # rounding noise of a constant
    while d < max_d and np.std(w) > flat and _kpss_level(w) > KPSS_CRITICAL_5PCT:
        w = np.diff(w)
        d += 1
    if np.std(w) <= flat:
        # A constant, or differences that are constant: the line or curve goes on.
        path = np.full(horizon, w.mean())
        for k in range(d, 0, -1):
            path = np.diff(y.astype(float), k - 1)[-1] + np.cumsum(path)
        return Forecast(path, path.copy(), path.copy(), "Auto arima")
    m = len(w)
    long_order = int(min(max(max_p, max_q) + 5, max(m // 4, 1), 20))
    _, e_long = _ols(np.column_stack([np.ones(m - long_order), _lagmat(w, long_order, long_order)]), w[long_order:])
    e = np.r_[np.zeros(long_order), e_long]
    best = None
    with_const = d <= 1
    for p in range(max_p + 1):
        for q in range(max_q + 1):
            start = long_order + max(max_p, max_q)  # all orders are compared on the same points
            if m - start < p + q + 5:
                continue
            cols = [np.ones(m - start)] if with_const else []
            X = np.column_stack(cols + [_lagmat(w, p, start), _lagmat(e, q, start)]) if (p + q or cols) else None
            if X is None or X.shape[1] == 0:
                resid = w[start:]
                beta = np.array([])
            else:
                beta, resid = _ols(X, w[start:])
            off = 1 if with_const else 0
            ar, ma = beta[off:off + p], beta[off + p:off + p + q]
            if not _stable(ar) or not _stable(-ma):
                continue
            nobs = len(resid)
            sigma2 = float(resid @ resid) / nobs
            if sigma2 <= 0:
                continue
            k = p + q + off + 1
            if nobs - k - 1 <= 0:
                continue
            aicc = nobs * np.log(sigma2) + 2 * k + 2 * k * (k + 1) / (nobs - k - 1)
            if best is None or aicc < best[0]:
                const = beta[0] if with_const and len(beta) else 0.0
                best = (aicc, const, ar, ma, sigma2)
    if best is None:
        return naive(y, horizon)
    _, const, ar, ma, sigma2 = best
    p, q = len(ar), len(ma)
    hist_w = list(w)
    hist_e = list(e)
    fw = np.empty(horizon)
    for i in range(horizon):
        val = const
        for k in range(1, p + 1):
            val += ar[k - 1] * hist_w[-k]
        for k in range(1, q + 1):
            val += ma[k - 1] * hist_e[-k]
        fw[i] = val
        hist_w.append(val)
        hist_e.append(0.0)
    point = fw
    for level in range(d, 0, -1):
        base = y.astype(float)
        for _ in range(level - 1):
            base = np.diff(base)
        point = base[-1] + np.cumsum(point)
    psi = _psi(ar, ma, d, horizon)
    width = Z80 * np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return Forecast(point, point - width, point + width, "Auto arima")


MODELS = {
    "Naive": naive,
    "Autoreg": autoreg,
    "Prophet": prophet_like,
    "Auto arima": auto_arima,
}


def run_model(name: str, y: np.ndarray, horizon: int) -> Forecast:
    """Run a registered model; unknown names run the Prophet-style model."""
    return MODELS.get(name, prophet_like)(y, horizon)
