"""Per-series forecasting fitted inside ``applyInPandas``.

The calendar design columns (trend, Fourier terms, weekday and day-type flags,
holiday names) are built with Spark expressions; one group is one series (a
brand or terminal), bounded by its number of days, and the fit is a small
ridge regression in NumPy (the additive trend + seasonality + holiday form of
Taylor and Letham 2018, solved in closed form).  Autoregressive forecasts feed
their own predictions back one step at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Seasonal periods in days and their Fourier orders: week, year, month.
SEASONS = [(7.0, 3), (365.25, 10), (30.5, 5)]
# Evenly spaced trend changepoints over the fitted history.
CHANGEPOINTS = 10
RIDGE = 1.0


def fourier(t: np.ndarray) -> np.ndarray:
    cols = []
    for period, order in SEASONS:
        for k in range(1, order + 1):
            cols.append(np.sin(2 * np.pi * k * t / period))
            cols.append(np.cos(2 * np.pi * k * t / period))
    return np.column_stack(cols) if cols else np.empty((len(t), 0))


def design(t: np.ndarray, flags: np.ndarray, t0: float, span: float) -> np.ndarray:
    """Intercept, piecewise-linear trend, seasons and 0/1 calendar flags."""
    x = (t - t0) / max(span, 1.0)
    knots = np.linspace(0, 1, CHANGEPOINTS + 2)[1:-1]
    trend = [x] + [np.maximum(0.0, x - k) for k in knots]
    return np.column_stack([np.ones_like(x), *trend, fourier(t), flags])


def ridge_fit(X: np.ndarray, y: np.ndarray, lam: float = RIDGE) -> np.ndarray:
    pen = lam * np.eye(X.shape[1])
    pen[0, 0] = 0.0
    return np.linalg.solve(X.T @ X + pen, X.T @ y)


def seasonal_predict(hist_t, hist_flags, hist_y, fut_t, fut_flags) -> np.ndarray:
    """Fit on the history, predict the future days, floor at 0."""
    if len(hist_t) == 0:
        return np.zeros(len(fut_t))
    t0, span = float(hist_t.min()), float(hist_t.max() - hist_t.min())
    X = design(hist_t, hist_flags, t0, span)
    beta = ridge_fit(X, hist_y.astype(float))
    return np.maximum(design(fut_t, fut_flags, t0, span) @ beta, 0.0)


def ar_forecast(y: np.ndarray, steps: int, lags: int = 7, lam: float = 1.0) -> np.ndarray:
    """Recursive non-negative forecast from a ridge AR(lags) fit on the series."""
    y = np.asarray(y, dtype=float)
    if len(y) <= lags + 1:
        last = y[-1] if len(y) else 0.0
        return np.full(steps, max(last, 0.0))
    X = np.column_stack([np.ones(len(y) - lags)] + [y[lags - i - 1:len(y) - i - 1] for i in range(lags)])
    target = y[lags:]
    beta = ridge_fit(X, target, lam)
    hist = list(y)
    out = []
    for _ in range(steps):
        row = np.array([1.0] + [hist[-i - 1] for i in range(lags)])
        v = max(float(row @ beta), 0.0)
        out.append(v)
        hist.append(v)
    return np.array(out)


def frame(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return pdf[cols].to_numpy(dtype=float) if cols else np.empty((len(pdf), 0))
