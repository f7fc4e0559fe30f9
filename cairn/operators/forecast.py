"""Per-series models for short time series, one series per group.

A series (a few hundred yearly values) is a bounded group, so each is fitted
inside one ``applyInPandas`` task with NumPy: a least-squares autoregression,
or a small tanh network trained by damped Gauss-Newton steps. Many series fit
in parallel across the cluster; no series is ever split.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def lag_columns(n: int) -> list[str]:
    return [f"lag_{j}" for j in range(1, n + 1)]


def ar_fit(pdf: pd.DataFrame, lags: int = 10, min_patterns: int = 11) -> pd.DataFrame:
    """Least squares of ``target`` on the lag columns with intercept, for one series."""
    cols = ["series_id", "term", "coefficient", "rmse"]
    if len(pdf) < min_patterns:
        return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in
                             zip(cols, ["int64", "object", "float64", "float64"])})
    x = pdf[lag_columns(lags)].to_numpy(float)
    y = pdf["target"].to_numpy(float)
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    rmse = float(np.sqrt(np.mean((y - design @ beta) ** 2)))
    terms = ["intercept"] + lag_columns(lags)
    sid = int(pdf["series_id"].iloc[0])
    return pd.DataFrame({"series_id": [sid] * len(terms), "term": terms, "coefficient": beta.astype(float),
                         "rmse": [rmse] * len(terms)})


def ar_forecast(pdf: pd.DataFrame, lags: int = 10, steps: int = 10, min_patterns: int = 11) -> pd.DataFrame:
    """Values of ``steps`` years after the end of one series (series_id, year, spots), each from the ``lags`` values before it.

    Forecasts serve as lags of later ones. A series with too few patterns, or whose least-squares fit isn't unique, has no rows.
    """
    pdf = pdf.sort_values("year")
    spots = pdf["spots"].to_numpy(float)
    low, high = spots.min(), spots.max()
    rows = []
    if len(spots) >= lags + min_patterns and high > low:
        values = 2 * (spots - low) / (high - low) - 1
        before = np.lib.stride_tricks.sliding_window_view(values, lags)[:-1, ::-1]
        design = np.column_stack([np.ones(len(before)), before])
        beta, _, rank, _ = np.linalg.lstsq(design, values[lags:], rcond=None)
        if rank == lags + 1:
            known = values.tolist()
            for step in range(1, steps + 1):
                known.append(float(beta[0] + beta[1:] @ known[:-lags - 1:-1]))
                rows.append((int(pdf["series_id"].iloc[0]), int(pdf["year"].iloc[-1]) + step, step, (known[-1] + 1) / 2 * (high - low) + low))
    return pd.DataFrame(rows, columns=["series_id", "year", "step", "forecast"])


def starting_weights(inputs: int, hidden: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Hidden weights and biases, output weights and bias, scaled to the number of inputs of each unit."""
    return [rng.normal(0, inputs ** -0.5, (inputs, hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]


def predict(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Output of a network of one tanh layer and a linear unit."""
    inner, inner_bias, outer, outer_bias = weights
    return np.tanh(x @ inner + inner_bias) @ outer + outer_bias


def sensitivities(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Derivative of every row's output by every weight, in the order of ``weights``."""
    inner, inner_bias, outer, _ = weights
    units = np.tanh(x @ inner + inner_bias)
    through = (1 - units ** 2) * outer
    return np.hstack([np.einsum("ri,rh->rih", x, through).reshape(len(x), -1), through, units, np.ones((len(x), 1))])


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, rng: np.random.Generator,
                damping: float = 0.1, enough: float = 0.02) -> tuple[list[np.ndarray], list[float]]:
    """Least-squares fit by damped Gauss-Newton steps: the weights and the squared error at each epoch.

    A step d solves ``(J'J + damping I) d = J'e``. One that lowers the error ends the
    epoch and divides the damping by 10; otherwise the damping grows tenfold and the step is tried
    again. Training ends below the squared error ``enough``, after ``epochs`` or
    when no step helps.
    """
    weights = starting_weights(x.shape[1], hidden, rng)
    cuts = np.cumsum([w.size for w in weights])[:-1]
    error = y - predict(weights, x)
    losses = [float(error @ error)]
    while losses[-1] >= enough and len(losses) < epochs:
        slopes = sensitivities(weights, x)
        normal, downhill = slopes.T @ slopes, slopes.T @ error
        while damping < 1e10:
            step = np.linalg.solve(normal + damping * np.eye(len(normal)), downhill)
            moved = [w + d.reshape(w.shape) for w, d in zip(weights, np.split(step, cuts))]
            residual = y - predict(moved, x)
            if residual @ residual < losses[-1]:
                break
            damping *= 10
        else:
            break
        weights, error, damping = moved, residual, max(damping / 10, 1e-10)
        losses.append(float(error @ error))
    return weights, losses


def network_forecast(pdf: pd.DataFrame, lags: int = 10, hidden: int = 5, epochs: int = 50,
                     seed: int = 42) -> pd.DataFrame:
    """One-step-ahead predictions of one series by the damped-step tanh network."""
    cols = {"series_id": "int64", "year": "int32", "actual": "float64", "predicted": "float64"}
    if pdf.empty:
        return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in cols.items()})
    pdf = pdf.sort_values("year")
    x = pdf[lag_columns(lags)].to_numpy(float)
    y = pdf["target"].to_numpy(float)
    sid = int(pdf["series_id"].iloc[0])
    weights, _ = fit_network(x, y, hidden, epochs, np.random.default_rng([seed, sid & 0x7FFFFFFF]))
    pred = predict(weights, x)
    return pd.DataFrame({"series_id": np.full(len(y), sid, dtype=np.int64),
                         "year": pdf["year"].to_numpy(dtype=np.int32), "actual": y, "predicted": pred})


def network_history(pdf: pd.DataFrame, lags: int = 10, hidden: int = 5, epochs: int = 50,
                    seed: int = 42) -> pd.DataFrame:
    """Squared error per training epoch of one series."""
    if pdf.empty:
        return pd.DataFrame({"series_id": pd.Series([], dtype="int64"), "epoch": pd.Series([], dtype="int32"),
                             "sse": pd.Series([], dtype="float64")})
    pdf = pdf.sort_values("year")
    x = pdf[lag_columns(lags)].to_numpy(float)
    y = pdf["target"].to_numpy(float)
    sid = int(pdf["series_id"].iloc[0])
    _, losses = fit_network(x, y, hidden, epochs, np.random.default_rng([seed, sid & 0x7FFFFFFF]))
    return pd.DataFrame({"series_id": np.full(len(losses), sid, dtype=np.int64),
                         "epoch": np.arange(1, len(losses) + 1, dtype=np.int32), "sse": losses})
