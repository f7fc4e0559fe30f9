"""Least squares and its relatives from one pass of moments.

For a tall table with few columns, everything a linear model needs is in the
count, the column means and the population covariance matrix of the design and
target. Spark computes those in a single hash aggregate (numerically stable,
mergeable across partitions); the d x d solve then runs on the driver. Refits on
column subsets (backward elimination, sweeps over penalties, gradient paths)
reuse the same moments with no further scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.distributions import t_quantile, t_two_sided_p


@dataclass
class Moments:
    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance, divided by n

    def index(self, cols: Sequence[str]) -> list[int]:
        pos = {c: i for i, c in enumerate(self.names)}
        return [pos[c] for c in cols]


def _moment_sums(cols: Sequence[str]) -> list:
    x = [F.col(f"`{c}`").cast("double") for c in cols]
    return ([F.count(F.lit(1)).alias("n")] + [F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]
            + [F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(x) for j, b in enumerate(x) if i <= j])


def _read_moments(row, cols: list[str]) -> Moments:
    d = len(cols)
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"c_{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(cols, int(row["n"]), mean, cov)


def moments(df: DataFrame, cols: Sequence[str], complete: bool = True) -> Moments:
    """Count, means and population covariances of ``cols`` over complete rows."""
    cols = list(cols)
    data = df.dropna(subset=cols) if complete else df
    return _read_moments(data.agg(*_moment_sums(cols)).first(), cols)


def fold_moments(df: DataFrame, fold: str, cols: Sequence[str]) -> dict[int, Moments]:
    """Moments of the complete rows of every fold, from one pass; ``fold`` has few values."""
    cols = list(cols)
    return {row[fold]: _read_moments(row, cols) for row in df.dropna(subset=cols).groupBy(fold).agg(*_moment_sums(cols)).collect()}


def merge_moments(parts: Sequence[Moments]) -> Moments:
    """Moments of all rows of ``parts`` together."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    cov = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts) / n
    return Moments(parts[0].names, n, mean, cov)


@dataclass
class OLSFit:
    terms: list[str]            # "(Intercept)" first, then features
    estimate: np.ndarray
    std_error: np.ndarray
    t_value: np.ndarray
    p_value: np.ndarray
    n: int
    r2: float
    adj_r2: float
    residual_se: float
    f_stat: float
    rss: float
    df_resid: int
    features: list[str] = field(default_factory=list)

    def confint(self, level: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
        q = t_quantile(0.5 + level / 2.0, self.df_resid)
        return self.estimate - q * self.std_error, self.estimate + q * self.std_error

    def rows(self, intercept_name: str = "(Intercept)") -> list[tuple]:
        names = [intercept_name] + self.features
        return [(names[i], float(self.estimate[i]), float(self.std_error[i]), float(self.t_value[i]),
                 float(self.p_value[i])) for i in range(len(names))]


def ols_from_moments(m: Moments, features: Sequence[str], target: str) -> OLSFit:
    features = list(features)
    fi = m.index(features)
    ti = m.index([target])[0]
    sxx = m.cov[np.ix_(fi, fi)]
    sxy = m.cov[fi, ti]
    n, p = m.n, len(features)
    w = np.linalg.solve(sxx, sxy) if p else np.zeros(0)
    b = m.mean[ti] - m.mean[fi] @ w if p else m.mean[ti]
    var_y = m.cov[ti, ti]
    rss = max(n * (var_y - sxy @ w), 0.0) if p else n * var_y
    df_resid = n - p - 1
    sigma2 = rss / df_resid if df_resid > 0 else float("nan")
    inv = np.linalg.inv(n * sxx) if p else np.zeros((0, 0))
    var_w = sigma2 * np.diag(inv) if p else np.zeros(0)
    var_b = sigma2 * (1.0 / n + (m.mean[fi] @ inv @ m.mean[fi] if p else 0.0))
    est = np.concatenate([[b], w])
    se = np.sqrt(np.concatenate([[var_b], var_w]))
    tv = est / se
    pv = np.array([t_two_sided_p(float(t), df_resid) for t in tv])
    r2 = 1.0 - rss / (n * var_y) if var_y > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    f = (r2 / p) / ((1.0 - r2) / df_resid) if p and df_resid > 0 and r2 < 1 else float("nan")
    return OLSFit(["(Intercept)"] + features, est, se, tv, pv, n, float(r2), float(adj), float(math.sqrt(sigma2)),
                  float(f), float(rss), df_resid, features)


def ols(df: DataFrame, features: Sequence[str], target: str) -> OLSFit:
    """Least squares with intercept on rows where the features and target are present."""
    return ols_from_moments(moments(df, list(features) + [target]), features, target)


def backward_eliminate(m: Moments, features: Sequence[str], target: str, alpha: float = 0.05):
    """Drop the predictor with the largest p-value above ``alpha`` (ties: smaller
    name) until none is left; the intercept stays. Returns the removal steps
    ``[(step, term, p)]`` and the final fit."""
    current = list(features)
    steps = []
    while current:
        fit = ols_from_moments(m, current, target)
        pv = {t: fit.p_value[i + 1] for i, t in enumerate(current)}
        worst = sorted(current, key=lambda t: (-pv[t], t))[0]
        if not pv[worst] > alpha:
            return steps, fit
        steps.append((len(steps) + 1, worst, float(pv[worst])))
        current.remove(worst)
    return steps, ols_from_moments(m, [], target)


def ridge_from_moments(m: Moments, features: Sequence[str], target: str, penalty: float):
    """Minimize RSS + penalty * |w|^2 with an unpenalized intercept."""
    fi = m.index(features)
    ti = m.index([target])[0]
    n = m.n
    w = np.linalg.solve(n * m.cov[np.ix_(fi, fi)] + penalty * np.eye(len(fi)), n * m.cov[fi, ti])
    b = m.mean[ti] - m.mean[fi] @ w
    return float(b), w


def lasso_from_moments(m: Moments, features: Sequence[str], target: str, penalty: float,
                       tol: float = 1e-15, max_sweeps: int = 1_000_000):
    """Minimize (1/2n) RSS + penalty * |w|_1 by coordinate descent on the covariances."""
    fi = m.index(features)
    ti = m.index([target])[0]
    s = m.cov[np.ix_(fi, fi)]
    r = m.cov[fi, ti]
    w = np.zeros(len(fi))
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(len(fi)):
            rho = r[j] - s[j] @ w + s[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - penalty, 0.0) / s[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol * max(1.0, np.max(np.abs(w))):
            break
    b = m.mean[ti] - m.mean[fi] @ w
    return float(b), w


def elastic_net_from_moments(m: Moments, features: Sequence[str], target: str, alpha: float, l1_ratio: float):
    """Minimize (1/2n) RSS + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|^2), the intercept unpenalized.

    Coordinate descent finds which coefficients are zero and the signs of the others; given those, the minimizer solves
    linear equations. Descent goes on until their solution meets the conditions of a minimum. Constant features get 0.
    """
    fi, ti = m.index(features), m.index([target])[0]
    s, r = m.cov[np.ix_(fi, fi)], m.cov[fi, ti]
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    live = np.flatnonzero(np.diag(s) > 0)
    scale = np.sqrt(np.diag(s))
    w = np.zeros(len(fi))
    for _ in range(100_000):
        for _ in range(20):
            for j in live:
                rho = r[j] - s[j] @ w + s[j, j] * w[j]
                w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (s[j, j] + l2)
        used = live if l1 == 0 else np.flatnonzero(w)
        exact = np.zeros(len(fi))
        exact[used] = np.linalg.lstsq(s[np.ix_(used, used)] + l2 * np.eye(len(used)), r[used] - l1 * np.sign(w[used]), rcond=None)[0]
        slack = 1e-9 * scale * math.sqrt(m.cov[ti, ti])
        pull = np.abs(r - s @ exact - l2 * exact)
        if l1 == 0 or ((np.sign(exact[used]) == np.sign(w[used])).all() and (pull <= l1 + slack).all()):
            return float(m.mean[ti] - m.mean[fi] @ exact), exact
    raise RuntimeError("coordinate descent found no minimum")


def squared_error(m: Moments, features: Sequence[str], target: str, intercept: float, w: np.ndarray) -> float:
    """Sum of squared errors of a linear model over the rows that ``m`` describes."""
    fi, ti = m.index(features), m.index([target])[0]
    shift = m.mean[ti] - intercept - m.mean[fi] @ w
    return float(m.n * max(0.0, m.cov[ti, ti] - 2 * m.cov[fi, ti] @ w + w @ m.cov[np.ix_(fi, fi)] @ w + shift ** 2))


def lasso_objective(m: Moments, features, target, b, w, penalty):
    fi = m.index(features)
    ti = m.index([target])[0]
    s = m.cov[np.ix_(fi, fi)]
    r = m.cov[fi, ti]
    resid = m.cov[ti, ti] - 2 * r @ w + w @ s @ w + (m.mean[ti] - b - m.mean[fi] @ w) ** 2
    return 0.5 * resid + penalty * np.abs(w).sum()


def gradient_path(m: Moments, features: Sequence[str], target: str, eta: float, steps: int):
    """Full-batch gradient descent for least squares on standardized features plus a constant.

    theta <- theta - eta * (2/m) X'(X theta - y), from theta = 0. With the design
    standardized by population mean and deviation, X'X/m and X'y/m follow
    exactly from the moments, so each step costs O(d^2) and no scan.
    """
    fi = m.index(features)
    ti = m.index([target])[0]
    sd = np.sqrt(np.diag(m.cov)[fi])
    corr = m.cov[np.ix_(fi, fi)] / np.outer(sd, sd)
    d = len(fi)
    xtx = np.zeros((d + 1, d + 1))
    xtx[0, 0] = 1.0
    xtx[1:, 1:] = corr
    xty = np.concatenate([[m.mean[ti]], m.cov[fi, ti] / sd])
    theta = np.zeros(d + 1)
    path = []
    for step in range(1, steps + 1):
        theta = theta - eta * 2.0 * (xtx @ theta - xty)
        path.append((step, theta.copy()))
    return path


def coefficient_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table (one row per term) as a DataFrame."""
    return spark.createDataFrame(rows, schema)
