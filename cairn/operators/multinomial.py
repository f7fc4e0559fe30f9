"""Multinomial logistic regression by Newton steps, with standard errors.

Each step needs the log-likelihood, its gradient and the information matrix. All three are sums over rows: every task adds up
its own, Spark adds up the tasks', and the driver solves a system as large as the number of coefficients. Standard errors
come from the inverse of the last information matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.stats import deviation


@dataclass
class MultinomialFit:
    classes: list[str]  # the first is the baseline
    features: list[str]
    coefficients: np.ndarray  # a row for each other class, the intercept first
    std_errors: np.ndarray  # nan for a feature that is constant in the fit
    log_likelihood: float

    @property
    def deviance(self) -> float:
        return -2 * self.log_likelihood

    @property
    def aic(self) -> float:
        return self.deviance + 2 * int(np.isfinite(self.std_errors).sum())

    def probabilities(self) -> Column:
        """Array of class probabilities of a row, in the order of ``classes``."""
        scores = F.array(F.lit(0.0), *[
            sum((F.lit(float(b)) * F.col(f"`{f}`") for f, b in zip(self.features, row[1:])), F.lit(float(row[0]))) for row in self.coefficients])
        # Scores are taken from the largest, so that none overflows.
        powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        return F.transform(powers, lambda p: p / total)


def _row_sums(x: np.ndarray, y: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Log-likelihood, gradient and information matrix of rows ``x`` of classes ``y``, in one vector."""
    scores = np.column_stack([np.zeros(len(x)), x @ b.T])
    scores -= scores.max(axis=1, keepdims=True)
    log_p = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    p = np.exp(log_p[:, 1:])
    others = np.arange(1, len(b) + 1)
    gradient = ((y[:, None] == others) - p).T @ x
    spread = -p[:, :, None] * p[:, None, :]
    spread[:, others - 1, others - 1] += p
    information = np.einsum("rab,ri,rj->aibj", spread, x, x, optimize=True)
    return np.concatenate([[log_p[np.arange(len(x)), y].sum()], gradient.ravel(), information.ravel()])


def fit_multinomial(df: DataFrame, features: Sequence[str], label: str, baseline: str | None = None, steps: int = 40) -> MultinomialFit:
    """Unpenalized maximum-likelihood fit on the rows with every feature and the label present.

    Classes are the labels found, in order, after ``baseline``. Where classes can be told apart perfectly the likelihood has no maximum;
    the coefficients are then those after the last step, when no probability changes noticeably any more.
    """
    features = list(features)
    columns = [F.col(f"`{f}`").cast("double") for f in features]
    rows = df.dropna(subset=[*features, label])
    classes = sorted(r[0] for r in rows.select(label).distinct().collect())
    if baseline in classes:
        classes = [baseline, *(c for c in classes if c != baseline)]
    facts = rows.agg(*[F.avg(c) for c in columns], *[deviation(c) for c in columns]).first()
    if len(classes) < 2:
        raise ValueError(f"{label} has fewer than two classes")
    mean, scale = np.array(facts[:len(features)]), np.array(facts[len(features):])
    varies = np.flatnonzero(scale)
    code = F.array_position(F.lit(classes), F.col(f"`{label}`")) - 1
    # The rows are read once for every step.
    data = rows.select(code.cast("int").alias("y"), F.array(*columns).alias("x")).persist()

    def sums(b: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                x = batch.column("x").flatten().to_numpy().reshape(-1, len(features))
                x = np.column_stack([np.ones(len(x)), (x[:, varies] - mean[varies]) / scale[varies]])
                for k in range(0, len(x), 2000):
                    total = total + _row_sums(x[k:k + 2000], batch.column("y").to_numpy()[k:k + 2000], b)
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["k", "v"])

        found = data.mapInArrow(run, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
        return np.array([r.v for r in sorted(found)])

    b = np.zeros((len(classes) - 1, len(varies) + 1))
    now = sums(b)
    for _ in range(steps):
        gradient, information = now[1:b.size + 1], now[b.size + 1:].reshape(b.size, b.size)
        step = np.linalg.lstsq(information, gradient, rcond=1e-12)[0].reshape(b.shape)
        gain = float(gradient @ step.ravel())
        while gain > 1e-10:
            then = sums(b + step)
            if then[0] >= now[0]:
                break
            step, gain = step / 2, gain / 2
        if gain <= 1e-10:
            break
        b, now = b + step, then
    data.unpersist()
    covariance = np.linalg.pinv(now[b.size + 1:].reshape(b.size, b.size), rcond=1e-14, hermitian=True)
    # Back from scaled to original features; constant ones keep coefficient 0.
    back = np.diag(np.concatenate([[1.0], 1 / scale[varies]]))
    back[0, 1:] = -mean[varies] / scale[varies]
    every = np.kron(np.eye(len(b)), back)
    errors = np.sqrt(np.diag(every @ covariance @ every.T)).reshape(b.shape)
    coefficients, std_errors = np.zeros((len(b), len(features) + 1)), np.full((len(b), len(features) + 1), np.nan)
    place = np.concatenate([[0], varies + 1])
    coefficients[:, place], std_errors[:, place] = b @ back.T, errors
    return MultinomialFit(classes, features, coefficients, std_errors, float(now[0]))
