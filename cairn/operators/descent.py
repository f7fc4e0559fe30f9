"""Linear classifiers learned in small batches, with a falling rate and an early stop by validation rows.

The weights change after every batch, so batches come one after another; each is one pass of Spark over its rows, which
returns a few sums. A row's batch depends on its key and the epoch alone. Sums over whole-number features are exact, so the
perceptron's path doesn't depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.sampling import uniform

# Slope of a row's loss by its score; the label y is 1 or -1.
SLOPES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "squared": lambda score, y: 2 * (score - y),
    "perceptron": lambda score, y: np.where(y * score <= 0, -y, 0.0),
}


@dataclass
class Epoch:
    loss: str
    number: int
    errors: int
    weights: np.ndarray  # of the constant, then of the standardized features


def _scores(x: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Column by column, so that a row's score is the same in every batch."""
    score = np.full(len(x[0]), weights[0])
    for column, w in zip(x, weights[1:]):
        score += w * column
    return score


def _totals(rows: DataFrame, features: Sequence[str], measure: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> dict[int, float]:
    """Sum of ``measure`` over all rows, by place in its array; no entry if there are no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(len(features) + 1)]
                found = measure(x[1:], x[0])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    sums = rows.select("y", *[F.col(f"`{c}`") for c in features]).mapInArrow(run, "place int, value double")
    return dict(sums.groupBy("place").agg(F.sum("value")).collect())


def minibatch_paths(df: DataFrame, key: str, features: Sequence[str], label: str, losses: Sequence[str] = tuple(SLOPES), batches: int = 5,
                    epochs: int = 50, patience: int = 5, validation: float = 0.3,
                    rate: Callable[[int], float] = lambda t: 200 / (t + 1000)) -> list[Epoch]:
    """Weights and validation errors after each epoch, for every loss; ``label`` is 1 or anything else.

    Rows need a value in every column used. Features are standardized by the training rows' mean and population deviation,
    constant ones are 0. Batch t subtracts ``rate(t)`` times its mean gradient; a batch without rows only counts. A loss
    stops after ``patience`` epochs without a new lowest number of errors. No training rows give no epochs.
    """
    features = list(features)
    data = df.select(F.col(key).alias("_key"), (uniform(key, "v") < validation).alias("_held"),
                     F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("y"), *[F.col(f"`{c}`").cast("double") for c in features]).persist()
    train, held = data.where("not _held"), data.where("_held")
    facts = train.agg(F.count("*"), *[f(f"`{c}`") for f in (F.avg, F.stddev_pop, F.min, F.max) for c in features]).first()
    if facts[0] == 0:
        data.unpersist()
        return []
    mean, deviation, low, high = np.array(facts[1:], float).reshape(4, -1)
    scale = np.divide(1, deviation, out=np.zeros(len(features)), where=low < high)

    def raw(w: np.ndarray) -> np.ndarray:
        """Weights for features as they are, with the same scores."""
        own = w[1:] * scale
        return np.concatenate([[w[0] - mean @ own], own])

    weights = {loss: np.zeros(len(features) + 1) for loss in losses}
    best: dict[str, tuple[float, int]] = {loss: (np.inf, 0) for loss in losses}
    path: list[Epoch] = []
    for epoch in range(1, epochs + 1):
        running = [loss for loss in losses if epoch - 1 - best[loss][1] < patience]
        if not running:
            break
        batch = F.floor(uniform("_key", epoch) * batches)
        for b in range(batches):
            now = [(SLOPES[loss], raw(weights[loss])) for loss in running]

            def gradients(x: list[np.ndarray], y: np.ndarray) -> np.ndarray:
                slopes = [slope(_scores(x, w), y) for slope, w in now]
                return np.array([len(y), *[v for s in slopes for v in (s.sum(), *[(s * column).sum() for column in x])]], float)

            sums = _totals(train.where(batch == b), features, gradients)
            if not sums:
                continue
            found = np.array([sums[i] for i in range(len(sums))])
            step = rate((epoch - 1) * batches + b + 1) / found[0]
            for loss, total in zip(running, found[1:].reshape(len(running), -1)):
                weights[loss] = weights[loss] - step * np.concatenate([total[:1], (total[1:] - mean * total[0]) * scale])
        now_raw = [raw(weights[loss]) for loss in running]
        errors = _totals(held, features, lambda x, y: np.array([((_scores(x, w) > 0) != (y > 0)).sum() for w in now_raw], float))
        for k, loss in enumerate(running):
            path.append(Epoch(loss, epoch, int(errors.get(k, 0)), weights[loss]))
            if path[-1].errors < best[loss][0]:
                best[loss] = (path[-1].errors, epoch)
    data.unpersist()
    return path


def best_epoch(path: Sequence[Epoch], loss: str) -> Epoch:
    """The epoch with fewest validation errors, the earliest if tied."""
    return min((e for e in path if e.loss == loss), key=lambda e: (e.errors, e.number))
