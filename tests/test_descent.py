import hashlib
import random

import numpy as np
import pytest

from cairn.operators.descent import best_epoch, minibatch_paths


def _draw(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def _plain_path(rows, loss, patience=5, epochs=50):
    """The same path by a plain loop over (key, label, features), for comparison."""
    held = [r for r in rows if _draw(f"v:{r[0]}") < 0.3]
    train = [r for r in rows if _draw(f"v:{r[0]}") >= 0.3]
    x = np.array([r[2:] for r in train], float)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[x.min(axis=0) == x.max(axis=0)] = np.inf
    design = lambda part: np.column_stack([np.ones(len(part)), (np.array([r[2:] for r in part], float) - mean) / sd])
    y = lambda part: np.array([1 if r[1] == 1 else -1 for r in part])
    a, b, w, t, out, best = design(train), y(train), np.zeros(x.shape[1] + 1), 0, [], (np.inf, 0)
    for epoch in range(1, epochs + 1):
        batch = np.array([int(5 * _draw(f"{epoch}:{r[0]}")) for r in train])
        for k in range(5):
            t += 1
            xs, ys = a[batch == k], b[batch == k]
            if len(xs):
                s = xs @ w
                slope = 2 * (s - ys) if loss == "squared" else np.where(ys * s <= 0, -ys, 0)
                w = w - 200 / (t + 1000) * (slope[:, None] * xs).mean(axis=0)
        errors = int(((design(held) @ w > 0) != (y(held) > 0)).sum())
        out.append((epoch, errors, float(np.linalg.norm(w))))
        if errors < best[0]:
            best = (errors, epoch)
        if epoch - best[1] >= patience:
            break
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_path_equals_a_plain_loop(spark, partitions):
    rng = random.Random(3)
    rows = []
    for k in range(300):
        a, b = rng.randint(0, 9), rng.randint(0, 4)
        rows.append((k, int(a + 2 * b + rng.gauss(0, 2) > 8), a, b, 5))
    df = spark.createDataFrame(rows + rows[:20], "id long, y int, a int, b int, same int").repartition(partitions)
    path = minibatch_paths(df, "id", ["a", "b", "same"], "y")
    for loss in ("squared", "perceptron"):
        got = [(e.number, e.errors, float(np.linalg.norm(e.weights))) for e in path if e.loss == loss]
        want = _plain_path(rows + rows[:20], loss)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want], rtol=1e-9)
        assert best_epoch(path, loss).errors == min(g[1] for g in got)


def test_no_rows_no_epochs(spark):
    assert minibatch_paths(spark.createDataFrame([], "id long, y int, a int"), "id", ["a"], "y") == []
