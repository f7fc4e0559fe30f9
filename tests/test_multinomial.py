import math

import numpy as np
import pytest

from cairn.operators.multinomial import fit_multinomial
from cairn.plans import tract


def log_likelihood(b, x, y):
    scores = np.column_stack([np.zeros(len(x)), x @ b.T])
    return sum(s[k] - math.log(sum(math.exp(v - max(s)) for v in s)) - max(s) for s, k in zip(scores, y))


def second_derivatives(f, at, h=1e-3):
    """Matrix of second derivatives by differences."""
    out, eye = np.zeros((at.size, at.size)), np.eye(at.size) * h
    move = lambda d: f(at + d.reshape(at.shape))
    for i in range(at.size):
        for j in range(i + 1):
            a, b = eye[i], eye[j]
            out[i, j] = out[j, i] = (move(a + b) - move(a - b) - move(b - a) + move(-a - b)) / (4 * h * h)
    return out


def test_fit_is_the_maximum_with_its_standard_errors(spark):
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.normal(3, 2, 400), rng.integers(0, 2, 400), np.full(400, 7.0)])
    chance = np.exp(np.column_stack([np.zeros(400), 0.5 * x[:, 0] - 1, x[:, 1] - 0.2 * x[:, 0]]))
    y = [int(rng.choice(3, p=c / c.sum())) for c in chance]
    rows = [(*map(float, r), "bac"[k]) for r, k in zip(x, y)] + [(None, 1.0, 7.0, "a"), (1.0, 1.0, 7.0, None)]
    df = spark.createDataFrame(rows, "u double, v double, w double, c string").repartition(5)
    fit = fit_multinomial(df, ["u", "v", "w"], "c", baseline="b")
    assert fit.classes == ["b", "a", "c"]
    design = np.column_stack([np.ones(400), x[:, :2]])
    value = lambda b: log_likelihood(b, design, y)
    b = fit.coefficients[:, :3]
    assert fit.log_likelihood == pytest.approx(value(b), rel=1e-10)
    for i in np.ndindex(b.shape):  # no coefficient can be moved to gain anything
        step = np.zeros(b.shape)
        step[i] = 1e-4
        assert abs(value(b + step) - value(b - step)) / 2e-4 < 1e-3
    errors = np.sqrt(np.diag(np.linalg.inv(-second_derivatives(value, b)))).reshape(b.shape)
    assert np.allclose(fit.std_errors[:, :3], errors, rtol=1e-3)
    assert np.isnan(fit.std_errors[:, 3]).all() and (fit.coefficients[:, 3] == 0).all()
    assert fit.aic == pytest.approx(fit.deviance + 12)
    p = np.array([r.p for r in df.limit(50).dropna().select(fit.probabilities().alias("p")).collect()])
    assert np.allclose(p.sum(axis=1), 1)


def test_classes_that_can_be_told_apart(spark):
    df = spark.createDataFrame([(float(i), "low" if i < 20 else "high") for i in range(40)], "x double, c string")
    fit = fit_multinomial(df, ["x"], "c")
    assert fit.deviance < 1e-3


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_crime_class_study(spark, request, where):
    data_dir = request.getfixturevalue(where)
    classes = {r.tract_id: r.crime_class for r in tract.crime_classes(spark, data_dir).collect()}
    rows = tract.crime_class_predictions(spark, data_dir).collect()
    assert all(r.crime_class == classes[r.tract_id] for r in rows)
    for name in ("low", "medium", "high"):
        n = sum(c == name for c in classes.values())
        assert sum(r.crime_class == name for r in rows) == n - math.ceil(0.66 * n - 1e-9)
    for r in rows:
        shares = {"low": r.p_low, "medium": r.p_medium, "high": r.p_high}
        assert sum(shares.values()) == pytest.approx(1) and shares[r.predicted] == max(shares.values())
    assert sum(r.predicted == r.crime_class for r in rows) > 0.6 * len(rows)
    table = tract.crime_class_coefficients(spark, data_dir).collect()
    assert len(table) == 16 and all(r.std_error is None or r.std_error > 0 for r in table)
    assert sum(r["count"] for r in tract.crime_class_confusion(spark, data_dir).collect()) == len(rows)
