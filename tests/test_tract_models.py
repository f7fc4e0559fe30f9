"""Crime models of the tracts against plain NumPy."""

import hashlib

import numpy as np
import pytest

from cairn.operators import linear
from cairn.plans import tract as T


@pytest.fixture(scope="module")
def tracts(spark, sf01):
    return T.load(spark, sf01).toPandas().set_index("tract_id").astype(float)


def _design(pdf, cols):
    return np.column_stack([np.ones(len(pdf)), pdf[cols].to_numpy()])


def test_influence(spark, sf01, tracts):
    got = T.influence_diagnostics(spark, sf01).toPandas().set_index("tract_id").loc[tracts.index]
    x, y = _design(tracts, ["rm", "rad"]), tracts["crim"].to_numpy()
    hat = x @ np.linalg.inv(x.T @ x) @ x.T
    residual, h = y - hat @ y, np.diag(hat)
    s = np.sqrt(residual @ residual / (len(y) - 3))
    standard = residual / (s * np.sqrt(1 - h))
    for name, want in [("fitted", hat @ y), ("residual", residual), ("leverage", h), ("std_residual", standard),
                       ("cooks_distance", standard ** 2 * h / (3 * (1 - h)))]:
        assert np.allclose(got[name], want, rtol=1e-6, atol=1e-9), name
    summary = T.residual_summary(spark, sf01).first()
    assert np.allclose(list(summary), np.quantile(residual, [0, 0.25, 0.5, 0.75, 1]), atol=1e-9)


def test_penalty_search(spark, sf01, tracts):
    """Each fit meets the conditions of a minimum, and errors equal those of its predictions row by row."""
    rows = {(r["l1_ratio"], r["alpha"]): r for r in T.penalty_search(spark, sf01).collect()}
    assert len(rows) == 12 and sum(r["chosen"] for r in rows.values()) == 1
    assert min(rows.values(), key=lambda r: r["cv_rmse"])["chosen"]
    fold = np.array([int(hashlib.md5(f"fold:{k}".encode()).hexdigest()[:8], 16) % 10 for k in tracts.index])
    x, y = tracts[T.PREDICTORS].to_numpy(), tracts["crim"].to_numpy()
    for (ratio, alpha), row in rows.items():
        total = 0.0
        for f in range(10):
            a, b = x[fold != f], y[fold != f]
            full = np.column_stack([b, a])
            m = linear.Moments(["crim", *T.PREDICTORS], len(b), full.mean(axis=0), np.cov(full.T, bias=True))
            intercept, w = linear.elastic_net_from_moments(m, T.PREDICTORS, "crim", alpha, ratio)
            slope = a.T @ (b - intercept - a @ w) / len(b) - alpha * (1 - ratio) * w
            limit, slack = alpha * ratio, 1e-6 * a.std(axis=0) * b.std()
            assert (np.abs(slope) <= limit + slack).all() and (np.abs(slope - limit * np.sign(w)) <= slack)[w != 0].all()
            total += ((y[fold == f] - intercept - x[fold == f] @ w) ** 2).sum()
        assert np.isclose(row["cv_rmse"], np.sqrt(total / len(y)), rtol=1e-7)
    assert T.chosen_penalty_coefficients(spark, sf01).count() == 13


def test_crime_of_held_out_tracts(spark, sf01, tracts):
    got = T.crime_test_predictions(spark, sf01).toPandas().pivot(index="tract_id", columns="model", values="predicted")
    test, train = tracts.loc[got.index], tracts.drop(got.index)
    assert len(train) == int(0.66 * len(tracts))
    for model, cols in [("screened", T.FIVE), ("final", ["rm", "rad"])]:
        w = np.linalg.lstsq(_design(train, cols), train["crim"].to_numpy(), rcond=None)[0]
        assert np.allclose(got[model], _design(test, cols) @ w, rtol=1e-6, atol=1e-8)
    train = train.sort_index()
    away = np.sqrt(((test[["rm", "rad"]].to_numpy()[:, None] - train[["rm", "rad"]].to_numpy()[None]) ** 2).sum(axis=2))
    nearest = np.argsort(away, axis=1, kind="stable")
    for k in (1, 2, 3):
        assert np.allclose(got[f"knn_{k}"], train["crim"].to_numpy()[nearest[:, :k]].mean(axis=1))
    errors = {r["model"]: r["test_rmse"] for r in T.crime_test_errors(spark, sf01).collect()}
    assert np.isclose(errors["final"], np.sqrt(((got["final"] - test["crim"]) ** 2).mean()))
