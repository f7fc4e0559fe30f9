"""Wine, tract and heart jobs: reference SQL where it states the result,
NumPy brute force for the fitted models."""

import numpy as np
import pytest

from cairn.functions.distributions import t_quantile, t_two_sided_p
from cairn.plans import heart as H
from cairn.plans import tract as T
from cairn.plans import wine as WI
from tests.oracle import assert_same

CASES = [
    (WI.column_totals, WI.COLUMN_TOTALS_SQL, ["column"]),
    (WI.group_means, WI.GROUP_MEANS_SQL, ["color", "column"]),
    (WI.histograms, WI.HISTOGRAMS_SQL, ["column", "bin"]),
    (WI.iqr_filter, WI.IQR_FILTER_SQL, ["sample_id"]),
    (WI.fence_violations, WI.FENCE_VIOLATIONS_SQL, ["sample_id", "column"]),
    (WI.quality_counts, WI.QUALITY_COUNTS_SQL, ["color", "quality"]),
    (WI.duplicate_measurements, WI.DUPLICATE_MEASUREMENTS_SQL, ["first_id"]),
    (T.corr_matrix, T.CORR_MATRIX_SQL, ["a", "b"]),
    (T.gram_matrix, T.GRAM_MATRIX_SQL, ["a", "b"]),
    (T.trend_lines, T.TREND_LINES_SQL, ["feature"]),
    (T.crime_classes, T.CRIME_CLASSES_SQL, ["tract_id"]),
    (H.null_rows, H.NULL_ROWS_SQL, ["patient_id"]),
    (H.zscore_outliers, H.ZSCORE_OUTLIERS_SQL, ["patient_id", "column"]),
    (H.clean_table, H.CLEAN_TABLE_SQL, ["patient_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, key, where):
    data_dir = request.getfixturevalue(where)
    assert_same(job(spark, data_dir), sql, data_dir, key, rel=1e-6)


def _xy(spark, data_dir, feats, target="crim"):
    pdf = T.load(spark, data_dir).toPandas()
    return pdf[feats].to_numpy(float), pdf[target].to_numpy(float)


def test_ols_matches_lstsq(spark, sf01):
    x, y = _xy(spark, sf01, T.FIVE)
    x1 = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(x1, y, rcond=None)
    resid = y - x1 @ beta
    n, p = x1.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(sigma2 * np.diag(np.linalg.inv(x1.T @ x1)))
    got = T.crime_ols(spark, sf01).toPandas().set_index("term")
    names = ["(Intercept)"] + T.FIVE
    assert np.allclose(got.loc[names, "estimate"], beta, rtol=1e-7, atol=1e-9)
    assert np.allclose(got.loc[names, "std_error"], se, rtol=1e-6)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert got["r2"].iloc[0] == pytest.approx(r2, rel=1e-8)


def test_t_distribution_known_values():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, rel=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959966, rel=1e-5)


def test_confint_law(spark, sf01):
    for r in T.crime_confint(spark, sf01).collect():
        assert r["ci_low"] < r["estimate"] < r["ci_high"]


def test_ridge_closed_form(spark, sf01):
    x, y = _xy(spark, sf01, T.PREDICTORS)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    b = y.mean() - x.mean(0) @ w
    got = T.ridge_regression(spark, sf01).toPandas().set_index("term")["coefficient"]
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    assert np.allclose(got[T.PREDICTORS].to_numpy(), w, rtol=1e-6, atol=1e-9)


def test_lasso_is_optimal(spark, sf01):
    x, y = _xy(spark, sf01, T.PREDICTORS)
    got = T.lasso_regression(spark, sf01).toPandas().set_index("term")["coefficient"]
    b, w = got["intercept"], got[T.PREDICTORS].to_numpy()
    n = len(y)

    def obj(b, w):
        r = y - b - x @ w
        return r @ r / (2 * n) + 0.1 * np.abs(w).sum()

    base = obj(b, w)
    rng = np.random.default_rng(0)
    for _ in range(200):
        dw = rng.normal(scale=1e-4, size=w.shape) * (np.abs(w) + 1e-3)
        assert obj(b, w + dw) >= base - 1e-9 * abs(base)
    # subgradient optimality on the centered problem
    r = (y - y.mean()) - (x - x.mean(0)) @ w
    g = (x - x.mean(0)).T @ r / n
    for j in range(len(w)):
        if w[j] != 0:
            assert g[j] == pytest.approx(0.1 * np.sign(w[j]), abs=1e-6)
        else:
            assert abs(g[j]) <= 0.1 + 1e-6


def test_gradient_path_matches_loop(spark, sf01):
    x, y = _xy(spark, sf01, ["rm", "rad"])
    z = (x - x.mean(0)) / x.std(0)
    X = np.column_stack([np.ones(len(z)), z])
    theta = np.zeros(3)
    for _ in range(1000):
        theta = theta - 0.1 * (2 / len(y)) * X.T @ (X @ theta - y)
    got = T.gradient_fit(spark, sf01).filter("step = 1000").toPandas().set_index("term")["value"]
    assert np.allclose(got[["intercept", "rm", "rad"]].to_numpy(), theta, rtol=1e-8)


def test_polynomial_matches_lstsq(spark, sf01):
    x, y = _xy(spark, sf01, ["rm"])
    X = np.column_stack([np.ones(len(x)), x[:, 0], x[:, 0] ** 2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    got = T.polynomial_regression(spark, sf01).toPandas().set_index("term")["coefficient"]
    assert np.allclose(got[["intercept", "rm", "rm^2"]].to_numpy(), beta, rtol=1e-6)


def test_backward_elimination_runs(spark, sf01):
    steps = T.backward_elimination(spark, sf01).collect()
    assert all(r["p_value"] > 0.05 for r in steps)
    assert [r["step"] for r in steps] == list(range(1, len(steps) + 1))


def test_find_correlation_leaves_no_pair_above_cutoff(spark, sf01):
    from cairn.operators import stats
    dropped = {r["column"] for r in T.find_correlation(spark, sf01).collect()}
    keep = [c for c in T.PREDICTORS if c not in dropped]
    corr = stats.corr_matrix_local(T.load(spark, sf01), keep)
    off = np.abs(corr[~np.eye(len(keep), dtype=bool)])
    assert (off <= 0.5).all()


def test_find_correlation_small_case():
    from cairn.operators.features import find_correlation
    c = np.array([[1, .9, .1], [.9, 1, .2], [.1, .2, 1]])
    assert find_correlation(c, ["a", "b", "c"], 0.5) == ["b"]


def test_multinomial_deviance_positive(spark, sf01):
    rows = T.multinomial_classes(spark, sf01).collect()
    assert len(rows) == 26 and rows[0]["deviance"] > 0
    assert rows[0]["aic"] == pytest.approx(rows[0]["deviance"] + 52)


def test_pearson_tests_against_numpy(spark, sf01):
    pdf = H.load(spark, sf01).toPandas()
    got = H.pearson_tests(spark, sf01).toPandas().set_index("feature")
    for f in H.FEATURES:
        d = pdf[[f, "num"]].dropna()
        r = np.corrcoef(d[f], d["num"])[0, 1]
        assert got.loc[f, "n"] == len(d)
        assert got.loc[f, "r"] == pytest.approx(r, rel=1e-9)


def test_select_by_pvalue_consistent(spark, sf01):
    rows = H.select_by_pvalue(spark, sf01).collect()
    for r in rows:
        assert r["kept"] == (r["p_value"] is not None and r["p_value"] < 0.05)
        assert (r["removal_order"] is None) == r["kept"]


def test_ols_holdout_laws(spark, sf01):
    r = H.ols_holdout(spark, sf01).first()
    assert r["train_rows"] + r["test_rows"] == H.complete_rows(spark, sf01).count()
    assert 0 < r["r2"] <= 1


def test_wine_elimination_and_correlation(spark, sf01):
    steps = WI.quality_elimination(spark, sf01).collect()
    assert all(s["p_value"] > 0.05 for s in steps)
    dropped = [r["column"] for r in WI.find_correlation(spark, sf01).collect()]
    assert len(set(dropped)) == len(dropped)


def test_removed_patients_are_those_not_in_the_clean_table(spark, odd_dir):
    every, kept = ({r.patient_id for r in df.collect()} for df in (H.load(spark, odd_dir), H.clean_table(spark, odd_dir)))
    removed = H.removed_patients(spark, odd_dir).collect()
    assert {r.patient_id for r in removed} == every - kept and all(r.columns for r in removed)
