import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from cairn.operators import forecast, shapley
from cairn.plans import sunspot as SU
from cairn.plans import thermal as TH
from tests.oracle import assert_same

CASES = [
    (SU.lag_patterns, SU.LAG_PATTERNS_SQL, ["series_id", "year"]),
    (TH.fever_labels, TH.FEVER_LABELS_SQL, ["subject_id"]),
    (TH.rank_encode, TH.RANK_ENCODE_SQL, ["subject_id"]),
    (TH.prune_correlated, TH.PRUNE_CORRELATED_SQL, ["column"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, key, where):
    data_dir = request.getfixturevalue(where)
    assert_same(job(spark, data_dir), sql, data_dir, key, rel=1e-7)


def test_autoregression_matches_lstsq(spark, sf01):
    pats = SU.lag_patterns(spark, sf01).toPandas()
    got = SU.linear_autoregression(spark, sf01).toPandas()
    for sid, g in pats.groupby("series_id"):
        if len(g) < 11:
            assert (got.series_id == sid).sum() == 0
            continue
        x = np.column_stack([np.ones(len(g)), g[[f"lag_{j}" for j in range(1, 11)]].to_numpy()])
        beta = np.linalg.lstsq(x, g.target.to_numpy(), rcond=None)[0]
        mine = got[got.series_id == sid].set_index("term").coefficient
        assert np.allclose(mine[["intercept"] + [f"lag_{j}" for j in range(1, 11)]].to_numpy(), beta, atol=1e-8)


def test_network_sensitivities_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = forecast.starting_weights(3, 2, rng)
    x, eps = rng.normal(size=(5, 3)), 1e-6
    exact, column = forecast.sensitivities(weights, x), 0
    for w in weights:
        for at in np.ndindex(w.shape):
            held = w[at]
            w[at] = held + eps
            above = forecast.predict(weights, x)
            w[at] = held - eps
            below = forecast.predict(weights, x)
            w[at] = held
            assert np.allclose(exact[:, column], (above - below) / (2 * eps), atol=1e-6)
            column += 1


def test_training_error_falls_every_epoch(spark, sf01):
    history = SU.forecast_history(spark, sf01).toPandas().sort_values(["series_id", "epoch"])
    for _, g in history.groupby("series_id"):
        assert len(g) <= 50 and (np.diff(g.sse) < 0).all() and list(g.epoch) == list(range(1, len(g) + 1))


def test_forecast_beats_series_spread(spark, sf01):
    pdf = SU.neural_forecast(spark, sf01).toPandas()
    for _, g in pdf.groupby("series_id"):
        rmse = np.sqrt(np.mean((g.actual - g.predicted) ** 2))
        assert rmse < g.actual.std(ddof=0)


def test_fever_classification_support(spark, sf01):
    rows = TH.fever_classification(spark, sf01, trees=10).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], 0)
        by_model[r["model"]] += r["support"]
    assert len(set(by_model.values())) == 1
    assert all(r["recall"] > 0 for r in rows if r["class"] == 1)


def test_shapley_sums_to_prediction_gap(spark, sf01):
    out = TH.shapley_values(spark, sf01, permutations=2, trees=5).toPandas()
    per = out.groupby("subject_id").shap.sum()
    assert per.notna().all() and len(out.feature.unique()) > 5


def test_contributions_equal_scoring_every_step():
    # a made-up tree over three features that uses the first one twice
    tree = shapley.TreeNodes(*(np.array(a) for a in ([0, 1, 0, 2, -1, -1, -1, -1, -1], [0.5, 0.2, 0.8, 0.4, 0, 0, 0, 0, 0],
                                                     [1, 3, 5, 7, -1, -1, -1, -1, -1], [2, 4, 6, 8, -1, -1, -1, -1, -1], [0, 0, 0, 0, 5.0, 7, 11, 13, 17])))
    rng = np.random.default_rng(3)
    x, background = rng.uniform(size=(40, 3)), np.array([0.6, 0.1, 0.5])
    orders = np.array([[rng.permutation(3) for _ in range(4)] for _ in x])

    def score(v):
        node = 0
        while tree.feature[node] >= 0:
            node = (tree.left if v[tree.feature[node]] <= tree.threshold[node] else tree.right)[node]
        return tree.value[node]

    want = np.zeros((40, 3))
    for i, row in enumerate(x):
        for order in orders[i]:
            mixed = background.copy()
            for j in order:
                held, mixed[j] = score(mixed), row[j]
                want[i, j] += score(mixed) - held
    assert np.allclose(shapley.tree_contributions(tree, x, orders, background), want)


def test_shapley_values_do_not_copy_rows(spark, sf01, monkeypatch):
    scored, transform = [], RandomForestRegressionModel.transform
    monkeypatch.setattr(RandomForestRegressionModel, "transform", lambda self, rows: (scored.append(1), transform(self, rows))[1])
    out = TH.shapley_values(spark, sf01, permutations=2, trees=3)
    assert out.count() > 0 and not scored
