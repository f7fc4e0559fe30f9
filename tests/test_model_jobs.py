"""Laws and brute-force checks for the model-selection, clustering and
resampling jobs (whose outputs depend on randomness or iteration)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import corpus as C
from cairn.plans import digits as D
from cairn.plans import tract as T
from cairn.plans import wine as WI
from tests.oracle import assert_same


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_knn_loo_press_matches_sql(spark, request, where):
    d = request.getfixturevalue(where)
    assert_same(T.knn_loo_press(spark, d), T.KNN_LOO_PRESS_SQL, d, ["k"], rel=1e-9)


def test_crime_analysis_laws(spark, sf01):
    rows = T.crime_analysis(spark, sf01).collect()
    assert [r["term"] for r in rows] == ["(Intercept)", "rm", "rad"]
    for r in rows:
        assert r["ci_low"] < r["estimate"] < r["ci_high"]
        assert 0 <= r["p_value"] <= 1
        assert r["t_value"] == pytest.approx(r["estimate"] / r["std_error"])


def test_kmeans_laws(spark, sf01):
    res = C.kmeans_result(spark, sf01, 5)
    assert 0 < len(res.sizes) <= 5 and all(n > 0 for n in res.sizes.values())
    from cairn.operators.cluster import _distances, _norms
    vec = C.book_vectors(spark, sf01)
    dist = _distances(vec, _norms(vec, "name"), res.centroids, "name", "cosine").toPandas()
    own = res.assignments.toPandas().set_index("name")
    for name, g in dist.groupby("name"):
        assert own.loc[name, "distance"] <= g.distance.min() + 0.1 + 1e-9
    with_terms = C.term_table(spark, sf01).select("name").distinct().count()
    assert len(own) == with_terms


def test_cluster_sweep_shape(spark, sf01):
    rows = C.cluster_sweep(spark, sf01, ks=[1, 2, 3]).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["clusters"] <= r["k"]
        if r["k"] <= 2:
            assert r["inter_density"] is None


def test_oob_curve_laws(spark, sf01):
    rows = WI.color_oob_curve(spark, sf01, trees=30).orderBy("trees").collect()
    assert [r["trees"] for r in rows] == list(range(1, 31))
    assert all(r["oob_error"] is None or 0 <= r["oob_error"] <= 1 for r in rows)
    assert rows[-1]["oob_error"] < 0.1


def test_wine_study_laws(spark, sf01):
    got = {(r["model"], r["metric"]): r["value"] for r in WI.quality_study(spark, sf01, trees=20).collect()}
    assert got[("quality", "rmse")] > 0
    white = WI.load(spark, sf01).agg(F.avg((F.col("color") == "white").cast("double"))).first()[0]
    assert got[("colour", "accuracy")] > white
    assert 0 <= got[("colour", "oob_error")] <= 1


def test_digit_models_laws(spark, sf01):
    got = {r["metric"]: r["value"] for r in D.five_detector(spark, sf01).collect()}
    assert got["auc"] > 0.9 and 0 <= got["recall_p90"] <= 1
    for r in D.neural_classifiers(spark, sf01, max_iter=30).collect():
        assert 0.5 < r["accuracy"] <= 1


def test_mc_dropout_probabilities(spark, sf01):
    out = D.mc_dropout_spread(spark, sf01, passes=3).toPandas()
    sums = out.groupby("image_id").mean_prob.sum()
    assert np.allclose(sums, 1.0)
    assert (out.groupby("image_id").pred.nunique() == 1).all()


def test_training_history_decreases(spark, sf01):
    rows = D.training_history(spark, sf01, max_iter=10).toPandas()
    for _, g in rows.groupby("model"):
        assert g.sort_values("iteration").objective.iloc[-1] < g.objective.iloc[0]
