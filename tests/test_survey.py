import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import survey as S
from tests.oracle import assert_same

CASES = [
    (S.describe, S.DESCRIBE_SQL, ["column"]),
    (S.profile, S.PROFILE_SQL, ["column"]),
    (S.drop_incomplete, S.DROP_INCOMPLETE_SQL, None),
    (S.value_counts, S.VALUE_COUNTS_SQL, ["column", "value"]),
    (S.bmi_roc_curve, S.BMI_ROC_CURVE_SQL, ["threshold"]),
    (S.bmi_roc_auc, S.BMI_ROC_AUC_SQL, None),
    (S.bmi_operating_point, S.BMI_OPERATING_POINT_SQL, None),
    (S.highbp_confusion, S.HIGHBP_CONFUSION_SQL, None),
    (S.seeded_split, S.SEEDED_SPLIT_SQL, None),
    (S.kfold, S.KFOLD_SQL, ["respondent_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_survey_matches_sql(spark, request, job, sql, key, where):
    data_dir = request.getfixturevalue(where)
    assert_same(job(spark, data_dir), sql, data_dir, key)


def test_kfold_sizes_balanced(spark, sf01):
    sizes = [r["count"] for r in S.kfold(spark, sf01).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_kfold_independent_of_partitioning(spark, sf01):
    a = {r[0]: r[1] for r in S.kfold(spark, sf01).collect()}
    from cairn.operators import sampling
    ids = S.load(spark, sf01).select(S.ID).distinct().repartition(13)
    b = {r[0]: r[1] for r in sampling.kfold(ids, S.ID, 5, S.SEED).select(S.ID, "fold").collect()}
    assert a == b


def _irls(x, y, iters=50):
    x1 = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x1 @ beta))
        w = p * (1 - p)
        beta = beta + np.linalg.solve(x1.T @ (x1 * w[:, None]), x1.T @ (y - p))
    return beta


def test_logistic_coefficients_match_newton(spark, sf01):
    got = {r["feature"]: r["coefficient"] for r in S.logistic_coefficients(spark, sf01).collect()}
    pdf = S.load(spark, sf01).dropna().toPandas()
    feats = S.feature_columns(S.load(spark, sf01))
    beta = _irls(pdf[feats].to_numpy(float), pdf[S.LABEL].to_numpy(float))
    want = dict(zip(feats + ["intercept"], beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-3, abs=1e-4)


def test_classifier_comparison_laws(spark, sf01):
    rows = S.classifier_comparison(spark, sf01, trees=10, rounds=5).collect()
    totals = {r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in rows}
    assert len(totals) == 1
    for r in rows:
        assert 0 <= r["accuracy"] <= 1 and r["error"] == pytest.approx(1 - r["accuracy"])
        assert 0.5 < r["auc"] <= 1


def test_cross_predict_broadcasts_no_answers(spark, sf01):
    joined = S._rows_by_fold(spark, sf01, 5, 42)._jdf.queryExecution().sparkPlan().toString()
    assert joined.index("SortMergeJoin") < joined.index("BroadcastHashJoin")  # the only broadcast: sizes of the folds' hash buckets


def test_cross_predict_covers_complete_rows(spark, sf01):
    out = S.cross_predict(spark, sf01)
    n = S.load(spark, sf01).dropna().count()
    assert out.count() == n
    assert out.filter((F.col("probability") <= 0) | (F.col("probability") >= 1)).count() == 0


def test_feature_importances_sum_to_one(spark, sf01):
    rows = S.feature_importances(spark, sf01, trees=10).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


def test_roc_points_give_the_compared_areas(spark, sf001, tmp_path):
    from cairn.plans import survey as S

    S.write_classifier_study(spark, sf001, str(tmp_path), trees=5, rounds=3)
    points = S.classifier_roc_points(spark, sf001, trees=5, rounds=3).toPandas()
    compared = spark.read.parquet(f"{tmp_path}/metrics").toPandas().set_index("model")
    assert spark.read.parquet(f"{tmp_path}/roc_points").count() == len(points)
    for model, curve in points.groupby("model"):
        curve = curve.sort_values("threshold", ascending=False)
        assert curve["threshold"].is_unique and (curve["tp"] + curve["fp"]).is_monotonic_increasing
        row, x, y = compared.loc[model], [0.0, *curve["fpr"]], [0.0, *curve["tpr"]]
        assert curve["tp"].iloc[-1] == row["tp"] + row["fn"] and curve["fp"].iloc[-1] == row["fp"] + row["tn"]
        area = sum((b - a) * (c + d) / 2 for a, b, c, d in zip(x, x[1:], y, y[1:]))
        assert abs(area - row["auc"]) < 1e-9
    ranks = spark.read.parquet(f"{tmp_path}/importances").groupBy("model").count().collect()
    assert {(r["model"], r["count"]) for r in ranks} == {("forest", 21), ("boosted", 21)}
