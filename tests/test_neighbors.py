import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators.neighbors import knn, majority_vote
from cairn.plans import digits as D


def test_knn_blocked_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 6, size=(300, 2)).astype(float)  # many ties on purpose
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    got = knn(df, df, "id", "id", ["x", "y"], 4, exclude_self=True, block_rows=37).toPandas()
    for i in range(0, 300, 17):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(1))
        d[i] = np.inf
        order = sorted(range(300), key=lambda j: (d[j], j))[:4]
        mine = got[got.id == i].sort_values("rank")
        assert list(mine.nn_id) == order
        assert np.allclose(mine.distance, d[order])


def test_majority_vote_ties_to_smallest(spark):
    df = spark.createDataFrame([([3, 1, 3, 1, 2],), ([7],), ([2, 2, 9],)], "v array<int>")
    assert [r[0] for r in df.select(majority_vote(F.col("v"))).collect()] == [1, 7, 2]


def test_grid_knn_equals_blocked_search(spark):
    from cairn.operators.neighbors import knn_grid
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(size=(250, 2)), np.zeros((120, 2)),  # a third of the points share one spot
                     rng.integers(0, 4, size=(80, 2)).astype(float)])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    a = knn(df, df, "id", "id", ["x", "y"], 5, exclude_self=True).toPandas()
    b = knn_grid(df, df, "id", "id", ["x", "y"], 5, exclude_self=True, block_rows=40).toPandas()
    key = ["id", "rank"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) == 450 * 5
    assert (a.nn_id == b.nn_id).all() and np.allclose(a.distance, b.distance)


def test_each_pair_of_blocks_has_a_task(spark):
    points = spark.range(100).select("id", F.array(F.col("id").cast("double")).alias("x"))
    leaves = knn(points, points, "id", "id", "x", 2, block_rows=10)._jdf.queryExecution().sparkPlan().collectLeaves()
    assert [leaves.apply(i).execute().getNumPartitions() for i in range(leaves.size())] == [10, 10]  # each with each: 100 tasks


def test_digit_report_counts_every_held_out_image_once(spark, sf01):
    held_out = D.load(spark, sf01).where(D.is_test())
    assert sum(r.support for r in D.knn_report(spark, sf01).collect()) == held_out.count()
    assert "explode" not in D.knn_predictions(spark, sf01)._jdf.queryExecution().executedPlan().toString()  # no image is copied for a block
