import numpy as np

from cairn.plans import digits


def test_pixels_are_restored_by_vote_without_broadcasting_images(spark, tmp_path):
    rng = np.random.default_rng(5)
    images = rng.integers(0, 3, (40, 9)) * 100.0  # made up for the test
    spark.createDataFrame([(i, x.tolist(), 0) for i, x in enumerate(images)], "image_id long, pixels array<double>, label int").write.parquet(
        f"{tmp_path}/digit_images.parquet")
    out = digits.denoise_knn(spark, str(tmp_path), k=5, lo=0, hi=1)  # noise of 0
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    train = [i for i in range(40) if i % 7]
    rows = {r.image_id: r for r in out.collect()}
    assert sorted(rows) == list(range(0, 40, 7))
    for i, row in rows.items():
        near = sorted(train, key=lambda j: (((images[i] - images[j]) ** 2).sum(), j))[:5]
        votes = [images[near, p].tolist() for p in range(9)]
        assert row.restored == [min(set(v), key=lambda x: (-v.count(x), x)) for v in votes]
