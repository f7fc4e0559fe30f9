import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import cluster


@pytest.mark.parametrize("measure", ["cosine", "euclidean"])
def test_nearest_centres_of_all_settings_equal_a_full_comparison(spark, measure):
    rng = np.random.default_rng(5)
    x = np.where(rng.random((40, 12)) < 0.4, rng.random((40, 12)) + 0.1, 0)
    x[:, 0] = 1
    rows = [(f"d{i:02d}", f"t{j}", float(w)) for i, own in enumerate(x) for j, w in enumerate(own) if w]
    vectors = spark.createDataFrame(rows, "name string, term string, w double")
    norms = vectors.groupBy("name").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("_norm"))
    settings = {0: [3, 8], 1: [3, 8, 21, 30]}
    chosen = {(i, c): f"d{d:02d}" for i, own in settings.items() for c, d in enumerate(own)}
    centres, lengths = cluster._documents_as_centres(vectors, "name", chosen)
    assert centres.count() == (x[settings[1]] > 0).any(axis=0).sum()  # a row for each term, whatever the number of centres
    near = cluster._nearest_centres(vectors, norms, centres, lengths, "name", {0: measure, 1: measure})
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for r in near.collect():
        d = int(r.name[1:])
        for i, own in settings.items():
            far = 1 - unit[own] @ unit[d] if measure == "cosine" else np.linalg.norm(x[own] - x[d], axis=1)
            assert r[f"b{i}"].cluster == far.argmin() and abs(r[f"b{i}"].distance - far.min()) < 1e-7
