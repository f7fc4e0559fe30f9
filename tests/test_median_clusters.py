import random

import numpy as np

from cairn.operators.median_clusters import median_clusters


def _check(spark, books, k, want_clusters):
    terms = sorted({t for b in books.values() for t in b})
    rows = [(name, t, float(w)) for name, b in books.items() for t, w in b.items()]
    result = median_clusters(spark.createDataFrame(rows, "name string, term string, w double"), "name", k)
    got = {r["name"]: r for r in result.assignments.collect()}
    assert set(got) == set(books)
    vector = {n: np.array([b.get(t, 0.0) for t in terms]) for n, b in books.items()}
    clusters = sorted({r["cluster"] for r in got.values()})
    assert clusters == list(range(want_clusters))
    centres = {c: np.median([vector[n] for n in books if got[n]["cluster"] == c], axis=0) for c in clusters}
    listed = {(r["cluster"], r["term"]): r["w"] for r in result.centroids.collect()}
    assert all(np.isclose(listed.get((c, t), 0.0), centres[c][i]) for c in clusters for i, t in enumerate(terms))
    for n, v in vector.items():
        distance = {c: np.abs(v - centres[c]).sum() for c in clusters}
        assert np.isclose(got[n]["distance"], distance[got[n]["cluster"]])
        assert got[n]["distance"] <= min(distance.values()) + 0.1 + 1e-9


def test_centres_are_medians_and_books_are_near_theirs(spark):
    rng = random.Random(5)
    books = {}
    for k in range(60):
        topic = k % 4
        books[f"b{k}"] = {f"t{topic}_{j}": rng.choice([0.5, 1.0, rng.random() + 0.1]) for j in range(8) if rng.random() < 0.8} | {
            "everywhere": 0.0, f"own{k}": rng.random() / 4 + 0.01}
    _check(spark, books, 4, 4)


def test_fewer_distinct_books_than_clusters(spark):
    books = {f"b{k}": [{"a": 1.0}, {"b": 2.0, "zero": 0.0}, {"zero": 0.0}][k % 3] for k in range(7)}
    _check(spark, books, 10, 3)
    none = spark.createDataFrame([], "name string, term string, w double")
    assert median_clusters(none, "name", 10).assignments.count() == 0
