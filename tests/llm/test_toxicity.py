import random

import numpy as np

from cairn.llm import toxicity


def _texts(n, seed):
    # Made-up syllables; texts marked 1 hold an invented insulting stem with varying endings.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(["ba", "lo", "ti", "re", "su"]) for _ in range(3)) for _ in range(rng.choice([5, 30, 200]))]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "gromk" + rng.choice(["a", "ox", "ino", "ers"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_buckets_are_distinct_and_ignore_case_and_marks():
    a, b = toxicity.ngram_buckets("Abcd, efgh"), toxicity.ngram_buckets("abcd  EFGH!!")
    assert sorted(a) == sorted(b) and len(set(a)) == len(a)
    assert len(toxicity.ngram_buckets("abcabcabcabc", (3,))) == 5
    assert len(toxicity.ngram_buckets(None)) == len(toxicity.ngram_buckets("")) == 0


def test_held_out_accuracy(spark):
    train = spark.createDataFrame([(t, y) for _, t, y in _texts(300, 1)] + [("no label", None)], "text string, label int")
    model = toxicity.fit(train)
    fresh = _texts(120, 2) + [(-1, None, 0), (-2, "", 0)]
    got = toxicity.score_texts(spark.createDataFrame(fresh, "id long, text string, toxic int"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_one_label_or_none(spark):
    model = toxicity.fit(spark.createDataFrame([("a", 1)], "text string, label int"))
    assert model.score("anything") > 0.99
    assert toxicity.fit(spark.createDataFrame([], "text string, label int")).score("anything") < 0.01


def test_held_out_rows_do_not_shape_the_model(spark):
    rows = _texts(300, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra int")
    labels = docs.select("doc_id", toxicity.F.col("extra").alias("toxic"))
    turned = labels.withColumn("toxic", toxicity.F.when(toxicity.held_out(toxicity.F.col("doc_id")), 1 - toxicity.F.col("toxic"))
                               .otherwise(toxicity.F.col("toxic")))
    a, b = toxicity.fit_on_labels(docs, labels), toxicity.fit_on_labels(docs, turned)
    assert np.allclose(a.weights, b.weights) and a.intercept == b.intercept
