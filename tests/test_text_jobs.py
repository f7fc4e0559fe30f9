import pytest
from pyspark.sql import functions as F

from cairn.plans import corpus as C


def test_word_count_literal_case(spark):
    from cairn.operators.text import word_tokens
    # a made-up corpus line for the test
    rows = [("a " * 3 + "B! " * 4 + "x9 " * 5 + "the " * 900,)]
    df = spark.createDataFrame(rows, "text string").select(F.explode(word_tokens(F.col("text"))).alias("word"))
    got = {r["word"]: r["count"] for r in C.capped_counts(df).collect()}
    assert got == {"b": 4, "NOMBER": 5, "the": 800}


def test_distinct_terms_within_error(spark, sf01):
    est = {r["name"]: r["distinct_words"] for r in C.distinct_terms_approx(spark, sf01).collect()}
    exact = {r["name"]: r["distinct_tokens"] for r in C.book_profile(spark, sf01).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= (2 if v < 40 else 0.05 * v)
