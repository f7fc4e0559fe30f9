import math

from pyspark.sql import functions as F

from cairn.llm import mixing


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 7.5, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        total = 0.0
        for k, got in enumerate(steps):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) if rate else float(k == 0)
            assert math.isclose(got, total, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(steps[-1], 1, rel_tol=1e-9)


def test_mix_meets_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("abcde").alias("text"), F.lit(1).alias("row"), F.lit(2).alias("times"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "small").alias("source"))
    weights = spark.createDataFrame([("hot", 1.0), ("small", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights=weights).cache()
    assert mixed.columns == docs.columns
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, want in (("hot", 1500), ("small", 3000), (None, 1500)):  # the absent source's weight does not count
        assert abs(n[source] - want) < 6 * math.sqrt(want)
    again = mixing.mix(docs.repartition(5), weights=weights)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0
    ids = [r.doc_id for r in mixed.collect()]
    assert ids != sorted(ids)
    assert n["hot"] / 4000 < mixing.mix(docs, temperature=1.0).where("source = 'hot'").count() / 4000


def test_empty_and_null_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "text", None), (1, None, "a"), (2, "", "a"), (3, None, "b")]
    assert mixing.mix(spark.createDataFrame(rows, schema), epochs=20.0).where("source = 'b'").count() == 0
