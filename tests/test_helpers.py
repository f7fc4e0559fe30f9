"""Small literal cases for the helper operators, built by the tests."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cairn.functions import columns as C
from cairn.operators import clean, features, metrics, relational, stats, udf
from cairn.operators.windows import lag_matrix


def test_floor_division_and_modulo_follow_python(spark):
    pairs = [(7, 2), (-7, 2), (7, -2), (-7, -2), (5, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select(C.floor_div("a", "b").alias("q"), C.py_mod("a", "b").alias("r")).collect()
    for (a, b), r in zip(pairs, got):
        if b == 0:
            assert r["q"] is None and r["r"] is None
        else:
            assert (r["q"], r["r"]) == (a // b, a % b)


def test_activations(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (3.0,)], "x double")
    for kind, ref in [("sigmoid", lambda x: 1 / (1 + math.exp(-x))), ("relu", lambda x: max(x, 0.0)),
                      ("leaky_relu", lambda x: x if x >= 0 else 0.01 * x), ("tanh", math.tanh),
                      ("elu", lambda x: x if x >= 0 else math.exp(x) - 1), ("step", lambda x: 1.0 if x >= 0 else 0.0)]:
        got = [r[0] for r in df.select(C.activation("x", kind)).collect()]
        assert got == pytest.approx([ref(x) for x in (-2.0, 0.0, 3.0)])


def test_row_and_array_helpers(spark):
    df = spark.createDataFrame([(1.0, None, 4.0, [1.0, 5.0, 2.0], [2.0, 1.0, 0.5])], "a double, b double, c double, "
                                                                                 "x array<double>, y array<double>")
    r = df.select(C.row_mean(["a", "b", "c"]).alias("m"), C.row_range(["a", "c"]).alias("rg"),
                  C.argmax("x").alias("am"), C.dot("x", "y").alias("d"),
                  C.map_get(C.map_of(["k"], [3]), "k").alias("mg"), C.find(F.lit("hello"), "l").alias("f")).first()
    assert (r["m"], r["rg"], r["am"], r["d"], r["mg"], r["f"]) == (2.5, 3.0, 1, 8.0, 3, 2)


def test_cut_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (1.5,), (1.51,), (7.0,)], "v double")
    got = [r[0] for r in df.select(clean.cut("v", [0, 1.5, 3, 4.5, 6, float("inf")])).collect()]
    assert got == [None, 1, 2, 5]


def test_lag_matrix_literal(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)], "t int, s double")
    rows = lag_matrix(df, "s", "t", n=2).orderBy("t").collect()
    assert [(r["lag_1"], r["lag_2"], r["target"]) for r in rows] == [(2.0, 1.0, 3.0), (3.0, 2.0, 4.0)]


def test_mean_var_one_day(spark):
    df = spark.createDataFrame([("d", float(v)) for v in (1, 2, 3, 4)], "day string, x double")
    r = stats.group_mean_var(df, "day", "x").first()
    assert (r["mean"], r["var"]) == (2.5, 1.25)


def test_value_counts_literal(spark):
    # made-up colour answers for the test
    vals = ["red", "blue", "blue", "yellow", "red", "green", "blue", None]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = {r["value"]: r["count"] for r in stats.value_counts(df, ["c"], "string").collect()}
    assert got == {"blue": 3, "red": 2, "green": 1, "yellow": 1}


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "y int, p int")
    r = metrics.binary_counts(df, "y", "p").first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_relational_helpers(spark):
    a = spark.createDataFrame([(1, 1.0, "x"), (2, 2.0, "y"), (3, 3.0, "z")], "k int, v double, s string")
    b = spark.createDataFrame([(2, 10.0), (4, 40.0)], "k int, v double")
    assert sorted(r["k"] for r in relational.keep_keys(a, b, "k").collect()) == [2]
    assert sorted(r["k"] for r in relational.drop_keys(a, b, "k").collect()) == [1, 3]
    comb = {r["k"]: r["v"] for r in relational.combine(a, b, "k", "add").collect()}
    assert comb == {1: 1.0, 2: 12.0, 3: 3.0, 4: 40.0}
    assert relational.project(a, dtype="numeric").columns == ["k", "v"]
    names = spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string")
    got = {r["k"]: r["k_name"] for r in relational.lookup(a, "k", names, "id", "name", default="?").collect()}
    assert got == {1: "one", 2: "two", 3: "?"}
    sl = [r["k"] for r in relational.slice_rows(a, "v", 1, 3).orderBy("v").collect()]
    assert sl == [2, 3]
    u = relational.union_tagged({"p": a.select("k"), "q": b.select("k")})
    assert u.filter("source = 'q'").count() == 2
    long = relational.melt(a, ["k"], ["v"])
    assert long.count() == 3


def test_udf_surface(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (1, "d")], "g int, t string")
    out = udf.map_column(df, ["t"], lambda s: s.str.len(), "long", "n")
    assert sorted(r["n"] for r in out.collect()) == [0, 1, 5]
    red = udf.reduce_groups(df, ["g"], lambda p: pd.DataFrame({"g": [p.g.iloc[0]], "rows": [len(p)]}),
                            "g int, rows long")
    assert {r["g"]: r["rows"] for r in red.collect()} == {1: 2, 2: 1}
    fm = udf.flat_map(df, "t", lambda s: s.str.split(), "string", "w")
    assert fm.filter(F.col("w") != "").count() == 4


def test_custom_stages_round_trip(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    df = spark.createDataFrame([(1.0, 2.0), (None, 4.0), (3.0, 0.0)], "a double, b double")
    pipe = Pipeline(stages=[udf.MeanImputer(inputCol="a", outputCol="a2"),
                            udf.RatioAdder(inputCol="a2", denominator="b", outputCol="r")])
    model = pipe.fit(df)
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    got = [r["r"] for r in again.transform(df).collect()]
    assert got[0] == 0.5 and got[1] == pytest.approx(0.5) and got[2] is None
    ev = udf.AccuracyEvaluator(labelCol="a", predictionCol="a2")
    assert ev.evaluate(model.transform(df)) == pytest.approx(2 / 3)


def test_box_stats_against_numpy(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = stats.box_stats(df, ["x"]).first()
    q1, q3 = np.percentile(vals, [25, 75])
    assert (r["q1"], r["q3"]) == pytest.approx((q1, q3))
    assert r["whisker_high"] == 4.0 and r["outliers"] == 1


def test_history_and_importance_selection(spark):
    h = spark.createDataFrame([(0, 1, "loss", 1.0), (0, 2, "loss", 0.5), (1, 1, "loss", 3.0)],
                              "run int, epoch int, metric string, value double")
    assert {r["epoch"]: r["mean"] for r in metrics.mean_history(h).collect()} == {1: 2.0}
    s = spark.createDataFrame([("a", 0.5), ("b", 0.004), ("c", 0.2), ("d", 0.0)], "feature string, importance double")
    assert features.select_by_importance(s, 0.01) == ["a", "c"]


def test_data_dictionary(spark):
    from cairn.sources.files import data_dictionary
    d = data_dictionary(spark, [("BMI", "int", "body mass"), ("Age", "int", "band")], {"Age": "age band 1-13"})
    assert {r["column"]: r["description"] for r in d.collect()} == {"BMI": "body mass", "Age": "age band 1-13"}


def test_histogram_counts_by_listed_edges(spark):
    values = [round(k * 0.01, 2) for k in range(167)] + [None]
    df = spark.createDataFrame([(v, 4.0) for v in values], "x double, same double")
    got = stats.histogram(df, ["x", "same"], 30).collect()
    for r in got:
        if r.column == "x":
            assert r["count"] == sum(v is not None and (r.lo <= v < r.hi or v == r.hi == 1.66) for v in values)
    assert [(r.bin, r.lo, r.hi, r["count"]) for r in got if r.column == "same"] == [(1, 4.0, 4.0, 168)]
