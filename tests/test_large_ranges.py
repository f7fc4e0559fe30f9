import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cairn.operators import clean, features, metrics, relational, stats, windows


def test_auc_and_running_sums_over_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 200_000)
    score = rng.normal(size=len(y)) + 0.3 * y
    df = spark.createDataFrame(pd.DataFrame({"y": y, "s": score})).repartition(31)
    order = np.argsort(score)
    ranks = np.empty(len(y))
    ranks[order] = np.arange(1, len(y) + 1)
    n = int(y.sum())
    auc = (ranks[y == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n))
    assert abs(metrics.auc_value(df, "y", "s") - auc) < 1e-9
    got = metrics.roc_table(df, "y", "s").select("threshold", "cum_pos", "cum_neg").toPandas().sort_values("threshold", ascending=False)
    assert (got.cum_pos.to_numpy() == np.cumsum(y[order][::-1])).all()
    assert (got.cum_neg.to_numpy() == np.cumsum(1 - y[order][::-1])).all()


def test_global_ranks(spark):
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_021).cast("double").alias("v")).repartition(17)
    want = {v: i for i, v in enumerate(sorted(r.v for r in df.collect()))}
    assert {r.v: r["rank"] for r in windows.dense_rank_values(df, "v").collect()} == want
    assert {r.v: r["_pos"] for r in relational.row_index(df, "v").collect()} == want


def test_constant_column_in_many_partitions(spark):
    df = spark.range(7 * 583).select("id", F.lit(1).alias("g"), F.lit(37.3).alias("c"), F.rand(3).alias("r")).repartition(7)
    cells = stats.group_corr_matrix(df, "g", ["c", "r"]).where("a != b").collect()
    assert [x.r for x in cells] == [0.0, 0.0]
    assert clean.zscore_cells(df, "id", ["c"], 0.5).count() == 0
    assert features.fit_scaler(df, ["c"]).transform(df.select("c")).distinct().collect()[0][0] == 0.0
    assert all(x.r is None for x in stats.corr_matrix(df, ["c", "r"]).where("a = 'c' or b = 'c'").collect())
