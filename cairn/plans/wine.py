"""Jobs over wine measurements (table ``wine_samples``): totals, group means,
histograms, outlier fences, correlation screening, quality regression with
backward elimination, and a colour forest with its out-of-bag curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import clean, features, linear, stats
from cairn.sources.files import read_table

MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
            "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, extremes, range, population deviation and negatives of each measurement."""
    return stats.column_totals(load(spark, data_dir), MEASURES)


def group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every measurement and of quality per colour."""
    return stats.group_means(load(spark, data_dir), "color", MEASURES + ["quality"])


def histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of each measurement, empty bins included."""
    return stats.histogram(load(spark, data_dir), MEASURES, bins)


def iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines whose every measurement lies inside its 1.5 IQR fences; fails if none does."""
    return clean.iqr_filter(load(spark, data_dir), MEASURES, 1.5)


def fence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement outside its 1.5 IQR fences, with the fences: why :func:`iqr_filter` leaves a wine out."""
    return clean.fence_violations(load(spark, data_dir), "sample_id", MEASURES, 1.5)


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wines per quality score and colour, with the share within the colour."""
    df = load(spark, data_dir)
    counts = df.groupBy("color", "quality").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("color").agg(F.sum("count").alias("_t"))
    return counts.join(F.broadcast(totals), "color").select(
        "color", "quality", "count", (F.col("count") / F.col("_t")).alias("share"))


def duplicate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of wines identical in colour, measurements and quality."""
    cols = ["color"] + MEASURES + ["quality"]
    return (
        load(spark, data_dir).groupBy(*cols)
        .agg(F.min("sample_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") >= 2).select("first_id", "rows")
    )


def find_correlation(spark: SparkSession, data_dir: str, cutoff: float = 0.6) -> DataFrame:
    """Measurements to drop so that no remaining pair has |r| above the cutoff."""
    corr = stats.corr_matrix_local(load(spark, data_dir), MEASURES)
    dropped = features.find_correlation(corr, MEASURES, cutoff)
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(dropped)], "column string, order int")


def _design(df: DataFrame) -> DataFrame:
    return df.withColumn("colorwhite", (F.col("color") == "white").cast("double"))


def quality_elimination(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Backward elimination of quality predictors (11 measurements and ``colorwhite``)."""
    terms = MEASURES + ["colorwhite"]
    m = linear.moments(_design(load(spark, data_dir)), terms + ["quality"])
    steps, _ = linear.backward_eliminate(m, terms, "quality", alpha)
    return spark.createDataFrame(steps, "step int, term string, p_value double")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named wine_samples.

COLUMN_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", sum({c}) AS sum, min({c}) AS min, max({c}) AS max, max({c}) - min({c}) AS range,
    stddev_pop({c}) AS std_pop, count(*) FILTER (WHERE {c} < 0) AS negatives FROM wine_samples"""
    for c in MEASURES)

GROUP_MEANS_SQL = " UNION ALL ".join(
    f"""SELECT color, '{c}' AS "column", avg({c}) AS mean FROM wine_samples GROUP BY color"""
    for c in MEASURES + ["quality"])

HISTOGRAMS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
WITH b AS (SELECT min({c}) AS lo, max({c}) AS hi FROM wine_samples),
bins AS (SELECT CAST(g AS INTEGER) AS bin FROM range(1, 31) t(g)),
edges AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 30) AS lo,
                 CASE WHEN bin = 30 THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS hi FROM bins, b WHERE hi > lo
          UNION ALL SELECT 1, lo, hi FROM b WHERE hi = lo)
SELECT '{c}' AS "column", e.bin, e.lo, e.hi, count(w.{c}) AS count
FROM edges e CROSS JOIN b LEFT JOIN wine_samples w ON w.{c} >= e.lo AND (w.{c} < e.hi OR (w.{c} = e.hi AND e.hi = b.hi))
GROUP BY ALL)""" for c in MEASURES)

IQR_FILTER_SQL = (
    "WITH q AS (SELECT "
    + ", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in MEASURES)
    + " FROM wine_samples) SELECT w.* FROM wine_samples w, q WHERE "
    + " AND ".join(f"w.{c} BETWEEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) AND q3_{c} + 1.5 * (q3_{c} - q1_{c})"
                   for c in MEASURES)
)

FENCE_VIOLATIONS_SQL = " UNION ALL ".join(f"""
SELECT sample_id, '{c}' AS "column", {c} AS value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM wine_samples, (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM wine_samples)
WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)""" for c in MEASURES)

QUALITY_COUNTS_SQL = """
SELECT color, quality, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY color) AS share
FROM wine_samples GROUP BY color, quality
"""

DUPLICATE_MEASUREMENTS_SQL = (
    "SELECT min(sample_id) AS first_id, count(*) AS rows FROM wine_samples GROUP BY color, "
    + ", ".join(MEASURES) + ", quality HAVING count(*) >= 2"
)


# ------------------------------------------------------------- colour forest

def _colour_data(df: DataFrame) -> DataFrame:
    from cairn.operators import models
    return models.assemble(df, MEASURES).withColumn("label", (F.col("color") == "white").cast("double"))


def color_oob_curve(spark: SparkSession, data_dir: str, trees: int = 500, seed: int = SEED) -> DataFrame:
    """Out-of-bag error of a wine-colour forest after each added tree (all rows)."""
    from cairn.operators import bagging
    from cairn.operators.forests import Forest, ForestTable
    table = ForestTable(_colour_data(load(spark, data_dir)).withColumn("part", F.lit(0)), "sample_id")
    forest = Forest(learn=(0,), judge=0, trees=trees, depth=12, subset="sqrt", seed=seed)
    return bagging.oob_curve(table, forest, table.fit([forest]))


def quality_study(spark: SparkSession, data_dir: str, trees: int = 500, seed: int = SEED,
                  alpha: float = 0.05) -> DataFrame:
    """IQR fences, a seeded 66/34 split, backward-eliminated quality regression on the
    training rows (test RMSE and squared correlation), and a colour forest (test
    accuracy, final out-of-bag error)."""
    from cairn.operators import bagging, metrics, sampling
    from cairn.operators.forests import Forest, ForestTable
    kept = clean.iqr_filter(load(spark, data_dir), MEASURES, 1.5)
    split = sampling.exact_split(kept, "sample_id", seed, train_fraction=0.66).cache()
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    m = linear.moments(train, MEASURES + ["quality"])
    _, fit = linear.backward_eliminate(m, MEASURES, "quality", alpha)
    pred = F.lit(float(fit.estimate[0]))
    for i, f in enumerate(fit.features):
        pred = pred + F.lit(float(fit.estimate[i + 1])) * F.col(f)
    q = metrics.regression_metrics(test.withColumn("pred", pred), "quality", "pred").first()
    table = ForestTable(_colour_data(split).withColumn("part", (F.col("split") == "test").cast("int")), "sample_id")
    forest = Forest(learn=(0,), judge=1, trees=trees, depth=12, subset="sqrt", seed=seed)
    fitted = table.fit([forest])
    right = (F.col("prediction") > 0.5) == (F.col("label") == 1)
    acc = table.predictions([forest], fitted).agg(F.avg(right.cast("double"))).first()[0]
    oob = bagging.oob_curve(table, forest, fitted).filter(F.col("trees") == trees).first()["oob_error"]
    rows = [("quality", "rmse", float(q["rmse"])), ("quality", "sq_corr", float(q["sq_corr"])),
            ("colour", "accuracy", float(acc)), ("colour", "oob_error", None if oob is None else float(oob))]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def colour_confusion(spark: SparkSession, data_dir: str, trees: int = 500, seed: int = SEED) -> DataFrame:
    """Confusion matrix of the colour forest on the 34% test rows."""
    from cairn.operators import metrics, models, sampling
    kept = clean.iqr_filter(load(spark, data_dir), MEASURES, 1.5)
    split = sampling.exact_split(kept, "sample_id", seed, train_fraction=0.66)
    tr = _colour_data(split.filter("split = 'train'"))
    te = _colour_data(split.filter("split = 'test'"))
    pred = models.forest_classifier(trees=trees, seed=seed).fit(tr).transform(te)
    return metrics.confusion_matrix(pred.select(F.col("label").cast("int").alias("label"),
                                                F.col("prediction").cast("int").alias("prediction")),
                                    "label", "prediction", classes=[0, 1])
