"""Jobs over the health survey (table ``survey_responses``): profiling, simple
score evaluation, seeded splits and folds, and diabetes classifiers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import metrics, models, sampling, stats
from cairn.operators.descent import Epoch, best_epoch, minibatch_paths
from cairn.sources.files import read_table, write_table

ID = "respondent_id"
LABEL = "Diabetes_binary"
ORDINAL = ["Diabetes_binary", "GenHlth", "Age", "Education", "Income"]
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def answer_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ID]


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ID, LABEL)]


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, quartiles and extremes of every answer."""
    df = load(spark, data_dir)
    return stats.describe(df, answer_columns(df))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, its type and null and non-null counts."""
    return stats.profile(load(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every answer present, repeats kept, columns in survey order."""
    df = load(spark, data_dir)
    order = [ID] + [c for c in _ANSWERS if c in df.columns] + [c for c in df.columns if c not in _ANSWERS + [ID]]
    return df.dropna(how="any").select(*order)


def incomplete_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after dropping incomplete rows, in one pass."""
    df = load(spark, data_dir)
    complete = F.lit(True)
    for c in df.columns:
        complete = complete & F.col(c).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each value of the label and the ordinal answers."""
    return stats.value_counts(load(spark, data_dir), ORDINAL, "int")


def _bmi_scored(spark, data_dir) -> DataFrame:
    return load(spark, data_dir).select(LABEL, "BMI").dropna()


def bmi_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of BMI as a diabetes score, one per distinct BMI."""
    return metrics.roc_curve(_bmi_scored(spark, data_dir), LABEL, "BMI").select(
        F.col("threshold").cast("int").alias("threshold"), "fpr", "tpr")


def bmi_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_bmi_scored(spark, data_dir), LABEL, "BMI")


def bmi_operating_point(spark: SparkSession, data_dir: str, min_precision: float = 0.9) -> DataFrame:
    """Lowest BMI threshold with precision >= 0.9, with its recall and false positive rate."""
    op = metrics.operating_point(_bmi_scored(spark, data_dir), LABEL, "BMI", min_precision)
    return op.select(F.col("threshold").cast("int").alias("threshold"), "precision", "recall", "fpr")


def highbp_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """High blood pressure taken as a prediction of diabetes."""
    df = load(spark, data_dir).select(LABEL, "HighBP").dropna()
    return metrics.binary_counts(df, LABEL, "HighBP")


def seeded_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 train/test side per row, a fixed function of seed and respondent id."""
    df = load(spark, data_dir).select(ID)
    return sampling.train_test_split(df, ID, 0.2, seed)


def kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Shuffled five-fold assignment of distinct respondents; sizes differ by at most 1."""
    ids = load(spark, data_dir).select(ID).distinct()
    return sampling.kfold(ids, ID, k, seed).select(ID, "fold")


def _complete_features(spark, data_dir) -> tuple[DataFrame, list[str]]:
    df = load(spark, data_dir).dropna(how="any")
    feats = feature_columns(df)
    data = models.assemble(df, feats).withColumn("label", F.col(LABEL).cast("double"))
    return data, feats


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized maximum-likelihood logistic regression of diabetes on all answers."""
    data, feats = _complete_features(spark, data_dir)
    model = models.logistic(reg=0.0).fit(data.select("features", "label"))
    coef = model.coefficients.toArray()
    rows = [(f, float(coef[i])) for i, f in enumerate(feats)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importances(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = SEED) -> DataFrame:
    """Named impurity importances of a random forest, ranked (1 = largest, ties by name)."""
    data, feats = _complete_features(spark, data_dir)
    model = models.forest_classifier(trees=trees, seed=seed).fit(data.select("features", "label"))
    ranked = sorted(models.named_importances(model, feats), key=lambda t: (-t[1], t[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def _rows_by_fold(spark: SparkSession, data_dir: str, k: int, seed: int) -> DataFrame:
    data, _ = _complete_features(spark, data_dir)
    # Answers compress so well that the file's size makes them look small enough to broadcast; both sides grow with the table.
    return data.join(kfold(spark, data_dir, k, seed).hint("merge"), ID).select(ID, "fold", "features", "label")


def cross_predict(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Out-of-fold probability of diabetes for every complete row (five-fold logistic)."""
    data = _rows_by_fold(spark, data_dir, k, seed).cache()

    def fold_model(f: int):
        return models.logistic(reg=0.0).fit(data.filter(F.col("fold") != f))

    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(fold_model, range(k)))
    parts = [fitted[f].transform(data.filter(F.col("fold") == f)).select(
        ID, "fold", models.positive_probability().alias("probability")) for f in range(k)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MODEL_METRICS = ["tp", "fp", "tn", "fn", "accuracy", "error", "precision", "recall", "f1", "auc"]


METRICS_SCHEMA = ("model string, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, error double, precision double, "
                  "recall double, f1 double, auc double")


def fit_classifiers(spark: SparkSession, data_dir: str, seed: int = SEED, trees: int = 100,
                    rounds: int = 50) -> tuple[dict[str, Model], DataFrame, list[str]]:
    """Logistic regression, random forest and boosted trees fitted on the training side of one seeded 80/20 split.

    Returns the models by name, the test rows and the feature names.
    """
    data, feats = _complete_features(spark, data_dir)
    split = sampling.train_test_split(data, ID, 0.2, seed).select(ID, "features", "label", "split").cache()
    train = split.filter("split = 'train'")
    estimators = {
        "logistic": models.logistic(reg=0.0),
        "forest": models.forest_classifier(trees=trees, seed=seed),
        "boosted": models.boosted_classifier(rounds=rounds, seed=seed),
    }
    with ThreadPoolExecutor(max_workers=3) as pool:
        fitted = dict(zip(estimators, pool.map(lambda est: est.fit(train), estimators.values())))
    return fitted, split.filter("split = 'test'"), feats


def _scored(model: Model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("label", "prediction", models.positive_probability().alias("score"))


def _model_metrics(fitted: dict[str, Model], test: DataFrame) -> DataFrame:
    def evaluate(item) -> tuple:
        name, model = item
        scored = _scored(model, test).cache()
        c = metrics.binary_counts(scored, "label", "prediction", positive=1.0).first()
        auc = metrics.auc_value(scored, "label", "score", positive=1.0)
        scored.unpersist()
        return (name, *[c[m] for m in MODEL_METRICS[:-1]], None if auc is None else float(auc))

    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = list(pool.map(evaluate, fitted.items()))
    return test.sparkSession.createDataFrame(rows, METRICS_SCHEMA)


def _model_roc_points(fitted: dict[str, Model], test: DataFrame) -> DataFrame:
    def points(name: str, model: Model) -> DataFrame:
        table = metrics.roc_table(_scored(model, test), "label", "score", positive=1.0)
        tp, fp = F.col("cum_pos"), F.col("cum_neg")
        return table.select(F.lit(name).alias("model"), "threshold", tp.alias("tp"), fp.alias("fp"),
                            F.coalesce(F.try_divide(tp, F.col("P")), F.lit(0.0)).alias("tpr"),
                            F.coalesce(F.try_divide(fp, F.col("N")), F.lit(0.0)).alias("fpr"))

    return reduce(DataFrame.unionByName, [points(name, model) for name, model in fitted.items()])


def _tree_importances(fitted: dict[str, Model], test: DataFrame, feats: list[str]) -> DataFrame:
    rows = []
    for name in ("forest", "boosted"):
        ranked = sorted(models.named_importances(fitted[name], feats), key=lambda t: (-t[1], t[0]))
        rows += [(name, f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return test.sparkSession.createDataFrame(rows, "model string, feature string, importance double, rank int")


def classifier_comparison(spark: SparkSession, data_dir: str, seed: int = SEED, trees: int = 100,
                          rounds: int = 50) -> DataFrame:
    """Counts, rates and ROC area of the three classifiers on the held-out rows."""
    fitted, test, _ = fit_classifiers(spark, data_dir, seed, trees, rounds)
    return _model_metrics(fitted, test)


def classifier_roc_points(spark: SparkSession, data_dir: str, seed: int = SEED, trees: int = 100, rounds: int = 50) -> DataFrame:
    """ROC points of the three classifiers on the held-out rows, one for each distinct score."""
    fitted, test, _ = fit_classifiers(spark, data_dir, seed, trees, rounds)
    return _model_roc_points(fitted, test)


def write_classifier_study(spark: SparkSession, data_dir: str, out_dir: str, seed: int = SEED, trees: int = 100, rounds: int = 50) -> None:
    """Fit the three classifiers once; write ``metrics``, ``roc_points`` and the tree models' ranked ``importances``."""
    fitted, test, feats = fit_classifiers(spark, data_dir, seed, trees, rounds)
    write_table(_model_metrics(fitted, test), f"{out_dir}/metrics", "parquet")
    write_table(_model_roc_points(fitted, test), f"{out_dir}/roc_points", "parquet")
    write_table(_tree_importances(fitted, test, feats), f"{out_dir}/importances", "parquet")


def _minibatch_paths(spark: SparkSession, data_dir: str) -> tuple[list[Epoch], list[str]]:
    df = load(spark, data_dir).dropna(how="any")
    feats = feature_columns(df)
    return minibatch_paths(df, ID, feats, LABEL), feats


def minibatch_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors and weight length after each epoch of two linear classifiers learned in small batches."""
    path, _ = _minibatch_paths(spark, data_dir)
    rows = [(e.loss, e.number, e.errors, float(np.linalg.norm(e.weights))) for e in path]
    return spark.createDataFrame(rows, "loss string, epoch int, errors bigint, weight_norm double")


def minibatch_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that each of them keeps: those of the epoch with fewest validation errors."""
    path, feats = _minibatch_paths(spark, data_dir)
    best = [best_epoch(path, loss) for loss in sorted({e.loss for e in path})]
    rows = [(e.loss, e.number, term, float(w)) for e in best for term, w in zip(["intercept", *feats], e.weights)]
    return spark.createDataFrame(rows, "loss string, epoch int, term string, weight double")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named survey_responses.

_ANSWERS = ["Diabetes_binary", "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
            "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
            "NoDocbcCost", "GenHlth", "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income"]

DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
    CASE WHEN count({c}) > 1 THEN stddev_samp({c}) END AS stddev, CAST(min({c}) AS DOUBLE) AS min,
    quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3,
    CAST(max({c}) AS DOUBLE) AS max FROM survey_responses HAVING count({c}) > 0"""
    for c in _ANSWERS)

PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{t}' AS type, count(*) - count({c}) AS nulls, count({c}) AS non_nulls,
    count(*) AS rows FROM survey_responses"""
    for c, t in [("respondent_id", "bigint")] + [(a, "int") for a in _ANSWERS])

DROP_INCOMPLETE_SQL = "SELECT respondent_id, " + ", ".join(_ANSWERS) + " FROM survey_responses WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["respondent_id"] + _ANSWERS)

VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST({c} AS INTEGER) AS value, count(*) AS count,
    count(*) / sum(count(*)) OVER () AS share FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ORDINAL)

_BMI = "SELECT Diabetes_binary AS y, BMI AS s FROM survey_responses WHERE Diabetes_binary IS NOT NULL AND BMI IS NOT NULL"

BMI_ROC_CURVE_SQL = f"""
WITH d AS ({_BMI}), t AS (SELECT DISTINCT s FROM d),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS n FROM d)
SELECT CAST(t.s AS INTEGER) AS threshold,
  CASE WHEN tot.n = 0 THEN 0.0 ELSE (SELECT count(*) FROM d WHERE d.s >= t.s AND y <> 1) / tot.n END AS fpr,
  CASE WHEN tot.p = 0 THEN 0.0 ELSE (SELECT count(*) FROM d WHERE d.s >= t.s AND y = 1) / tot.p END AS tpr
FROM t, tot
"""

BMI_ROC_AUC_SQL = f"""
WITH d AS ({_BMI}),
pos AS (SELECT s FROM d WHERE y = 1), neg AS (SELECT s FROM d WHERE y <> 1)
SELECT (SELECT count(*) FROM pos) AS n_pos, (SELECT count(*) FROM neg) AS n_neg,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
    (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) FROM pos, neg)
    / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
"""

BMI_OPERATING_POINT_SQL = f"""
WITH d AS ({_BMI}), t AS (SELECT DISTINCT s FROM d),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y <> 1) AS n FROM d),
c AS (SELECT t.s, (SELECT count(*) FROM d WHERE d.s >= t.s AND y = 1) AS tp,
                  (SELECT count(*) FROM d WHERE d.s >= t.s AND y <> 1) AS fp FROM t),
m AS (SELECT s, tp / (tp + fp) AS precision, CASE WHEN p = 0 THEN 0.0 ELSE tp / p END AS recall,
             CASE WHEN n = 0 THEN 0.0 ELSE fp / n END AS fpr FROM c, tot)
SELECT CAST(s AS INTEGER) AS threshold, precision, recall, fpr FROM m WHERE precision >= 0.9 ORDER BY s LIMIT 1
"""

HIGHBP_CONFUSION_SQL = """
WITH d AS (SELECT Diabetes_binary AS y, HighBP AS p FROM survey_responses
           WHERE Diabetes_binary IS NOT NULL AND HighBP IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn, count(*) FILTER (WHERE y = 1 AND p <> 1) AS fn FROM d),
m AS (SELECT *, CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT tp, fp, tn, fn, accuracy, 1 - accuracy AS error, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

SEEDED_SPLIT_SQL = f"""
SELECT respondent_id, CASE WHEN CAST(('0x' || substr(md5(concat_ws(':', '{SEED}', CAST(respondent_id AS VARCHAR))), 1, 8))
  AS BIGINT) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split FROM survey_responses
"""

KFOLD_SQL = f"""
WITH ids AS (SELECT DISTINCT respondent_id FROM survey_responses)
SELECT respondent_id, CAST((row_number() OVER (ORDER BY md5(concat_ws(':', '{SEED}', CAST(respondent_id AS VARCHAR))),
  CAST(respondent_id AS VARCHAR)) - 1) % 5 AS INTEGER) AS fold FROM ids
"""
