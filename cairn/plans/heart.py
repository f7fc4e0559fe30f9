"""Jobs over clinical records (table ``heart_patients``): missing values,
outlier cells, correlation tests, p-value selection and a held-out linear model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.distributions import t_two_sided_p
from cairn.operators import clean, linear, metrics, sampling, stats
from cairn.sources.files import read_table, write_table

FEATURES = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope",
            "ca", "thal"]
TARGET = "num"
OUTLIER_COLUMNS = ["age", "trestbps", "chol", "thalach", "oldpeak"]
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_patients")


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with missing clinical values and the names of the missing columns."""
    return clean.rows_with_nulls(load(spark, data_dir), "patient_id", FEATURES + [TARGET])


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with every clinical value present, for modelling."""
    return load(spark, data_dir).dropna(subset=FEATURES + [TARGET])


def zscore_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    """Cells more than 2.5 population deviations from their column mean."""
    return clean.zscore_cells(load(spark, data_dir), "patient_id", OUTLIER_COLUMNS, threshold)


def rows_without_outliers(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    return clean.zscore_filter(load(spark, data_dir), OUTLIER_COLUMNS, threshold)


def clean_table(spark: SparkSession, data_dir: str, threshold: float = 2.5, out_dir: str | None = None) -> DataFrame:
    """Patients with every value present and none beyond ``threshold`` deviations, for modelling.

    Means and deviations are those of the complete patients. With ``out_dir``, the table and the patients left out are written there.
    """
    table = clean.zscore_filter(load(spark, data_dir).dropna(), OUTLIER_COLUMNS, threshold)
    if out_dir:
        write_table(table, f"{out_dir}/patients", "parquet")
        write_table(removed_patients(spark, data_dir, threshold), f"{out_dir}/removed", "parquet")
    return table


def removed_patients(spark: SparkSession, data_dir: str, threshold: float = 2.5) -> DataFrame:
    """Patients that :func:`clean_table` leaves out: ``missing`` or ``outlier``, and the columns that are to blame."""
    df = load(spark, data_dir)
    missing = clean.rows_with_nulls(df, "patient_id", FEATURES + [TARGET]).select(
        "patient_id", F.lit("missing").alias("reason"), F.col("null_columns").alias("columns"))
    cells = clean.zscore_cells(df.dropna(), "patient_id", OUTLIER_COLUMNS, threshold)
    outliers = cells.groupBy("patient_id").agg(F.lit("outlier").alias("reason"), F.sort_array(F.collect_list("column")).alias("columns"))
    return missing.unionByName(outliers)


def _tests(spark, data_dir) -> list[tuple]:
    out = []
    for f, n, r in stats.corr_with_counts(load(spark, data_dir), FEATURES, TARGET):
        t = p = None
        if r is not None and abs(r) < 1 and n > 2:
            t = r * math.sqrt((n - 2) / (1 - r * r))
            p = t_two_sided_p(t, n - 2)
        out.append((f, n, r, t, p))
    return out


def pearson_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each feature with disease grade, t statistic and two-sided p."""
    return spark.createDataFrame(_tests(spark, data_dir), "feature string, n bigint, r double, t double, "
                                                          "p_value double")


def _selection(spark, data_dir, alpha):
    tests = _tests(spark, data_dir)
    removed = [x for x in tests if x[4] is None or not x[4] < alpha]
    removed.sort(key=lambda x: (x[4] is not None, -(x[4] or 0.0), x[0]))
    order = {x[0]: i + 1 for i, x in enumerate(removed)}
    return [(f, p, f not in order, order.get(f)) for f, _, _, _, p in tests]


def select_by_pvalue(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Features with p below alpha are kept; removals are numbered worst first."""
    return spark.createDataFrame(_selection(spark, data_dir, alpha),
                                 "feature string, p_value double, kept boolean, removal_order int")


def ols_holdout(spark: SparkSession, data_dir: str, alpha: float = 0.05, seed: int = SEED) -> DataFrame:
    """Least squares of disease grade on the selected features, judged on 20% held out."""
    kept = [f for f, _, k, _ in _selection(spark, data_dir, alpha) if k]
    data = sampling.train_test_split(complete_rows(spark, data_dir), "patient_id", 0.2, seed).cache()
    train = data.filter("split = 'train'")
    test = data.filter("split = 'test'")
    fit = linear.ols(train, kept, TARGET)
    pred = F.lit(float(fit.estimate[0]))
    for i, f in enumerate(kept):
        pred = pred + F.lit(float(fit.estimate[i + 1])) * F.col(f)
    m = metrics.regression_metrics(test.withColumn("pred", pred), TARGET, "pred").first()
    return spark.createDataFrame([(train.count(), int(m["n"]), float(m["r2"]), float(m["mse"]))],
                                 "train_rows bigint, test_rows bigint, r2 double, mse double")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named heart_patients.

NULL_ROWS_SQL = (
    "SELECT patient_id, null_columns FROM (SELECT patient_id, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in FEATURES + [TARGET])
    + "], lambda x: x IS NOT NULL) AS null_columns FROM heart_patients) WHERE len(null_columns) > 0"
)

ZSCORE_OUTLIERS_SQL = " UNION ALL ".join(f"""
SELECT patient_id, '{c}' AS "column", CAST({c} AS DOUBLE) AS value, ({c} - m) / s AS z
FROM heart_patients, (SELECT avg({c}) AS m, stddev_pop({c}) AS s FROM heart_patients)
WHERE s > 0 AND abs(({c} - m) / s) > 2.5""" for c in OUTLIER_COLUMNS)

CLEAN_TABLE_SQL = (
    "WITH c AS (SELECT * FROM heart_patients WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES + [TARGET]) + "), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in OUTLIER_COLUMNS) + " FROM c) SELECT c.* FROM c, s WHERE "
    + " AND ".join(f"abs({c} - m_{c}) <= 2.5 * s_{c}" for c in OUTLIER_COLUMNS))
