"""Jobs over facial thermography (table ``thermal_subjects``): fever flags, rank
encoding, correlated-reading pruning, weighted fever classifiers, multi-target
temperature forests over seeded splits, and Shapley contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import features, metrics, models, sampling, shapley, stats
from cairn.operators.windows import dense_rank_values
from cairn.sources.files import read_table

KEY = "subject_id"
CATEGORICAL = ["Gender", "Age", "Ethnicity"]
READINGS = ["T_atm", "Humidity", "Distance", "T_offset1", "Max1R13_1", "Max1L13_1", "aveAllR13_1", "aveAllL13_1",
            "T_RC1", "T_LC1", "RCC1", "LCC1", "canthiMax1", "canthi4Max1", "T_FHCC1", "T_FHRC1", "T_FHLC1",
            "T_FHBC1", "T_FHTC1", "T_FH_Max1", "T_FHC_Max1", "T_Max1", "T_OR1", "T_OR_Max1"]
TARGETS = ["aveOralF", "aveOralM"]
FEVER = 37.5
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "thermal_subjects")


def fever_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the oral temperature is 37.5 or more (inclusive), else 0; null stays null."""
    return load(spark, data_dir).select(
        KEY, (F.col("aveOralF") >= FEVER).cast("int").alias("fever_f"),
        (F.col("aveOralM") >= FEVER).cast("int").alias("fever_m"))


def rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each oral temperature replaced by its 0-based rank among distinct values."""
    df = load(spark, data_dir).select(KEY, *TARGETS)
    rf = dense_rank_values(df, "aveOralF", "rank_f")
    rm = dense_rank_values(df, "aveOralM", "rank_m")
    return df.join(rf, "aveOralF", "left").join(rm, "aveOralM", "left").select(KEY, "rank_f", "rank_m")


def pruned_readings(df: DataFrame, hi: float = 0.88, lo: float = -0.12) -> list[tuple[str, str, float]]:
    corr = stats.corr_matrix_local(df, READINGS)
    return features.prune_correlated(corr, READINGS, hi, lo)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dropped because an earlier reading correlates above 0.88 or below -0.12."""
    rows = pruned_readings(load(spark, data_dir))
    return spark.createDataFrame(rows, "column string, because string, r double")


def encoded(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Complete rows with one-hot categories and the kept readings."""
    complete = df.dropna(how="any")
    dropped = {c for c, _, _ in pruned_readings(complete)}
    kept = [c for c in READINGS if c not in dropped]
    hots = []
    for c in CATEGORICAL:
        hots += features.one_hot_columns(c, features.levels(complete, c), prefix=f"{c}=")
    out = complete.select(KEY, *TARGETS, *[F.col(c) for c in kept], *hots)
    names = kept + [h for c in CATEGORICAL for h in out.columns if h.startswith(f"{c}=")]
    return out, names


def _scaled_split(df: DataFrame, names: list[str], seed: int) -> tuple[DataFrame, DataFrame]:
    split = sampling.train_test_split(df, KEY, 0.2, seed)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    scaler = features.fit_scaler(train, names)
    rest = [F.col(c) for c in df.columns if c not in names]
    return (train.select(*rest, *scaler.columns("", names)), test.select(*rest, *scaler.columns("", names)))


def _vector(df: DataFrame, names: list[str]) -> DataFrame:
    return models.assemble(df, names)


def fever_classification(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = SEED) -> DataFrame:
    """Fever (aveOralM >= 37.5) with row weights 1 and 10: per-class precision, recall, F1, support."""
    df, names = encoded(load(spark, data_dir))
    df = df.withColumn("label", (F.col("aveOralM") >= FEVER).cast("double"))
    df = df.withColumn("w", sampling.class_weights("label", {0.0: 1.0, 1.0: 10.0}))
    train, test = _scaled_split(df, names, seed)
    train, test = _vector(train, names).cache(), _vector(test, names).cache()
    out = None
    for name, est in (("logistic", models.logistic(reg=0.0, weight="w")),
                      ("forest", models.forest_classifier(trees=trees, seed=seed, weight="w"))):
        pred = est.fit(train).transform(test).select(F.col("label").cast("int").alias("y"),
                                                     F.col("prediction").cast("int").alias("p"))
        rep = metrics.classification_report(pred, "y", "p").withColumn("model", F.lit(name))
        out = rep if out is None else out.unionByName(rep)
    return out.select("model", F.col("class").cast("int"), "precision", "recall", "f1", "support")


def temperature_models(spark: SparkSession, data_dir: str, runs: int = 10, trees: int = 100) -> DataFrame:
    """Forests per target (degrees) over ten seeded 80/20 splits: mean test MSE and R^2."""
    from concurrent.futures import ThreadPoolExecutor

    df, names = encoded(load(spark, data_dir))
    df = df.cache()

    def one_run(run: int) -> list[tuple]:
        train, test = _scaled_split(df, names, run)
        train, test = _vector(train, names).cache(), _vector(test, names).cache()
        out = []
        for target in TARGETS:
            model = models.forest_regressor(label=target, trees=trees, seed=run).fit(train)
            m = metrics.regression_metrics(model.transform(test), target, "prediction").first()
            out.append((target, run, float(m["mse"]), float(m["r2"])))
        train.unpersist()
        test.unpersist()
        return out

    # each run is an independent set of distributed fits
    with ThreadPoolExecutor(max_workers=4) as pool:
        per_run = [row for rows in pool.map(one_run, range(runs)) for row in rows]
    runs_df = spark.createDataFrame(per_run, "target string, run int, mse double, r2 double")
    return runs_df.groupBy("target").agg(F.avg("mse").alias("mse_mean"), F.avg("r2").alias("r2_mean"),
                                         F.count(F.lit(1)).cast("int").alias("runs"))


def shapley_values(spark: SparkSession, data_dir: str, target: str = "aveOralM", permutations: int = 8,
                   trees: int = 50, seed: int = SEED) -> DataFrame:
    """Sampled-permutation Shapley contributions of a forest, for every complete subject and feature.

    For each subject and seeded permutation, features switch one at a time from
    the training means (the background) to the subject's values; a feature's
    contribution is the change in prediction when it switches, averaged over
    permutations. Contributions sum to prediction minus background prediction.
    Columns: subject_id, feature, shap, mean_abs (the feature's mean |shap|).
    """
    df, names = encoded(load(spark, data_dir))
    train, test = _scaled_split(df, names, seed)
    model = models.forest_regressor(label=target, trees=trees, seed=seed).fit(_vector(train, names))
    base = train.agg(*[F.avg(c).alias(c) for c in names]).first()
    d = len(names)
    rows = train.unionByName(test).select(KEY, F.array(*[F.col(c).cast("double") for c in names]).alias("x"))
    # the order of features in a permutation: positions sorted by a seeded hash
    def order(perm):
        return F.transform(F.sort_array(F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda j: F.struct(
            sampling.seeded_hash([F.col(KEY).cast("string"), perm.cast("string"), j.cast("string")], seed)
            .alias("h"), j.alias("j")))), lambda s: s["j"])

    orders = F.transform(F.sequence(F.lit(0), F.lit(permutations - 1)), order)
    found = shapley.contributions(rows.withColumn("orders", orders), KEY, shapley.forest_nodes(spark, model), [base[c] for c in names]).cache()
    shap = found.select(KEY, F.posexplode("shap").alias("j", "shap")).select(KEY, F.get(F.lit(names), F.col("j")).alias("feature"), "shap")
    mean_abs = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs"))
    return shap.join(F.broadcast(mean_abs), "feature").select(KEY, "feature", "shap", "mean_abs")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named thermal_subjects.

FEVER_LABELS_SQL = """
SELECT subject_id, CAST(aveOralF >= 37.5 AS INTEGER) AS fever_f, CAST(aveOralM >= 37.5 AS INTEGER) AS fever_m
FROM thermal_subjects
"""

RANK_ENCODE_SQL = """
WITH f AS (SELECT aveOralF AS v, dense_rank() OVER (ORDER BY aveOralF) - 1 AS r
           FROM (SELECT DISTINCT aveOralF FROM thermal_subjects WHERE aveOralF IS NOT NULL)),
m AS (SELECT aveOralM AS v, dense_rank() OVER (ORDER BY aveOralM) - 1 AS r
      FROM (SELECT DISTINCT aveOralM FROM thermal_subjects WHERE aveOralM IS NOT NULL))
SELECT t.subject_id, CAST(f.r AS BIGINT) AS rank_f, CAST(m.r AS BIGINT) AS rank_m
FROM thermal_subjects t LEFT JOIN f ON t.aveOralF = f.v LEFT JOIN m ON t.aveOralM = m.v
"""

_PAIRS = " UNION ALL ".join(
    f"""SELECT {i} AS i, {j} AS j, '{a}' AS a, '{b}' AS b,
    CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END AS r
    FROM (SELECT {a}, {b} FROM thermal_subjects WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    for j, b in enumerate(READINGS) for i, a in enumerate(READINGS) if i < j)

PRUNE_CORRELATED_SQL = f"""
WITH p AS ({_PAIRS}),
hit AS (SELECT *, row_number() OVER (PARTITION BY j ORDER BY i) AS k FROM p WHERE r > 0.88 OR r < -0.12)
SELECT b AS "column", a AS because, r FROM hit WHERE k = 1
"""
