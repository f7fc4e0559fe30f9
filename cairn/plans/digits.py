"""Jobs over 28x28 digit images (table ``digit_images``): nearest-neighbour
classification and denoising, a binary 5 detector, a constant baseline, neural
and softmax classifiers, class-split tasks and a transfer-learned head.

Held-out images are those with ``image_id % 7 = 0``; the rest train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import clean, metrics, models, sampling
from cairn.operators.neighbors import knn, majority_vote
from cairn.sources.files import read_table

KEY = "image_id"
TEST_MOD = 7
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_images")


def is_test() -> F.Column:
    return (F.col(KEY) % TEST_MOD) == 0


def _knn_labels(train: DataFrame, test: DataFrame, features: str, k: int) -> DataFrame:
    nn = knn(test, train, KEY, KEY, features, k)
    labels = train.select(F.col(KEY).alias(f"nn_{KEY}"), F.col("label").alias("_nl"))
    return nn.join(labels, f"nn_{KEY}").groupBy(KEY).agg(F.collect_list("_nl").alias("_votes"))


def knn_predictions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    df = load(spark, data_dir)
    train, test = df.filter(~is_test()), df.filter(is_test())
    votes = _knn_labels(train, test, "pixels", k)
    return test.select(KEY, "label").join(votes, KEY).select(
        KEY, majority_vote(F.col("_votes")).cast("int").alias("pred"), F.col("label").cast("int"))


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Held-out images classified by majority vote of their five nearest training images."""
    p = knn_predictions(spark, data_dir, k)
    return p.select(KEY, "pred", "label", (F.col("pred") == F.col("label")).alias("correct"))


def knn_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Accuracy and per-class precision, recall and F1 of the neighbour classifier."""
    return metrics.classification_report(knn_predictions(spark, data_dir, k), "label", "pred")


def error_rates(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Confusion counts of the neighbour predictions and row-normalized error rates."""
    cm = metrics.confusion_matrix(knn_predictions(spark, data_dir, k), "label", "pred", classes=range(10))
    return metrics.error_rates(cm).select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                                          "count", "rate")


def split_by_class(spark: SparkSession, data_dir: str, classes=(5, 6)) -> DataFrame:
    """Task ``b`` for the given labels, ``a`` for the rest; labels renumbered from 0 per task."""
    out = clean.split_by_class(load(spark, data_dir).select(KEY, "label"), "label", list(classes))
    return out.select(KEY, "task", F.col("_new").alias("label"), F.col("label").cast("int").alias("orig_label"))


def constant_baseline(spark: SparkSession, data_dir: str, digit: int = 5) -> DataFrame:
    """Accuracy of always answering "not 5"; precision, recall and F1 of the positive class are 0."""
    c = load(spark, data_dir).agg(F.count(F.lit(1)).alias("images"),
                                  F.count_if(F.col("label") == digit).alias("fives")).first()
    n, f = int(c["images"]), int(c["fives"])
    acc = (n - f) / n if n else 0.0
    return spark.createDataFrame([(n, f, float(acc), 0.0, 0.0, 0.0)],
                                 "images bigint, fives bigint, accuracy double, precision double, recall double, "
                                 "f1 double")


def _scaled(df: DataFrame) -> DataFrame:
    return models.array_features(df, "pixels", scale=255.0)


def _detector():
    """A linear classifier on scaled pixels (lightly penalized logistic regression)."""
    return models.logistic(label="y", reg=1e-3, max_iter=100)


def _out_of_fold_margins(train: DataFrame, folds: int) -> DataFrame:
    """Margin of each training image from the model fitted on the other folds."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=folds) as pool:
        fitted = list(pool.map(lambda f: _detector().fit(train.filter(F.col("fold") != f)), range(folds)))
    parts = [fitted[f].transform(train.filter(F.col("fold") == f)).select(
        KEY, "y", F.get(models.vector_to_array(F.col("rawPrediction")), 1).alias("score")) for f in range(folds)]
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return oof


def five_detector(spark: SparkSession, data_dir: str, digit: int = 5, folds: int = 3, seed: int = SEED,
                  min_precision: float = 0.9) -> DataFrame:
    """Linear 5-detector: out-of-fold margins on training images, AUC, the 0.9-precision
    operating point, and held-out accuracy of the refitted model at margin 0."""
    df = _scaled(load(spark, data_dir)).withColumn("y", (F.col("label") == digit).cast("double"))
    train = sampling.kfold(df.filter(~is_test()), KEY, folds, seed).select(KEY, "features", "y", "fold").cache()
    oof = _out_of_fold_margins(train, folds).cache()
    auc = metrics.auc_value(oof, "y", "score", positive=1.0)
    op = metrics.operating_point(oof, "y", "score", min_precision, positive=1.0).first()
    final = _detector().fit(train)
    test = final.transform(df.filter(is_test()))
    acc = test.agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    rows = [("auc", auc), ("threshold_p90", op["threshold"] if op else None),
            ("recall_p90", op["recall"] if op else None), ("fpr_p90", op["fpr"] if op else None),
            ("test_accuracy", acc)]
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in rows], "metric string, value double")


def five_detector_curves(spark: SparkSession, data_dir: str, digit: int = 5, folds: int = 3,
                         seed: int = SEED) -> DataFrame:
    """ROC and precision-recall points of the out-of-fold 5-detector margins."""
    df = _scaled(load(spark, data_dir)).withColumn("y", (F.col("label") == digit).cast("double"))
    train = sampling.kfold(df.filter(~is_test()), KEY, folds, seed).select(KEY, "features", "y", "fold").cache()
    return metrics.pr_curve(_out_of_fold_margins(train, folds), "y", "score", positive=1.0)


def _log_loss(scored: DataFrame) -> F.Column:
    p = F.get(models.vector_to_array(F.col("probability")), F.col("label").cast("int"))
    return F.avg(-F.log(F.greatest(p, F.lit(1e-15))))


def neural_classifiers(spark: SparkSession, data_dir: str, max_iter: int = 100, seed: int = SEED) -> DataFrame:
    """Softmax regression and a 784-300-100-10 dense network, compared on held-out images."""
    df = _scaled(load(spark, data_dir)).withColumn("label", F.col("label").cast("double"))
    train, test = df.filter(~is_test()).cache(), df.filter(is_test()).cache()
    estimators = {
        "softmax": models.logistic(reg=0.0, family="multinomial", max_iter=max_iter),
        "mlp": models.mlp([784, 300, 100, 10], max_iter=max_iter, seed=seed),
    }
    rows = []
    for name, est in estimators.items():
        scored = est.fit(train).transform(test)
        r = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       _log_loss(scored).alias("ll")).first()
        rows.append((name, float(r["acc"]), float(r["ll"])))
    return spark.createDataFrame(rows, "model string, accuracy double, log_loss double")


def mc_dropout_spread(spark: SparkSession, data_dir: str, passes: int = 20, keep: float = 0.8,
                      seed: int = SEED) -> DataFrame:
    """Monte Carlo input dropout: each held-out image is scored ``passes`` times by a
    softmax model with a seeded random pixel mask (kept pixels scaled by 1/keep);
    per image and class the mean and population deviation of the probabilities,
    and the argmax class of the means."""
    df = _scaled(load(spark, data_dir)).withColumn("label", F.col("label").cast("double"))
    model = models.logistic(reg=0.0, family="multinomial", max_iter=100).fit(df.filter(~is_test()))
    test = load(spark, data_dir).filter(is_test()).select(KEY, "pixels")
    passes_df = test.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    masked = passes_df.withColumn("pixels", F.transform("pixels", lambda v, i: F.when(
        sampling.uniform([F.col(KEY).cast("string"), F.col("pass").cast("string"), i.cast("string")], seed)
        < F.lit(keep), v / F.lit(255.0 * keep)).otherwise(F.lit(0.0))))
    scored = model.transform(models.array_features(masked, "pixels"))
    probs = scored.select(KEY, F.posexplode(models.vector_to_array(F.col("probability"))).alias("class", "p"))
    stats = probs.groupBy(KEY, "class").agg(F.avg("p").alias("mean_prob"), F.stddev_pop("p").alias("std_prob"))
    best = stats.groupBy(KEY).agg(F.max_by("class", F.struct("mean_prob", (-F.col("class")).alias("c"))).alias("pred"))
    return stats.join(best, KEY).select(KEY, F.col("class").cast("int"), "mean_prob", "std_prob",
                                        F.col("pred").cast("int"))


def transfer_head(spark: SparkSession, data_dir: str, classes=(5, 6), seed: int = SEED) -> DataFrame:
    """A softmax model trained on task ``a`` (the other classes) gives frozen feature
    vectors (its class probabilities); a new logistic head is fitted on task ``b``
    with them, and compared with a head on raw pixels. Accuracy on held-out task-b images."""
    tasks = split_by_class(spark, data_dir, classes).select(KEY, "task", F.col("label").cast("double"))
    df = _scaled(load(spark, data_dir).select(KEY, "pixels")).join(tasks, KEY)
    base = models.logistic(reg=0.0, family="multinomial", max_iter=100).fit(
        df.filter((F.col("task") == "a") & ~is_test()))
    b = base.transform(df.filter(F.col("task") == "b")).select(
        KEY, "label", F.col("features").alias("raw"), F.col("probability").alias("frozen"))
    rows = []
    for name, col in (("transfer", "frozen"), ("scratch", "raw")):
        data = b.select(KEY, "label", F.col(col).alias("features"))
        head = models.logistic(reg=0.01, max_iter=100).fit(data.filter(~is_test()))
        acc = head.transform(data.filter(is_test())).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        rows.append((name, None if acc is None else float(acc)))
    return spark.createDataFrame(rows, "model string, accuracy double")


def denoise_knn(spark: SparkSession, data_dir: str, k: int = 5, lo: int = 0, hi: int = 100,
                seed: int = SEED) -> DataFrame:
    """Seeded integer noise in [lo, hi) is added to every image; a held-out noisy image
    is restored pixel by pixel as the majority clean value among the five training
    images nearest to it in noisy space. Reports the per-image error before and after."""
    df = load(spark, data_dir).select(KEY, "pixels")
    noise = F.transform("pixels", lambda v, i: v + F.floor(
        sampling.uniform([F.col(KEY).cast("string"), i.cast("string")], seed) * F.lit(hi - lo) + F.lit(lo)))
    noisy = df.withColumn("noisy", noise)
    train, test = noisy.filter(~is_test()), noisy.filter(is_test())
    nn = knn(test, train, KEY, KEY, "noisy", k)
    # Images compress so well that Spark would take them for small tables and broadcast them.
    images = train.select(F.col(KEY).alias(f"nn_{KEY}"), "pixels").hint("merge")
    votes = nn.join(images, f"nn_{KEY}").groupBy(KEY).agg(F.collect_list("pixels").alias("near"))
    size = F.array_max(F.transform("near", F.size))
    restored = votes.where(size > 0).select(KEY, F.transform(F.sequence(F.lit(0), size - 1), lambda i: majority_vote(
        F.filter(F.transform("near", lambda image: F.get(image, i)), F.isnotnull))).alias("restored"))
    out = test.join(restored.hint("merge"), KEY)

    def mse(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x) / F.size(a)

    return out.select(KEY, "restored", mse(F.col("noisy"), F.col("pixels")).alias("noisy_mse"),
                      mse(F.col("restored"), F.col("pixels")).alias("restored_mse"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named digit_images.

_KNN = """
WITH tr AS (SELECT image_id, pixels, label FROM digit_images WHERE image_id % 7 <> 0),
te AS (SELECT image_id, pixels, label FROM digit_images WHERE image_id % 7 = 0),
p AS (SELECT te.image_id, te.label, tr.label AS nl, tr.image_id AS nid,
             list_distance(te.pixels, tr.pixels) AS d FROM te, tr),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY d, nid) AS rk FROM p),
v AS (SELECT image_id, label, nl, count(*) AS c FROM r WHERE rk <= 5 GROUP BY image_id, label, nl),
pred AS (SELECT image_id, label, arg_min(nl, (-c, nl)) AS pred FROM v GROUP BY image_id, label)
"""

KNN_CLASSIFY_SQL = _KNN + """
SELECT image_id, CAST(pred AS INTEGER) AS pred, CAST(label AS INTEGER) AS label, pred = label AS correct FROM pred
"""

ERROR_RATES_SQL = _KNN + """
, cm AS (SELECT label AS actual, pred AS predicted, count(*) AS n FROM pred GROUP BY 1, 2),
a AS (SELECT label AS actual, count(*) AS tot FROM pred GROUP BY 1),
g AS (SELECT a.actual, p.predicted, a.tot FROM a, (SELECT range AS predicted FROM range(10)) p)
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
  CAST(coalesce(cm.n, 0) AS BIGINT) AS count,
  CASE WHEN g.actual = g.predicted THEN 0.0 ELSE coalesce(cm.n, 0) / g.tot END AS rate
FROM g LEFT JOIN cm ON cm.actual = g.actual AND cm.predicted = g.predicted
"""

SPLIT_BY_CLASS_SQL = """
WITH t AS (SELECT image_id, CASE WHEN label IN (5, 6) THEN 'b' ELSE 'a' END AS task, label FROM digit_images),
lv AS (SELECT task, label, CAST(row_number() OVER (PARTITION BY task ORDER BY label) - 1 AS INTEGER) AS new
       FROM (SELECT DISTINCT task, label FROM t))
SELECT t.image_id, t.task, lv.new AS label, CAST(t.label AS INTEGER) AS orig_label FROM t JOIN lv USING (task, label)
"""

CONSTANT_BASELINE_SQL = """
SELECT count(*) AS images, count(*) FILTER (WHERE label = 5) AS fives,
  (count(*) - count(*) FILTER (WHERE label = 5)) / count(*) AS accuracy, 0.0 AS precision, 0.0 AS recall, 0.0 AS f1
FROM digit_images
"""


def training_history(spark: SparkSession, data_dir: str, max_iter: int = 100, seed: int = SEED) -> DataFrame:
    """Training objective per iteration of the softmax model and the dense network."""
    df = _scaled(load(spark, data_dir)).withColumn("label", F.col("label").cast("double"))
    train = df.filter(~is_test()).select("features", "label").cache()
    rows = []
    for name, est in (("softmax", models.logistic(reg=0.0, family="multinomial", max_iter=max_iter)),
                      ("mlp", models.mlp([784, 300, 100, 10], max_iter=max_iter, seed=seed))):
        model = est.fit(train)
        summary = model.summary() if callable(model.summary) else model.summary
        history = summary.objectiveHistory
        rows += [(name, i + 1, float(v)) for i, v in enumerate(history)]
    return spark.createDataFrame(rows, "model string, iteration int, objective double")
