"""Model evaluation: confusion counts, per-class reports, ROC and PR curves.

Counts are conditional aggregates in one pass. Curves need running sums over
the distinct scores; those run per range bucket of scores with small offsets,
never in a single global window. Zero denominators give 0, not an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.windows import range_bucket
from cairn.session import stored


def _div0(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def binary_counts(df: DataFrame, label: str, pred: str, positive=1) -> DataFrame:
    """One row: ``tp, fp, tn, fn`` with accuracy, error, precision, recall, f1."""
    y = F.col(label) == F.lit(positive)
    p = F.col(pred) == F.lit(positive)
    counts = df.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"),
    )
    return with_binary_metrics(counts)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = _div0(tp, tp + fp)
    recall = _div0(tp, tp + fn)
    accuracy = _div0(tp + tn, tp + fp + tn + fn)
    return (
        counts.withColumn("accuracy", accuracy)
        .withColumn("error", F.lit(1.0) - F.col("accuracy"))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence[int] | None = None) -> DataFrame:
    """Counts per ``(actual, predicted)``; every predicted class of the grid is
    listed for each actual class present, absent cells as 0."""
    counts = df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    if classes is None:
        return counts
    grid = counts.select("actual").distinct().select(
        "actual", F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("predicted"))
    return (
        grid.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def error_rates(cm: DataFrame) -> DataFrame:
    """Counts divided by the actual class's total, diagonal set to 0."""
    totals = cm.groupBy("actual").agg(F.sum("count").alias("_t"))
    return (
        cm.join(F.broadcast(totals), "actual")
        .withColumn("rate", F.when(F.col("actual") == F.col("predicted"), F.lit(0.0))
                    .otherwise(_div0(F.col("count"), F.col("_t"))))
        .drop("_t")
    )


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per class: precision, recall, f1 and support (actual rows of the class)."""
    cm = df.groupBy(F.col(label).alias("a"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    actual = cm.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("p").alias("class")).agg(F.sum("n").alias("_pred"))
    hits = cm.filter(F.col("a") == F.col("p")).select(F.col("a").alias("class"), F.col("n").alias("_tp"))
    out = (
        actual.join(predicted, "class", "full").join(hits, "class", "left")
        .fillna(0, ["support", "_pred", "_tp"])
        .withColumn("precision", _div0(F.col("_tp"), F.col("_pred")))
        .withColumn("recall", _div0(F.col("_tp"), F.col("support")))
        .withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )
    return out.select("class", "precision", "recall", "f1", F.col("support").cast("long"))


def report_averages(report: DataFrame) -> DataFrame:
    """Macro and support-weighted means of a classification report."""
    total = F.sum("support")
    return report.agg(
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("weighted_f1"),
    )


def _score_counts(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    y = F.col(label) == F.lit(positive)
    return df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))


def cumulative_from_top(counts: DataFrame, order: str, cols: Sequence[str], buckets: int = 64) -> DataFrame:
    """Running sums of ``cols`` from the largest ``order`` value down (inclusive).

    Values fall into ``buckets`` ranges; sums run inside each range and add the
    totals of all higher ranges (one small row per range), so no single task
    sees the whole curve.
    """
    ranged = counts.withColumn("_part", range_bucket(counts, order, buckets))
    w = Window.partitionBy("_part").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_cum_{c}") for c in cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    ow = Window.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_tot_{c}").over(ow), F.lit(0)).alias(f"_off_{c}")
                                       for c in cols])
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(
        *[F.col(c) for c in counts.columns],
        *[(F.col(f"_cum_{c}") + F.col(f"_off_{c}")).cast("long").alias(f"cum_{c}") for c in cols],
    )


def roc_table(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Per distinct score t: positives and negatives at t, and with score >= t,
    plus the class totals ``P`` and ``N``."""
    counts = stored(_score_counts(df, label, score, positive), "scores")
    cum = cumulative_from_top(counts, "threshold", ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    row = totals.first()
    P, N = int(row["P"] or 0), int(row["N"] or 0)
    return cum.withColumn("P", F.lit(P).cast("long")).withColumn("N", F.lit(N).cast("long"))


def roc_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """``(threshold, fpr, tpr)``: shares of negatives and positives with score >= t."""
    t = roc_table(df, label, score, positive)
    return t.select("threshold", _div0(F.col("cum_neg"), F.col("N")).alias("fpr"),
                    _div0(F.col("cum_pos"), F.col("P")).alias("tpr"))


def roc_auc(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Trapezoid area under the ROC points (with (0,0) and (1,1)), computed as
    the chance a positive outscores a negative with ties counted half."""
    t = roc_table(df, label, score, positive)
    below = F.col("N") - F.col("cum_neg")
    return t.agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (below + F.col("neg") * F.lit(0.5))).alias("_u"),
    ).select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"),
        F.try_divide(F.col("_u"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"),
    ).select("n_pos", "n_neg", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("auc")).alias("auc"))


def auc_value(df: DataFrame, label: str, score: str, positive=1) -> float | None:
    return roc_auc(df, label, score, positive).first()["auc"]


def pr_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """``(threshold, precision, recall, fpr)`` of the rule ``score >= t``."""
    t = roc_table(df, label, score, positive)
    return t.select(
        "threshold",
        _div0(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        _div0(F.col("cum_pos"), F.col("P")).alias("recall"),
        _div0(F.col("cum_neg"), F.col("N")).alias("fpr"),
    )


def operating_point(df: DataFrame, label: str, score: str, min_precision: float = 0.9, positive=1) -> DataFrame:
    """The lowest threshold whose precision reaches ``min_precision`` (no row if none)."""
    pr = pr_curve(df, label, score, positive).filter(F.col("precision") >= F.lit(min_precision))
    best = pr.agg(F.min_by(F.struct("threshold", "precision", "recall", "fpr"), F.col("threshold")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.*")


def threshold_metrics(df: DataFrame, label: str, score: str, thresholds: Sequence[float], positive=1) -> DataFrame:
    """Binary metrics of ``score > t`` for each threshold in the list."""
    y = F.col(label) == F.lit(positive)
    cells = [F.struct(F.lit(float(t)).alias("threshold"), (F.col(score) > F.lit(float(t))).alias("_p"))
             for t in thresholds]
    long = df.select(y.alias("_y"), F.inline(F.array(*cells)))
    counts = long.groupBy("threshold").agg(
        F.count_if(F.col("_y") & F.col("_p")).alias("tp"), F.count_if(~F.col("_y") & F.col("_p")).alias("fp"),
        F.count_if(~F.col("_y") & ~F.col("_p")).alias("tn"), F.count_if(F.col("_y") & ~F.col("_p")).alias("fn"))
    return with_binary_metrics(counts)


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """MSE, RMSE, MAE, R^2 and squared correlation of prediction and label."""
    e = F.col(label) - F.col(pred)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
        F.covar_pop(label, pred).alias("_cov"),
        F.stddev_pop(pred).alias("_sp"),
    ).select(
        "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_var"))).alias("r2"),
        F.pow(F.try_divide(F.col("_cov"), F.sqrt(F.col("_var")) * F.col("_sp")), 2).alias("sq_corr"),
    )


def summarize_runs(runs: DataFrame, by: Sequence[str], value: str = "value", runs_col: str = "runs") -> DataFrame:
    """Mean and population deviation of a metric over runs or folds."""
    return runs.groupBy(*by).agg(F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"),
                                 F.count(F.lit(1)).cast("int").alias(runs_col))


def metric_rows(counts: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Reshape metric columns to ``(keys..., metric, value)``."""
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return counts.select(*keys, F.inline(F.array(*cells)))


def mean_history(history: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    """Mean value per epoch across runs, cut to the shortest run:
    ``(by..., epoch, mean)`` from ``(run, epoch, by..., value)``."""
    last = history.groupBy("run").agg(F.max("epoch").alias("_last")).agg(F.min("_last")).first()[0]
    return (history.filter(F.col("epoch") <= F.lit(last)).groupBy(*by, "epoch")
            .agg(F.avg("value").alias("mean")))


def best_epoch(history: DataFrame, metric: str, lower_is_better: bool = True) -> DataFrame:
    """Epoch with the best mean value of one metric."""
    means = mean_history(history).filter(F.col("metric") == metric)
    order = F.struct((F.col("mean") if lower_is_better else -F.col("mean")).alias("m"), F.col("epoch"))
    return means.agg(F.min_by("epoch", order).alias("epoch"), F.min_by("mean", order).alias("mean"))
