"""Jobs over census tracts (table ``tract_housing``): crime-rate regression,
correlation screening, penalized and polynomial fits, gradient descent,
neighbour regression and crime classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import clean, features, linear, metrics, models, sampling, stats
from cairn.operators.multinomial import MultinomialFit, fit_multinomial
from cairn.operators.neighbors import knn_grid
from cairn.operators.order import exact_quantiles
from cairn.sources.files import read_table

ALL = ["crim", "zn", "indus", "chas", "nox", "rm", "age", "dis", "rad", "tax", "ptratio", "lstat", "medv"]
PREDICTORS = ALL[1:]
FIVE = ["zn", "chas", "rm", "rad", "ptratio"]
SEED = 42


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tract_housing")


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of all tract measures, long form."""
    return stats.corr_matrix(load(spark, data_dir), ALL)


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-product sums of the design of crim on rm and rad, with the constant."""
    return stats.gram_matrix(load(spark, data_dir), ["rm", "rad", "crim"], constant="one")


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares line of crime on each other measure."""
    return stats.trend_lines(load(spark, data_dir), PREDICTORS, "crim")


def crime_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``low`` / ``medium`` / ``high`` crime by the interpolated quartiles of crim."""
    return clean.quantile_classes(load(spark, data_dir), "crim", name="crime_class").select(
        "tract_id", "crime_class")


def _summary_frame(spark, fit: linear.OLSFit) -> DataFrame:
    rows = [r + (fit.r2, fit.adj_r2, fit.residual_se, fit.f_stat) for r in fit.rows()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, r2 double, adj_r2 double, residual_se double, f_stat double")


def crime_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """crim ~ zn + chas + rm + rad + ptratio with the full coefficient summary."""
    return _summary_frame(spark, linear.ols(load(spark, data_dir), FIVE, "crim"))


def crime_confint(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """95% intervals of crim ~ rm + rad."""
    fit = linear.ols(load(spark, data_dir), ["rm", "rad"], "crim")
    lo, hi = fit.confint(level)
    rows = [(t, float(fit.estimate[i]), float(lo[i]), float(hi[i])) for i, t in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term string, estimate double, ci_low double, ci_high double")


def backward_elimination(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Removal steps of backward elimination from the five-predictor model."""
    m = linear.moments(load(spark, data_dir), FIVE + ["crim"])
    steps, _ = linear.backward_eliminate(m, FIVE, "crim", alpha)
    return spark.createDataFrame(steps, "step int, term string, p_value double")


def final_model(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The model left after backward elimination, with its coefficient summary."""
    m = linear.moments(load(spark, data_dir), FIVE + ["crim"])
    _, fit = linear.backward_eliminate(m, FIVE, "crim", alpha)
    return _summary_frame(spark, fit)


def find_correlation(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    corr = stats.corr_matrix_local(load(spark, data_dir), PREDICTORS)
    dropped = features.find_correlation(corr, PREDICTORS, cutoff)
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(dropped)], "column string, order int")


def _coef_frame(spark, b, w, names) -> DataFrame:
    rows = [("intercept", float(b))] + [(n, float(w[i])) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def ridge_regression(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Minimizes RSS + penalty * |w|^2, intercept unpenalized, unscaled features."""
    m = linear.moments(load(spark, data_dir), PREDICTORS + ["crim"])
    b, w = linear.ridge_from_moments(m, PREDICTORS, "crim", penalty)
    return _coef_frame(spark, b, w, PREDICTORS)


def lasso_regression(spark: SparkSession, data_dir: str, penalty: float = 0.1) -> DataFrame:
    """Minimizes (1/2n) RSS + penalty * |w|_1, intercept unpenalized, unscaled features."""
    m = linear.moments(load(spark, data_dir), PREDICTORS + ["crim"])
    b, w = linear.lasso_from_moments(m, PREDICTORS, "crim", penalty)
    return _coef_frame(spark, b, w, PREDICTORS)


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """crim on rm and rm^2 with intercept; coefficients in original units."""
    df = load(spark, data_dir).select("crim", *features.polynomial_columns(["rm"], 2))
    fit = linear.ols(df, ["rm", "rm^2"], "crim")
    rows = [("intercept", float(fit.estimate[0]), fit.r2), ("rm", float(fit.estimate[1]), fit.r2),
            ("rm^2", float(fit.estimate[2]), fit.r2)]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def gradient_fit(spark: SparkSession, data_dir: str, eta: float = 0.1, steps: int = 1000) -> DataFrame:
    """Batch gradient descent path for crim on standardized rm and rad plus a constant."""
    m = linear.moments(load(spark, data_dir), ["rm", "rad", "crim"])
    path = linear.gradient_path(m, ["rm", "rad"], "crim", eta, steps)
    rows = [(s, t, float(theta[i])) for s, theta in path for i, t in enumerate(["intercept", "rm", "rad"])]
    return spark.createDataFrame(rows, "step int, term string, value double")


def regression_tree(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Depth-limited regression tree of medv on the other measures; the fitted
    value of each tract (tracts sharing a value share a leaf)."""
    df = load(spark, data_dir)
    feats = [c for c in ALL if c != "medv"]
    data = models.assemble(df, feats).withColumn("label", F.col("medv").cast("double"))
    model = models.tree_regressor(depth=depth).fit(data)
    return model.transform(data).select("tract_id", "medv", F.col("prediction"))


def multinomial_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic model of crime class, contrasts against ``high``.

    Unpenalized, so only coefficient differences between classes are
    identified; they are reported against the baseline class. Deviance is
    -2 log-likelihood of the fitted probabilities; AIC adds 2 per free parameter.
    """
    classes = crime_classes(spark, data_dir)
    df = load(spark, data_dir).join(classes, "tract_id")
    order = ["high", "low", "medium"]
    code = F.when(F.col("crime_class") == "high", 0.0).when(F.col("crime_class") == "low", 1.0).otherwise(2.0)
    data = models.assemble(df, PREDICTORS).withColumn("label", code).cache()
    model = models.logistic(reg=0.0, family="multinomial", max_iter=500).fit(data)
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    scored = model.transform(data).select(
        F.get(models.vector_to_array(F.col("probability")), F.col("label").cast("int")).alias("p"))
    loglik = scored.agg(F.sum(F.log(F.greatest(F.col("p"), F.lit(1e-300))))).first()[0]
    deviance = -2.0 * loglik
    n_params = (len(order) - 1) * (len(PREDICTORS) + 1)
    aic = deviance + 2 * n_params
    rows = []
    for k in (1, 2):
        rows.append((order[k], "(Intercept)", float(icpt[k] - icpt[0]), deviance, aic))
        for j, f in enumerate(PREDICTORS):
            rows.append((order[k], f, float(coef[k, j] - coef[0, j]), deviance, aic))
    return spark.createDataFrame(rows, "class string, term string, coefficient double, deviance double, aic double")


CLASS_FEATURES = ["zn", "chas", "rm", "age", "rad", "ptratio", "medv"]


def class_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Tracts with their crime class and ``split``: ceil(0.66 n) of the n tracts of each class train, the others test."""
    df = load(spark, data_dir).join(crime_classes(spark, data_dir), "tract_id")
    picked = sampling.exact_split(df, "tract_id", seed, by=["crime_class"], test_fraction=0.66, col="_picked")
    return picked.withColumn("split", F.when(F.col("_picked") == "test", "train").otherwise("test")).drop("_picked")


def fit_crime_classes(split: DataFrame) -> MultinomialFit:
    return fit_multinomial(split.where("split = 'train'"), CLASS_FEATURES, "crime_class", baseline="high")


def crime_class_predictions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Class probabilities of the test tracts, by a multinomial model of the training tracts, and the likeliest class."""
    split = class_split(spark, data_dir, seed)
    fit = fit_crime_classes(split)
    p = {name: F.get("_p", k) for k, name in enumerate(fit.classes)}
    names = ["low", "medium", "high"]
    shares = [F.coalesce(p.get(name), F.lit(0.0)) if name in p else F.lit(0.0) for name in names]
    likeliest = F.element_at(F.lit(names), F.array_position(F.array(*shares), F.greatest(*shares)).cast("int"))
    return split.where("split = 'test'").withColumn("_p", fit.probabilities()).select(
        "tract_id", "crime_class", *[share.alias(f"p_{name}") for name, share in zip(names, shares)], likeliest.alias("predicted"))


def crime_class_coefficients(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Coefficients of that model against class ``high``, with standard errors, deviance and AIC.

    ``screened_out`` marks features that correlation screening of the training tracts at 0.6 would drop. A feature that is constant in
    training has coefficient 0 and no standard error.
    """
    split = class_split(spark, data_dir, seed)
    fit = fit_crime_classes(split)
    corr = stats.corr_matrix_local(split.where("split = 'train'"), CLASS_FEATURES)
    dropped = features.find_correlation(corr, CLASS_FEATURES, 0.6)
    rows = [(name, term, float(b), float(e) if e == e else None, term in dropped, fit.deviance, fit.aic)
            for name, own, errors in zip(fit.classes[1:], fit.coefficients, fit.std_errors)
            for term, b, e in zip(["(Intercept)", *fit.features], own, errors)]
    return spark.createDataFrame(rows, "class string, term string, coefficient double, std_error double, screened_out boolean, "
                                       "deviance double, aic double")


def crime_class_confusion(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Test tracts counted by actual and predicted crime class."""
    return metrics.confusion_matrix(crime_class_predictions(spark, data_dir, seed), "crime_class", "predicted")


def neighbour_press(df: DataFrame, ks=(1, 2, 3)) -> list[tuple[int, float, float]]:
    """(k, PRESS, predicted R^2) of leave-one-out neighbour regression of crim on unscaled rm and rad."""
    df = df.select("tract_id", "rm", "rad", "crim")
    nn = knn_grid(df, df, "tract_id", "tract_id", ["rm", "rad"], max(ks), exclude_self=True)
    joined = _neighbour_means(nn, df, ks).join(df.select("tract_id", "crim"), "tract_id")
    mean = df.agg(F.avg("crim")).first()[0]
    row = joined.agg(*[F.sum((F.col("crim") - F.col(f"knn_{k}")) ** 2).alias(f"press{k}") for k in ks]).first()
    ss = df.agg(F.sum((F.col("crim") - F.lit(mean)) ** 2)).first()[0]
    return [(int(k), float(row[f"press{k}"]), float(1.0 - row[f"press{k}"] / ss)) for k in ks]


def _neighbour_means(nn: DataFrame, known: DataFrame, ks) -> DataFrame:
    """Mean crim of the nearest 1, 2, ... ``known`` tracts of each tract: (tract_id, knn_1, knn_2, ...)."""
    values = known.select(F.col("tract_id").alias("nn_tract_id"), F.col("crim").alias("_v"))
    return nn.join(values, "nn_tract_id").groupBy("tract_id").agg(
        *[F.avg(F.when(F.col("rank") <= k, F.col("_v"))).alias(f"knn_{k}") for k in ks])


def knn_loo_press(spark: SparkSession, data_dir: str, ks=(1, 2, 3)) -> DataFrame:
    """Leave-one-out PRESS and predicted R^2 of neighbour regression of crim on
    unscaled rm and rad (ties by smaller tract_id), one search at the largest k."""
    return spark.createDataFrame(neighbour_press(load(spark, data_dir), ks), "k int, press double, pred_r2 double")


def _train_rows(spark, data_dir, seed):
    return sampling.exact_split(load(spark, data_dir), "tract_id", seed, train_fraction=0.66)


def crime_analysis(spark: SparkSession, data_dir: str, seed: int = SEED, alpha: float = 0.05) -> DataFrame:
    """The crime-rate study on a seeded floor(0.66 n) training set: correlation
    screening, the five-predictor fit with backward elimination, then
    crim ~ rm + rad with its coefficient summary and 95% intervals."""
    train = _train_rows(spark, data_dir, seed).filter("split = 'train'")
    m = linear.moments(train, ALL)
    backward, _ = linear.backward_eliminate(m, FIVE, "crim", alpha)
    fit = linear.ols_from_moments(m, ["rm", "rad"], "crim")
    lo, hi = fit.confint(0.95)
    rows = [(t, float(fit.estimate[i]), float(fit.std_error[i]), float(fit.t_value[i]), float(fit.p_value[i]),
             float(lo[i]), float(hi[i])) for i, t in enumerate(fit.terms)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, "
                                       "p_value double, ci_low double, ci_high double")


def crime_analysis_report(spark: SparkSession, data_dir: str, seed: int = SEED, alpha: float = 0.05) -> DataFrame:
    """Side results of the study as ``(step, item, value)``: predictors dropped by the
    0.5 correlation cutoff, predictors removed by elimination, and the test-set
    RMSE of crim ~ rm + rad."""
    split = _train_rows(spark, data_dir, seed).cache()
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    corr = stats.corr_matrix_local(train, PREDICTORS)
    rows = [("correlation_drop", c, None) for c in features.find_correlation(corr, PREDICTORS, 0.5)]
    m = linear.moments(train, ALL)
    steps, _ = linear.backward_eliminate(m, FIVE, "crim", alpha)
    rows += [("eliminated", t, p) for _, t, p in steps]
    fit = linear.ols_from_moments(m, ["rm", "rad"], "crim")
    pred = F.lit(float(fit.estimate[0])) + F.lit(float(fit.estimate[1])) * F.col("rm") + \
        F.lit(float(fit.estimate[2])) * F.col("rad")
    rmse = metrics.regression_metrics(test.withColumn("pred", pred), "crim", "pred").first()["rmse"]
    rows.append(("test_rmse", "crim ~ rm + rad", float(rmse)))
    return spark.createDataFrame(rows, "step string, item string, value double")


def _predicted(fit: linear.OLSFit):
    return sum((F.lit(float(w)) * F.col(c) for c, w in zip(fit.features, fit.estimate[1:])), F.lit(float(fit.estimate[0])))


def crime_test_predictions(spark: SparkSession, data_dir: str, seed: int = SEED, ks=(1, 2, 3)) -> DataFrame:
    """Crime rate of the held-out tracts as predicted by two linear models and by the nearest training tracts.

    ``screened`` uses the five predictors that correlation screening leaves, ``final`` only rm and rad; predictors that are
    constant in training are left out.
    """
    split = _train_rows(spark, data_dir, seed)
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    m = linear.moments(train, FIVE + ["crim"])
    varied = [c for c in FIVE if m.cov[m.index([c])[0], m.index([c])[0]] > 0]
    fits = {"screened": linear.ols_from_moments(m, varied, "crim"),
            "final": linear.ols_from_moments(m, [c for c in ("rm", "rad") if c in varied], "crim")}
    nn = knn_grid(test.select("tract_id", "rm", "rad"), train.select("tract_id", "rm", "rad"), "tract_id", "tract_id", ["rm", "rad"], max(ks))
    wide = test.join(_neighbour_means(nn, train, ks), "tract_id").select(
        "tract_id", F.col("crim").cast("double").alias("crim"), *[_predicted(fit).alias(name) for name, fit in fits.items()],
        *[f"knn_{k}" for k in ks])
    return wide.unpivot(["tract_id", "crim"], [*fits, *[f"knn_{k}" for k in ks]], "model", "predicted").select(
        "tract_id", "model", "crim", "predicted")


def crime_test_errors(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Test RMSE of each of those models; for neighbour models also the leave-one-out PRESS on training tracts."""
    press = spark.createDataFrame([(f"knn_{k}", p) for k, p, _ in neighbour_press(_train_rows(spark, data_dir, seed).where("split = 'train'"))],
                                  "model string, train_press double")
    errors = crime_test_predictions(spark, data_dir, seed).groupBy("model").agg(
        F.sqrt(F.avg((F.col("crim") - F.col("predicted")) ** 2)).alias("test_rmse"))
    return errors.join(press, "model", "left")


def influence_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, leverage and Cook's distance of every tract in the model of crim on rm and rad."""
    df = load(spark, data_dir)
    m = linear.moments(df, ["rm", "rad", "crim"])
    fit = linear.ols_from_moments(m, ["rm", "rad"], "crim")
    inverse = np.linalg.inv(m.n * m.cov[:2, :2])
    rm, rad = (F.col(c) - F.lit(float(m.mean[k])) for k, c in enumerate(("rm", "rad")))
    leverage = (F.lit(1.0 / m.n) + F.lit(float(inverse[0, 0])) * rm * rm + F.lit(2 * float(inverse[0, 1])) * rm * rad
                + F.lit(float(inverse[1, 1])) * rad * rad)
    free = F.lit(1.0) - F.col("leverage")
    exact = fit.rss <= 1e-24 * m.n * (m.cov[2, 2] + m.mean[2] ** 2)  # no more than rounding is left over
    standard = F.lit(None).cast("double") if exact else F.when(free > 1e-12, F.col("residual") / (F.lit(fit.residual_se) * F.sqrt(free)))
    return (df.select("tract_id", _predicted(fit).alias("fitted"), "crim", leverage.alias("leverage"))
            .select("tract_id", "fitted", (F.col("crim") - F.col("fitted")).alias("residual"), "leverage")
            .withColumn("std_residual", standard)
            .withColumn("cooks_distance", F.col("std_residual") ** 2 * F.try_divide(F.col("leverage"), F.lit(3.0) * free)))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of that model's residuals."""
    shares = [0.0, 0.25, 0.5, 0.75, 1.0]
    values = exact_quantiles(influence_diagnostics(spark, data_dir), ["residual"], shares)["residual"]
    return spark.createDataFrame([tuple(values)], "min double, q1 double, median double, q3 double, max double")


L1_RATIOS = (0.0, 0.5, 1.0)
ALPHAS = (0.01, 0.1, 1.0, 10.0)


def _penalty_errors(spark: SparkSession, data_dir: str) -> tuple[dict[int, linear.Moments], list[tuple[float, float, float]]]:
    """Moments of ten folds, and (l1_ratio, alpha, cross-validated RMSE) of every penalty. The table is read once for all fits."""
    df = load(spark, data_dir).withColumn("fold", F.pmod(F.conv(F.substring(sampling.seeded_hash("tract_id", "fold"), 1, 8), 16, 10)
                                                        .cast("long"), F.lit(10)).cast("int"))
    folds = linear.fold_moments(df, "fold", ALL)
    others = {f: linear.merge_moments([m for g, m in folds.items() if g != f]) for f in folds}
    rows = []
    for ratio in L1_RATIOS:
        for alpha in ALPHAS:
            total = sum(linear.squared_error(folds[f], PREDICTORS, "crim", *linear.elastic_net_from_moments(m, PREDICTORS, "crim", alpha, ratio))
                        for f, m in others.items())
            rows.append((ratio, alpha, float(np.sqrt(total / sum(m.n for m in folds.values())))))
    return folds, rows


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of the crime model under ridge, elastic net and lasso penalties; ``chosen`` marks the best."""
    _, rows = _penalty_errors(spark, data_dir)
    best = min(rows, key=lambda r: r[2])
    return spark.createDataFrame([(*r, r is best) for r in rows], "l1_ratio double, alpha double, cv_rmse double, chosen boolean")


def chosen_penalty_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the crime model under the chosen penalty, fitted on all tracts."""
    folds, rows = _penalty_errors(spark, data_dir)
    ratio, alpha, _ = min(rows, key=lambda r: r[2])
    fit = linear.elastic_net_from_moments(linear.merge_moments(list(folds.values())), PREDICTORS, "crim", alpha, ratio)
    return _coef_frame(spark, *fit, PREDICTORS)


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named tract_housing.

CORR_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN
    {"1.0" if a == b else f"covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b}))"} END AS r FROM tract_housing"""
    for a in ALL for b in ALL)

_GRAM = {"one": "1.0", "rm": "rm", "rad": "rad", "crim": "crim"}
GRAM_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, CAST(sum({ea} * {eb}) AS DOUBLE) AS value FROM tract_housing"
    for a, ea in _GRAM.items() for b, eb in _GRAM.items())

TREND_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, regr_slope(crim, {c}) AS slope, regr_intercept(crim, {c}) AS intercept,
    CASE WHEN stddev_pop({c}) > 0 AND stddev_pop(crim) > 0 THEN
      power(covar_pop({c}, crim) / (stddev_pop({c}) * stddev_pop(crim)), 2) END AS r2 FROM tract_housing"""
    for c in PREDICTORS)

KNN_LOO_PRESS_SQL = """
WITH p AS (SELECT a.tract_id, a.crim, b.crim AS v, b.tract_id AS nid,
             sqrt((a.rm - b.rm) * (a.rm - b.rm) + (a.rad - b.rad) * (a.rad - b.rad)) AS d
           FROM tract_housing a JOIN tract_housing b ON a.tract_id <> b.tract_id),
r AS (SELECT *, row_number() OVER (PARTITION BY tract_id ORDER BY d, nid) AS rk FROM p),
pr AS (SELECT tract_id, any_value(crim) AS crim, avg(v) FILTER (WHERE rk <= 1) AS p1,
              avg(v) FILTER (WHERE rk <= 2) AS p2, avg(v) FILTER (WHERE rk <= 3) AS p3 FROM r GROUP BY tract_id),
ss AS (SELECT sum((crim - (SELECT avg(crim) FROM tract_housing)) * (crim - (SELECT avg(crim) FROM tract_housing)))
       AS ss FROM tract_housing),
s AS (SELECT sum((crim - p1) * (crim - p1)) AS s1, sum((crim - p2) * (crim - p2)) AS s2,
             sum((crim - p3) * (crim - p3)) AS s3 FROM pr)
SELECT 1 AS k, s1 AS press, 1 - s1 / ss AS pred_r2 FROM s, ss
UNION ALL SELECT 2, s2, 1 - s2 / ss FROM s, ss
UNION ALL SELECT 3, s3, 1 - s3 / ss FROM s, ss
"""

CRIME_CLASSES_SQL = """
WITH q AS (SELECT quantile_cont(crim, 0.25) AS q1, quantile_cont(crim, 0.75) AS q3 FROM tract_housing)
SELECT tract_id, CASE WHEN crim < q1 THEN 'low' WHEN crim > q3 THEN 'high' ELSE 'medium' END AS crime_class
FROM tract_housing, q
"""
