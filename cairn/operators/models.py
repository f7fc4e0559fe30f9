"""MLlib estimators behind small helpers: assemble, fit, score, name importances.

Models fit on the executors (MLlib's tree and gradient aggregations); only
model-sized state (coefficients, trees, importances) reaches the driver.
Parameter conventions that differ from other libraries are converted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector column (rows with nulls must be removed first)."""
    cols = [F.col(f"`{c}`").cast("double").alias(c) for c in features]
    keep = [c for c in df.columns if c not in features]
    cast = df.select(*[F.col(f"`{c}`") for c in keep], *cols)
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(cast)


def array_features(df: DataFrame, array_col: str, out: str = "features", scale: float | None = None) -> DataFrame:
    c = F.col(array_col)
    if scale is not None:
        c = F.transform(c, lambda v: v / F.lit(float(scale)))
    return df.withColumn(out, array_to_vector(c))


def positive_probability(col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), 1)


def logistic(label: str = "label", features: str = "features", reg: float = 0.0, weight: str | None = None,
             max_iter: int = 200, family: str = "auto") -> LogisticRegression:
    """Logistic regression; ``reg=0`` is the unpenalized maximum-likelihood fit.

    A penalty ``C`` in the inverse-strength convention maps to
    ``reg = 1 / (C * total weight)`` with ``elasticNetParam = 0``.
    """
    lr = LogisticRegression(labelCol=label, featuresCol=features, regParam=reg, elasticNetParam=0.0,
                            maxIter=max_iter, tol=1e-10, family=family, standardization=True)
    if weight:
        lr.setWeightCol(weight)
    return lr


# Deep forests make one pass over the rows per batch of open nodes. Caching each
# row's node id saves walking every tree from the root on each pass, and a larger
# per-pass statistics budget splits more nodes per pass, so fewer passes are made.
FOREST_PASSES = {"cacheNodeIds": True, "maxMemoryInMB": 512}


def forest_classifier(label="label", features="features", trees: int = 100, depth: int = 10, seed: int = 42,
                      weight: str | None = None, subsampling: float = 1.0, bootstrap: bool = True):
    rf = RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=trees, maxDepth=depth, seed=seed,
                                subsamplingRate=subsampling, bootstrap=bootstrap, **FOREST_PASSES)
    if weight:
        rf.setWeightCol(weight)
    return rf


def forest_regressor(label="label", features="features", trees: int = 100, depth: int = 10, seed: int = 42,
                     min_instances: int = 1, subset: str = "auto"):
    return RandomForestRegressor(labelCol=label, featuresCol=features, numTrees=trees, maxDepth=depth, seed=seed,
                                 minInstancesPerNode=min_instances, featureSubsetStrategy=subset, **FOREST_PASSES)


def boosted_classifier(label="label", features="features", rounds: int = 50, depth: int = 3, rate: float = 0.1,
                       seed: int = 42):
    return GBTClassifier(labelCol=label, featuresCol=features, maxIter=rounds, maxDepth=depth, stepSize=rate,
                         seed=seed)


def boosted_regressor(label="label", features="features", rounds: int = 100, depth: int = 6, rate: float = 0.3,
                      subsample: float = 1.0, seed: int = 42):
    return GBTRegressor(labelCol=label, featuresCol=features, maxIter=rounds, maxDepth=depth, stepSize=rate,
                        subsamplingRate=subsample, seed=seed)


def tree_regressor(label="label", features="features", depth: int = 5, seed: int = 42):
    return DecisionTreeRegressor(labelCol=label, featuresCol=features, maxDepth=depth, seed=seed)


def linear_regressor(label="label", features="features", reg: float = 0.0, l1_ratio: float = 0.0):
    return LinearRegression(labelCol=label, featuresCol=features, regParam=reg, elasticNetParam=l1_ratio,
                            solver="normal" if reg == 0 or l1_ratio == 0 else "auto", standardization=False)


def linear_svm(label="label", features="features", reg: float = 0.0, max_iter: int = 100):
    return LinearSVC(labelCol=label, featuresCol=features, regParam=reg, maxIter=max_iter)


def mlp(layers: Sequence[int], label="label", features="features", max_iter: int = 100, seed: int = 42,
        block: int = 128):
    return MultilayerPerceptronClassifier(labelCol=label, featuresCol=features, layers=list(layers),
                                          maxIter=max_iter, seed=seed, blockSize=block)


def named_importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


__all__ = [
    "Pipeline", "PipelineModel", "array_features", "assemble", "boosted_classifier", "boosted_regressor",
    "forest_classifier", "forest_regressor", "linear_regressor", "linear_svm", "load_model", "logistic", "mlp",
    "named_importances", "positive_probability", "save_model", "tree_regressor",
]
