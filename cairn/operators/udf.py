"""Extension points: user functions per value, per group and per row, and
user-written pipeline stages and scorers.

Column expressions come first; these helpers are for logic the built-ins cannot
state. Scalar functions run as Arrow-batched pandas UDFs, never row by row;
group reducers run per group with ``applyInPandas`` (the caller keeps groups
bounded); row expanders use ``explode`` on an array-valued function.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column(df: DataFrame, cols: Sequence[str], fn: Callable[..., pd.Series | pd.DataFrame], return_type: str,
               name: str) -> DataFrame:
    """Applies ``fn`` to batches of one or more columns (pandas Series in, Series
    or DataFrame out); a struct return type gives several outputs."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def reduce_groups(df: DataFrame, by: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
                  ) -> DataFrame:
    """A custom reducer per group: ``fn`` maps one group's rows to result rows."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def flat_map(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], element_type: str, name: str,
             keep: Sequence[str] = ()) -> DataFrame:
    """Emits any number of records per input row: ``fn`` returns a list per value."""
    udf = F.pandas_udf(fn, f"array<{element_type}>")
    return df.select(*keep, F.explode(udf(F.col(col))).alias(name))


def flat_map_expr(df: DataFrame, expr: Column, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """The same with an array-valued column expression (the fast path)."""
    return df.select(*keep, F.explode(expr).alias(name))


class RatioAdder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A custom stage: adds ``numerator / denominator`` (null for a zero divisor).

    The pattern for user stages: declare parameters, implement ``_transform``,
    and inherit the default readers and writers so the stage saves with a
    pipeline.
    """

    denominator = Param(Params._dummy(), "denominator", "divisor column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str | None = None, denominator: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        num = F.col(self.getInputCol()).cast("double")
        den = F.col(self.getOrDefault(self.denominator)).cast("double")
        return dataset.withColumn(self.getOutputCol(), F.try_divide(num, den))


class MeanImputer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A custom estimator: learns the mean of a column on the training rows."""

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        mean = dataset.agg(F.avg(self.getInputCol())).first()[0]
        return MeanImputerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(), mean=float(mean or 0.0))


class MeanImputerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    mean = Param(Params._dummy(), "mean", "fitted mean", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None, mean: float | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), F.coalesce(F.col(self.getInputCol()).cast("double"),
                                                                  F.lit(self.getOrDefault(self.mean))))


class AccuracyEvaluator(Evaluator):
    """A custom scorer: the share of rows whose prediction equals the label."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self.label_col, self.prediction_col = labelCol, predictionCol

    def _evaluate(self, dataset: DataFrame) -> float:
        hit = F.coalesce(F.col(self.label_col) == F.col(self.prediction_col), F.lit(False))
        return float(dataset.agg(F.avg(hit.cast("double"))).first()[0] or 0.0)

    def isLargerBetter(self) -> bool:
        return True
