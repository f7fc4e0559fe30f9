"""Out-of-bag error of a forest as trees are added, from trees with known bootstrap samples.

MLlib's forests draw their bootstrap samples internally, so their out-of-bag rows are unknown. :mod:`cairn.operators.forests` draws
each row's counts from its key, fits all trees together and can tell afterwards which rows a tree never saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.forests import Forest, ForestTable, Tree


def oob_curve(table: ForestTable, forest: Forest, trees: Sequence[Tree]) -> DataFrame:
    """``(trees, oob_error)`` after t = 1, 2, ... trees: among rows with at least one out-of-bag tree among the first t, the share
    whose majority vote over those trees (ties to the smaller class) is wrong."""
    errors = table.left_out_errors(forest, trees)
    grid = table.spark.range(1, forest.trees + 1).select(F.col("id").cast("int").alias("trees"))
    return grid.join(errors, "trees", "left").select("trees", F.try_divide(F.col("wrong").cast("double"), F.col("voted").cast("double")).alias("oob_error"))
