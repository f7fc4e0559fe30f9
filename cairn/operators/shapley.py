"""Shapley contributions of a forest's features by sampled permutations, without scoring every mixture of feature values.

Along a permutation, features switch one at a time from a background value to a row's own. A split sends both values of its feature to
the same side most of the time; only where they part do the steps before and after the switch take different ways. So each tree is
walked once for all steps of a permutation, with the range of steps that reach a node, and rows need neither copies nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import scratch_path


@dataclass(frozen=True)
class TreeNodes:
    """A fitted tree as arrays by node; leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def forest_nodes(spark: SparkSession, model) -> list[TreeNodes]:
    """The trees of a fitted MLlib forest over numeric features, read from its saved form."""
    path = scratch_path(spark, "forest")
    model.write().save(path)
    n = F.col("nodeData")
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", n["id"].alias("id"), n["split"]["featureIndex"].alias("feature"), F.get(n["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
        n["leftChild"].alias("left"), n["rightChild"].alias("right"), n["prediction"].alias("value")).toPandas()
    return [TreeNodes(*(tree[c].to_numpy() for c in ("feature", "threshold", "left", "right", "value")))
            for _, tree in nodes.sort_values(["treeID", "id"]).groupby("treeID")]


def tree_contributions(tree: TreeNodes, x: np.ndarray, orders: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Sums over permutations of what each feature's switch changes: rows x features, from ``orders`` (rows x permutations x features)."""
    rows, permutations, width = orders.shape
    order = orders.reshape(-1, width)
    switch = np.argsort(order, axis=1) + 1  # the step at which a feature gets the row's own value
    plain = background[tree.feature] <= tree.threshold
    walk = np.arange(len(order))
    node, first, last = np.zeros(len(order), int), np.zeros(len(order), int), np.full(len(order), width)
    total = np.zeros(rows * width)
    while len(walk):
        leaf = tree.feature[node] < 0
        for ends, step, sign in ((leaf & (first > 0), first - 1, 1), (leaf & (last < width), last, -1)):
            at = walk[ends]
            total += np.bincount(at // permutations * width + order[at, step[ends]], sign * tree.value[node[ends]], rows * width)
        walk, node, first, last = (a[~leaf] for a in (walk, node, first, last))
        feature = tree.feature[node]
        own, other = x[walk // permutations, feature] <= tree.threshold[node], plain[node]
        parts = own != other
        turn = np.where(parts, switch[walk, feature], 0)
        late = np.maximum(first, turn)
        after, before = np.flatnonzero(late <= last), np.flatnonzero(parts & (first < turn))
        early = np.minimum(last, turn - 1)
        node = np.concatenate([np.where(side[kept], tree.left[node[kept]], tree.right[node[kept]]) for side, kept in ((own, after), (other, before))])
        walk, first, last = (np.concatenate(p) for p in ((walk[after], walk[before]), (late[after], first[before]), (last[after], early[before])))
    return total.reshape(rows, width)


def contributions(rows: DataFrame, key: str, trees: Sequence[TreeNodes], background: Sequence[float]) -> DataFrame:
    """``(key, shap)``: each row's mean contributions by feature, from its values ``x`` and permutations ``orders``."""
    sent = rows.sparkSession.sparkContext.broadcast((list(trees), np.array(background, float)))

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, plain = sent.value
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_list())
                orders = np.stack([np.stack(o) for o in frame["orders"]])
                total = sum(tree_contributions(tree, x, orders, plain) for tree in forest)
                yield pd.DataFrame({key: frame[key], "shap": list(total / (len(forest) * orders.shape[1]))})

    return rows.select(key, "x", "orders").mapInPandas(explain, f"{key} {rows.schema[key].dataType.simpleString()}, shap array<double>")
