"""Reproducible splitting, folds and resampling.

Randomness comes from ``md5(seed ':' key)``, never from ``rand()``: a row's side
of a split depends only on its key and the seed, not on partitioning, row order
or retries after a lost executor. The first 8 hex digits over 2^32 give a
uniform draw; ordering by the whole digest gives a seeded permutation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.windows import bucketed_rank

# Number of leading hex digits of the digest used as the rank bucket: 16^4 buckets.
BUCKET_DIGITS = 4


def _keys(key) -> list[Column]:
    names = [key] if isinstance(key, (str, Column)) else list(key)
    return [(F.col(k) if isinstance(k, str) else k).cast("string") for k in names]


def seeded_hash(key: str | Sequence[str], seed: int | str) -> Column:
    """Hex md5 digest of ``seed:key`` (several key columns are joined by ``:``)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *_keys(key)))


def uniform(key: str | Sequence[str], seed: int | str) -> Column:
    """A draw in [0, 1) that is a fixed function of the key and the seed."""
    h = seeded_hash(key, seed)
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def train_test_split(df: DataFrame, key: str | Sequence[str], test_fraction: float, seed: int,
                     col: str = "split") -> DataFrame:
    """Adds ``split`` = ``test`` when the keyed draw is below the fraction, else ``train``."""
    return df.withColumn(col, F.when(uniform(key, seed) < F.lit(test_fraction), F.lit("test"))
                         .otherwise(F.lit("train")))


def hash_rank(df: DataFrame, key: str | Sequence[str], seed: int, by: Sequence[str] = (),
              rank_name: str = "rank") -> DataFrame:
    """0-based position of each row in the seeded permutation (within ``by`` groups).

    Rows are ordered by ``(digest, key)``; the work is split into 16^4 hash
    buckets, so no window holds more than a sliver of the data.
    """
    keys = [key] if isinstance(key, str) else list(key)
    h = seeded_hash(key, seed)
    with_h = df.withColumn("_h", h).withColumn("_b", F.conv(F.substring("_h", 1, BUCKET_DIGITS), 16, 10).cast("int"))
    ranked = bucketed_rank(with_h, ["_h", *keys], "_b", by=by, rank_name=rank_name)
    return ranked.drop("_h", "_b")


def kfold(df: DataFrame, key: str, k: int, seed: int, by: Sequence[str] = (), col: str = "fold") -> DataFrame:
    """Shuffled fold ids ``0..k-1``; fold sizes (within each ``by`` group) differ by at most 1."""
    ranked = hash_rank(df, key, seed, by=by, rank_name="_r")
    return ranked.withColumn(col, (F.col("_r") % k).cast("int")).drop("_r")


def exact_split(df: DataFrame, key: str, seed: int, by: Sequence[str] = (), test_fraction: float | None = None,
                train_fraction: float | None = None, col: str = "split") -> DataFrame:
    """Exact-size split per group: ``ceil(test_fraction * n)`` test rows, or
    ``floor(train_fraction * n)`` train rows, chosen by the seeded permutation."""
    ranked = hash_rank(df, key, seed, by=by, rank_name="_r")
    if by:
        # One row per group: bounded by the number of strata.
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        joined = ranked.join(F.broadcast(sizes), list(by))
        n = F.col("_n")
    else:
        joined = ranked
        n = F.lit(df.count())
    if test_fraction is not None:
        cut = F.ceil(n * F.lit(test_fraction) - F.lit(1e-9))
        side = F.when(F.col("_r") < cut, "test").otherwise("train")
    else:
        cut = F.floor(n * F.lit(train_fraction) + F.lit(1e-9))
        side = F.when(F.col("_r") < cut, "train").otherwise("test")
    return joined.withColumn(col, side).drop("_r", "_n")


def class_weights(label: str, weights: dict) -> Column:
    """Row weight by class value, e.g. ``{0: 1.0, 1: 10.0}``."""
    expr = None
    for value, w in weights.items():
        expr = (F.when(F.col(label) == F.lit(value), F.lit(float(w))) if expr is None
                else expr.when(F.col(label) == F.lit(value), F.lit(float(w))))
    return expr.otherwise(F.lit(1.0))


def ceil_fraction(n: int, fraction: float) -> int:
    return int(math.ceil(n * fraction - 1e-9))
