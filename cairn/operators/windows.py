"""Ordered operations: lag patterns, dense ranks and global row indexes.

An unpartitioned window runs in one task, so nothing here uses one on data that
grows. Global ranks are built from hash- or range-bucketed windows plus small
per-bucket offsets (a list with one number per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import stored


def lag_matrix(df: DataFrame, col: str, order_by: str, n: int = 10, by: str | Sequence[str] | None = None,
               target: str = "target", prefix: str = "lag_") -> DataFrame:
    """Target ``s[t]`` with features ``s[t-1] .. s[t-n]``; the first n positions are dropped.

    Each series is a window partition, ordered by ``order_by``; positions skip
    missing steps.
    """
    parts = [by] if isinstance(by, str) else list(by or [])
    w = Window.partitionBy(*parts).orderBy(order_by) if parts else Window.orderBy(order_by)
    lags = [F.lag(col, j).over(w).alias(f"{prefix}{j}") for j in range(1, n + 1)]
    out = df.select(*parts, order_by, F.col(col).alias(target), *lags)
    return out.filter(F.col(f"{prefix}{n}").isNotNull()) if n > 0 else out


def bucketed_rank(df: DataFrame, order_cols: Sequence[str], bucket_col: str, by: Sequence[str] = (),
                  rank_name: str = "rank") -> DataFrame:
    """0-based row number in ``order_cols`` order (within ``by`` groups), computed
    without a global window.

    ``bucket_col`` must be a non-decreasing function of the leading order key
    (for example the first hex digits of a hash, or a range bucket). Rows are
    numbered inside each ``(by, bucket)`` window, and each bucket adds the count
    of all earlier buckets of its group. The offsets table has one row per
    bucket, which is bounded by the bucket count, and is broadcast.
    """
    keys = list(by) + [bucket_col]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    local = df.withColumn("_local", F.row_number().over(w) - 1)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    ow = Window.partitionBy(*by).orderBy(bucket_col) if by else Window.orderBy(bucket_col)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        ow.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_cnt")
    return (
        local.join(F.broadcast(offsets), keys)
        .withColumn(rank_name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_off", "_local")
    )


def range_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """The range that a value of ``col`` falls in, from 0 up, as a function of the value alone.

    The ranges' lower ends are found once, so every later pass, and every retried
    task, puts a value in the same range. Nulls share the lowest range.
    """
    parts = df.select(col).repartitionByRange(buckets, col).groupBy(F.spark_partition_id().alias("_part"))
    lows = parts.agg(F.min(col).alias("_low")).where("_low IS NOT NULL").orderBy("_low").collect()
    bucket = F.lit(0)
    for row in lows[1:]:
        bucket = bucket + F.coalesce(F.col(col) >= F.lit(row["_low"]), F.lit(False)).cast("int")
    return bucket


def dense_rank_values(df: DataFrame, col: str, rank_name: str = "rank") -> DataFrame:
    """Map each distinct value of ``col`` to its 0-based rank among distinct values.

    Ranks inside each range of values plus the sizes of the lower ranges give the
    global dense rank. Returns ``(col, rank)``.
    """
    distinct = stored(df.select(col).filter(F.col(col).isNotNull()).distinct(), "ranks")
    n_parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = distinct.withColumn("_part", range_bucket(distinct, col, n_parts))
    return bucketed_rank(ranged, [col], "_part", rank_name=rank_name).drop("_part")
