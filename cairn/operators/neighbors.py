"""Exact k-nearest-neighbour search as a blocked Spark job.

Query and reference rows are hashed into blocks sized from their counts. Each
query block meets each reference block in one task, which reads both where they
were written once; it computes that pair's distances with
NumPy and emits only its local top-k per query row. A final per-query merge
keeps the global top-k, ordered by (distance, reference key). Memory per task
is bounded by the block size, whatever the table size or key skew, and no
pair is ever materialized as a row.

Exact search costs O(n_query * n_ref) distance evaluations in total; the
blocking spreads that work evenly over the cluster. For low-dimensional
features :func:`knn_grid` restricts each query to nearby grid cells and stays
exact, at roughly linear cost.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.blocks import meet, packed

BLOCK_ROWS = 2048


def _feature_array(features: Sequence[str] | str) -> Column:
    if isinstance(features, str):
        return F.col(features).cast("array<double>")
    return F.array(*[F.col(f"`{f}`").cast("double") for f in features])


def _local_topk(k: int, exclude_self: bool):
    def run(_key, q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if q.empty or r.empty:
            return pd.DataFrame({"_qk": pd.Series([], dtype="int64"), "_rk": pd.Series([], dtype="int64"),
                                 "_d": pd.Series([], dtype="float64")})
        qx = np.stack(q["_x"].to_numpy()).astype(float)
        rx = np.stack(r["_x"].to_numpy()).astype(float)
        qk = q["_qk"].to_numpy(dtype=np.int64)
        rk = r["_rk"].to_numpy(dtype=np.int64)
        out_q, out_r, out_d = [], [], []
        step = max(1, 2_000_000 // len(rx))
        for s in range(0, len(qx), step):
            qs = qx[s:s + step]
            if qs.shape[1] <= 8:
                d2 = np.zeros((len(qs), len(rx)))
                for j in range(qs.shape[1]):
                    diff = qs[:, j][:, None] - rx[:, j][None, :]
                    d2 = d2 + diff * diff
            else:
                d2 = (qs * qs).sum(1)[:, None] + (rx * rx).sum(1)[None, :] - 2.0 * (qs @ rx.T)
                np.maximum(d2, 0.0, out=d2)
            d = np.sqrt(d2)
            if exclude_self:
                d[qk[s:s + step][:, None] == rk[None, :]] = np.inf
            kk = min(k, len(rx))
            for i in range(len(qs)):
                row = d[i]
                if kk < len(row):
                    cand = np.argpartition(row, kk - 1)[:kk]
                    # keep every reference row tied with the k-th distance
                    cut = row[cand].max()
                    cand = np.nonzero(row <= cut)[0]
                else:
                    cand = np.arange(len(row))
                order = np.lexsort((rk[cand], row[cand]))[:kk]
                sel = cand[order]
                sel = sel[np.isfinite(row[sel])]
                out_q.append(np.full(len(sel), qk[s + i]))
                out_r.append(rk[sel])
                out_d.append(row[sel])
        if not out_q:
            return pd.DataFrame({"_qk": pd.Series([], dtype="int64"), "_rk": pd.Series([], dtype="int64"),
                                 "_d": pd.Series([], dtype="float64")})
        return pd.DataFrame({"_qk": np.concatenate(out_q), "_rk": np.concatenate(out_r),
                             "_d": np.concatenate(out_d)})

    return run


def knn(query: DataFrame, ref: DataFrame, qkey: str, rkey: str, features: Sequence[str] | str, k: int,
        exclude_self: bool = False, ref_features: Sequence[str] | str | None = None,
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest reference rows of every query row, Euclidean.

    Returns ``(qkey, rkey, distance, rank)`` with rank 1..k, ties broken by the
    smaller reference key. ``exclude_self`` skips pairs with equal keys (for
    leave-one-out and "other rows" searches over one table).
    """
    q = query.select(F.col(qkey).cast("long").alias("_qk"), _feature_array(features).alias("_x"))
    r = ref.select(F.col(rkey).cast("long").alias("_rk"), _feature_array(ref_features or features).alias("_x"))
    nearest = _local_topk(k, exclude_self)

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(nearest(None, queries.to_pandas(), rows.to_pandas()), preserve_index=False)

    cands = meet(packed(q, "_qk", block_rows), packed(r, "_rk", block_rows), search, "_qk long, _rk long, _d double")
    # each query row has at most k candidates per reference block
    w = Window.partitionBy("_qk").orderBy("_d", "_rk")
    cands = cands.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    return cands.select(F.col("_qk").alias(qkey), F.col("_rk").alias(f"nn_{rkey}" if rkey == qkey else rkey),
                        F.col("_d").alias("distance"), F.col("_rank").cast("int").alias("rank"))


def majority_vote(labels: Column) -> Column:
    """The most frequent value of an integer array; ties go to the smallest value."""
    counts = F.transform(F.array_distinct(labels), lambda v: F.struct(
        (-F.size(F.filter(labels, lambda x: x == v))).alias("neg"), v.alias("v")))
    return F.array_min(counts)["v"]


def _cell_cols(x: Column, lo: list[float], size: float, d: int) -> list[Column]:
    return [F.floor((F.get(x, j) - F.lit(lo[j])) / F.lit(size)).cast("long") for j in range(d)]


def knn_grid(query: DataFrame, ref: DataFrame, qkey: str, rkey: str, features: Sequence[str], k: int,
             exclude_self: bool = False, per_cell: int = 8, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact k nearest neighbours for low-dimensional features via a grid.

    Reference points fall into cubic cells sized for about ``per_cell * k``
    points each; a query searches the 3^d cells around its own. Cells (and the
    queries aimed at them) holding more than ``block_rows`` rows are split into
    hash sub-blocks, so every task stays bounded even when a third of the points
    share one spot. A query whose k-th distance is not strictly inside the
    searched cells is answered by the blocked full search instead, so the result
    equals :func:`knn` exactly: ``(qkey, rkey, distance, rank)``.
    """
    from itertools import product

    d = len(features)
    out_r = f"nn_{rkey}" if rkey == qkey else rkey
    q = query.select(F.col(qkey).cast("long").alias("_qk"), _feature_array(features).alias("_x")).cache()
    r = ref.select(F.col(rkey).cast("long").alias("_rk"), _feature_array(features).alias("_x")).cache()
    b = r.agg(*[F.min(F.get("_x", j)).alias(f"lo{j}") for j in range(d)],
              *[F.max(F.get("_x", j)).alias(f"hi{j}") for j in range(d)], F.count(F.lit(1)).alias("n")).first()
    n_ref = int(b["n"] or 0)
    if n_ref == 0:
        return knn(query, ref, qkey, rkey, list(features), k, exclude_self)
    lo = [float(b[f"lo{j}"]) for j in range(d)]
    span = [max(float(b[f"hi{j}"]) - lo[j], 0.0) for j in range(d)]
    volume = 1.0
    for s_ in span:
        volume *= s_ if s_ > 0 else 1.0
    size = (volume * per_cell * k / n_ref) ** (1.0 / d)
    size = size if size > 0 else 1.0
    cell_r = r.select("_rk", "_x", F.array(*_cell_cols(F.col("_x"), lo, size, d)).alias("_c"))
    offsets = [list(o) for o in product([-1, 0, 1], repeat=d)]
    own = F.array(*_cell_cols(F.col("_x"), lo, size, d))
    shifted = F.array(*[F.array(*[F.get(own, j) + F.lit(o[j]) for j in range(d)]) for o in offsets])
    cell_q = q.select("_qk", "_x", own.alias("_own"), F.explode(shifted).alias("_c"))
    # rows per target cell on each side decide the sub-block counts (one row per cell)
    r_cnt = cell_r.groupBy("_c").agg(F.count(F.lit(1)).alias("_nr"))
    q_cnt = cell_q.groupBy("_c").agg(F.count(F.lit(1)).alias("_nq"))
    blocks = r_cnt.join(q_cnt, "_c").select(
        "_c", F.ceil(F.col("_nr") / F.lit(block_rows)).cast("int").alias("_sr"),
        F.ceil(F.col("_nq") / F.lit(block_rows)).cast("int").alias("_sq"))
    qb = (cell_q.join(blocks, "_c")
          .withColumn("_qs", F.pmod(F.xxhash64("_qk"), F.col("_sq")).cast("int"))
          .withColumn("_rs", F.explode(F.sequence(F.lit(0), F.col("_sr") - 1)))
          .select("_c", "_qs", "_rs", "_qk", "_x"))
    rb = (cell_r.join(blocks, "_c")
          .withColumn("_rs", F.pmod(F.xxhash64("_rk"), F.col("_sr")).cast("int"))
          .withColumn("_qs", F.explode(F.sequence(F.lit(0), F.col("_sq") - 1)))
          .select("_c", "_qs", "_rs", "_rk", "_x"))
    cands = (qb.groupBy("_c", "_qs", "_rs").cogroup(rb.groupBy("_c", "_qs", "_rs"))
             .applyInPandas(_local_topk(k, exclude_self), "_qk long, _rk long, _d double"))
    w = Window.partitionBy("_qk").orderBy("_d", "_rk")
    top = cands.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    # distance from each query to the outside of its searched block of cells
    margins = [F.least(F.get("_x", j) - (F.lit(lo[j]) + (F.get("_own", j) - 1) * F.lit(size)),
                       F.lit(lo[j]) + (F.get("_own", j) + 2) * F.lit(size) - F.get("_x", j)) for j in range(d)]
    margin = q.select("_qk", "_x", own.alias("_own")).select("_qk", F.least(*margins).alias("_m"))
    kth = top.groupBy("_qk").agg(F.count(F.lit(1)).alias("_n"), F.max("_d").alias("_dk"))
    need = min(k, n_ref - (1 if exclude_self else 0))
    status = margin.join(kth, "_qk", "left").withColumn(
        "_ok", F.coalesce((F.col("_n") >= F.lit(need)) & (F.col("_dk") < F.col("_m")), F.lit(False)))
    status = status.cache()
    good = top.join(status.filter("_ok").select("_qk"), "_qk", "left_semi")
    unresolved = status.filter(~F.col("_ok")).select("_qk")
    parts = [good.select(F.col("_qk").alias(qkey), F.col("_rk").alias(out_r), F.col("_d").alias("distance"),
                         F.col("_rank").cast("int").alias("rank"))]
    if unresolved.limit(1).count() > 0:
        rest_q = query.join(unresolved.withColumnRenamed("_qk", qkey), qkey, "left_semi")
        parts.append(knn(rest_q, ref, qkey, rkey, list(features), k, exclude_self, block_rows=block_rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
