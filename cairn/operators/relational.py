"""Relational helpers: projections, keyed alignment, set operations, ordering
and reshaping.

Row order is never implicit: anything positional takes a key or an order.
Joins are equi-joins on keys; the planner picks broadcast or sort-merge from
the sizes (a ``lookup`` side is broadcast only when it is a small code table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators import sampling
from cairn.operators.windows import bucketed_rank, range_bucket


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None, dtype: str | None = None) -> DataFrame:
    """Keep or drop columns, rename them, or keep only numeric (``dtype='numeric'``)
    or only string (``dtype='string'``) columns."""
    out = df.select(*[_q(c) for c in keep]) if keep else df
    if drop:
        out = out.drop(*drop)
    if dtype == "numeric":
        out = out.select(*[_q(f.name) for f in out.schema.fields
                           if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")])
    elif dtype == "string":
        out = out.select(*[_q(f.name) for f in out.schema.fields if f.dataType.typeName() == "string"])
    if rename:
        out = out.withColumnsRenamed(rename)
    return out


def where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows meeting a comparison, equality, modulo or boolean mask condition."""
    return df.filter(condition)


def derive(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds constant, cast or computed columns."""
    return df.withColumns(columns)


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drops every column that holds a null (one aggregate decides which)."""
    row = df.agg(*[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[_q(c) for i, c in enumerate(df.columns) if row[f"n{i}"] == 0])


def attach(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Puts columns of ``other`` beside ``df`` by key, keeping rows of either side."""
    return df.join(other, key, "full")


def keep_keys(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key also occurs in ``other``."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_semi")


def drop_keys(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in ``other`` (the complement of a split)."""
    return df.join(other.select(key if isinstance(key, str) else list(key)), key, "left_anti")


def combine(df: DataFrame, other: DataFrame, key: str, op: str = "add", fill: float = 0.0) -> DataFrame:
    """Cell-wise ``add`` or ``multiply`` of two tables aligned by key over their common
    columns; a missing cell counts as ``fill``."""
    common = [c for c in df.columns if c in other.columns and c != key]
    a = df.select(key, *[_q(c).alias(f"_a_{c}") for c in common])
    b = other.select(key, *[_q(c).alias(f"_b_{c}") for c in common])
    j = a.join(b, key, "full")
    cells = []
    for c in common:
        x = F.coalesce(F.col(f"_a_{c}"), F.lit(fill))
        y = F.coalesce(F.col(f"_b_{c}"), F.lit(fill))
        cells.append((x + y if op == "add" else x * y).alias(c))
    return j.select(key, *cells)


def lookup(df: DataFrame, col: str, table: DataFrame, key: str, value: str, name: str | None = None,
           default=None) -> DataFrame:
    """Maps ``col`` through a small code table (``key -> value``), with a default.

    The table is a list of codes such as class names or word ids; it is broadcast.
    """
    t = table.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    out = df.join(F.broadcast(t), df[col] == t["_lk"], "left")
    v = F.coalesce(F.col("_lv"), F.lit(default)) if default is not None else F.col("_lv")
    return out.withColumn(name or f"{col}_{value}", v).drop("_lk", "_lv")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The levels of a column."""
    return df.select(col).distinct()


def sort(df: DataFrame, cols: Sequence[str], descending: Sequence[bool] | bool = False, key: str | None = None
         ) -> DataFrame:
    """Ordered output, with ``key`` as the final tie-break for a stable result."""
    desc = [descending] * len(cols) if isinstance(descending, bool) else list(descending)
    order = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(cols, desc)]
    if key:
        order.append(F.col(key).asc())
    return df.orderBy(*order)


def row_index(df: DataFrame, order_by: str, name: str = "_pos", buckets: int = 64) -> DataFrame:
    """0-based global position in ``order_by`` order (distinct values expected),
    computed per range bucket with small offsets rather than one global window."""
    ranged = df.withColumn("_part", range_bucket(df, order_by, buckets))
    return bucketed_rank(ranged, [order_by], "_part", rank_name=name).drop("_part")


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int | None = None) -> DataFrame:
    """Rows ``start <= position < stop`` in ``order_by`` order (head, ranges, ordered cuts)."""
    pos = row_index(df, order_by)
    cond = F.col("_pos") >= start
    if stop is not None:
        cond = cond & (F.col("_pos") < stop)
    return pos.filter(cond).drop("_pos")


def shuffle(df: DataFrame, key: str, seed: int) -> DataFrame:
    """A seeded permutation: rows ordered by ``md5(seed:key)``."""
    return df.withColumn("_h", sampling.seeded_hash(key, seed)).orderBy("_h", key).drop("_h")


def union_tagged(frames: dict[str, DataFrame], tag: str | None = "source") -> DataFrame:
    """Union by column name, optionally with a column naming each row's source."""
    out = None
    for name, df in frames.items():
        part = df.withColumn(tag, F.lit(name)) if tag else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value: str = "value") -> DataFrame:
    """Wide to long."""
    return df.unpivot(list(ids), list(values), variable, value)


def transpose(df: DataFrame, index: str) -> DataFrame:
    """Transpose of a small summary table (rows become columns)."""
    return df.transpose(F.col(index))
