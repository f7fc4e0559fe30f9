"""Feature engineering and selection with fitted state.

Fitted state (medians, means, deviations, level lists, correlation matrices) is
model-sized: a number or a short list per column. It is computed by one
aggregate over the training rows and applied to any table as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.order import exact_quantiles
from cairn.operators.stats import deviation


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


@dataclass
class ColumnStats:
    values: dict[str, float | None]

    def fill(self, df: DataFrame) -> DataFrame:
        return df.fillna({c: v for c, v in self.values.items() if v is not None})


def fit_medians(df: DataFrame, cols: Sequence[str]) -> ColumnStats:
    """Exact medians of the non-null values (mean of the two middle values)."""
    return ColumnStats({c: middle for c, (middle,) in exact_quantiles(df, cols, [0.5]).items()})


def fit_means(df: DataFrame, cols: Sequence[str]) -> ColumnStats:
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return ColumnStats({c: row[f"m{i}"] for i, c in enumerate(cols)})


def impute(df: DataFrame, cols: Sequence[str], stats: ColumnStats) -> DataFrame:
    return df.withColumns({c: F.coalesce(_q(c).cast("double"), F.lit(stats.values[c])) for c in cols
                           if stats.values.get(c) is not None})


@dataclass
class Scaler:
    mean: dict[str, float]
    std: dict[str, float]

    def columns(self, prefix: str = "", cols: Sequence[str] | None = None) -> list[Column]:
        out = []
        for c in cols or list(self.mean):
            m, s = self.mean[c], self.std[c]
            if m is None:
                out.append(F.lit(None).cast("double").alias(prefix + c))
            elif not s:
                out.append(F.when(_q(c).isNotNull(), F.lit(0.0)).alias(prefix + c))
            else:
                out.append(((_q(c) - F.lit(m)) / F.lit(s)).alias(prefix + c))
        return out

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        cols = list(cols or self.mean)
        rest = [_q(c) for c in df.columns if c not in cols]
        return df.select(*rest, *self.columns("", cols))


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Mean and population deviation per column; a constant column scales to 0."""
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[deviation(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return Scaler({c: row[f"m{i}"] for i, c in enumerate(cols)}, {c: row[f"s{i}"] for i, c in enumerate(cols)})


def fit_range(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def rescale(c: Column, lo: float, hi: float, new_lo: float = -1.0, new_hi: float = 1.0) -> Column:
    """Min-max rescaling to ``[new_lo, new_hi]``; a constant column maps to the midpoint."""
    if hi == lo:
        return F.lit((new_lo + new_hi) / 2.0)
    return F.lit(new_hi - new_lo) * (c - F.lit(lo)) / F.lit(hi - lo) + F.lit(new_lo)


def levels(df: DataFrame, col: str) -> list:
    """Distinct non-null values in code-point order (a category list: small by nature)."""
    return [r[0] for r in df.select(col).filter(_q(col).isNotNull()).distinct().orderBy(col).collect()]


def ordinal_code(col: str, lv: Sequence) -> Column:
    """0-based position of the value in the level list; null when absent or null."""
    pairs = []
    for i, v in enumerate(lv):
        pairs += [F.lit(v), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _q(col)).cast("int") if lv else F.lit(None).cast("int")


def one_hot_array(col: str, lv: Sequence) -> Column:
    """0/1 array with one entry per level; null input gives a null array."""
    return F.when(_q(col).isNotNull(), F.array(*[(_q(col) == F.lit(v)).cast("int") for v in lv]))


def one_hot_columns(col: str, lv: Sequence, drop_first: bool = False, prefix: str | None = None) -> list[Column]:
    prefix = prefix if prefix is not None else f"{col}_"
    use = lv[1:] if drop_first else lv
    return [F.coalesce((_q(col) == F.lit(v)).cast("double"), F.lit(0.0)).alias(f"{prefix}{v}") for v in use]


def polynomial_columns(cols: Sequence[str], degree: int) -> list[Column]:
    """All monomials of the columns up to ``degree`` (no constant), named ``a^2``, ``a*b``."""
    from itertools import combinations_with_replacement
    out = []
    for d in range(1, degree + 1):
        for combo in combinations_with_replacement(cols, d):
            expr = _q(combo[0]).cast("double")
            for c in combo[1:]:
                expr = expr * _q(c)
            if len(set(combo)) == 1 and d > 1:
                name = f"{combo[0]}^{d}"
            else:
                name = "*".join(combo)
            out.append(expr.alias(name))
    return out


def prune_correlated(corr: np.ndarray, cols: Sequence[str], hi: float = 0.88, lo: float = -0.12,
                     keep: Sequence[str] = ()) -> list[tuple[str, str, float]]:
    """Drop column j when some earlier column i (dropped or not) has r > hi or r < lo.

    Returns ``(dropped, because, r)`` with ``because`` the first such earlier column.
    """
    out = []
    for j, cj in enumerate(cols):
        if cj in keep:
            continue
        for i in range(j):
            r = corr[i, j]
            if r is not None and not np.isnan(r) and (r > hi or r < lo):
                out.append((cj, cols[i], float(r)))
                break
    return out


def find_correlation(corr: np.ndarray, cols: Sequence[str], cutoff: float) -> list[str]:
    """Greedy removal so that no remaining pair has absolute correlation above ``cutoff``.

    Columns are visited in descending order of their mean absolute correlation
    (diagonal excluded; ties by name). For each pair ``i < j`` still present with
    ``A > cutoff``: drop ``i`` if its row mean exceeds the mean of the matrix
    without row ``j``, else drop ``j``; the dropped row and column are blanked.
    """
    a = np.abs(np.array(corr, dtype=float))
    np.fill_diagonal(a, np.nan)
    d = len(cols)
    means = np.nanmean(a, axis=1)
    order = sorted(range(d), key=lambda k: (-means[k], cols[k]))
    a = a[np.ix_(order, order)]
    names = [cols[k] for k in order]
    present = np.ones(d, dtype=bool)
    dropped = []
    for i in range(d):
        for j in range(i + 1, d):
            if not (present[i] and present[j]):
                continue
            if a[i, j] > cutoff:
                mean_i = np.nanmean(a[i])
                without_j = np.delete(a, j, axis=0)
                mean_rest = np.nanmean(without_j)
                victim = i if mean_i > mean_rest else j
                dropped.append(names[victim])
                present[victim] = False
                a[victim, :] = np.nan
                a[:, victim] = np.nan
        # A dropped row i ends its scan: later pairs involve absent columns.
    return dropped


def select_by_importance(scores: DataFrame, frac: float = 0.01, feature: str = "feature",
                         score: str = "importance") -> list[str]:
    """Features whose score is at least ``frac`` of the top score (a model-sized list)."""
    top = scores.agg(F.max(F.abs(score))).first()[0] or 0.0
    keep = scores.filter(F.abs(F.col(score)) >= F.lit(frac * top)).filter(F.col(score) != 0)
    return [r[0] for r in keep.select(feature).orderBy(F.col(score).desc(), feature).collect()]
