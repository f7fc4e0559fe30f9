"""Grouped statistics and table profiles.

Every operator here is one hash aggregate with partial and final phases: the map
side reduces each partition to one row per group before the exchange, so a hot
group (one key holding a third of the rows) costs no more than a cold one.
Results that describe many columns are computed as one wide aggregate and then
reshaped with ``inline``, which keeps a single scan of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.order import exact_quantiles


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# ---------------------------------------------------------------- group stats

def group_range(df: DataFrame, by: str | Sequence[str], col: str, name: str = "range") -> DataFrame:
    """``max - min`` of ``col`` per group (0 when all values are equal)."""
    return df.groupBy(by).agg((F.max(col) - F.min(col)).alias(name))


def group_min(df: DataFrame, by: str | Sequence[str], col: str, name: str = "min") -> DataFrame:
    return df.groupBy(by).agg(F.min(col).alias(name))


def group_mean_var(df: DataFrame, by: str | Sequence[str], col: str, prefix: str = "") -> DataFrame:
    """Count, mean and population variance per group (variance 0 for one row)."""
    return df.groupBy(by).agg(
        F.count(col).alias("n"),
        F.avg(col).alias(f"{prefix}mean"),
        F.var_pop(col).alias(f"{prefix}var"),
    )


def deviation(x: Column) -> Column:
    """Population deviation, exactly 0 for a constant column whatever rounding the partial sums leave."""
    return F.when(F.min(x) == F.max(x), F.lit(0.0)).otherwise(F.stddev_pop(x))


def guarded_corr(a: Column, b: Column) -> Column:
    """Population covariance over the product of population deviations; a constant
    column correlates 0."""
    sa, sb = deviation(a), deviation(b)
    return F.when((sa == 0) | (sb == 0), F.lit(0.0)).otherwise(F.covar_pop(a, b) / (sa * sb))


def group_corr_matrix(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix per group on complete rows, long form ``(by, a, b, n, r)``.

    Diagonal is exactly 1 and the matrix is symmetric by construction: each
    unordered pair is aggregated once and emitted twice.
    """
    complete = df.dropna(subset=list(cols))
    aggs = [F.count(F.lit(1)).alias("n")]
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i < j:
                aggs.append(guarded_corr(_q(a), _q(b)).alias(f"r_{i}_{j}"))
                pairs.append((i, j))
    wide = complete.groupBy(by).agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.lit(1.0)
            else:
                r = F.col(f"r_{min(i, j)}_{max(i, j)}")
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return wide.select(by, "n", F.inline(F.array(*cells))).select(by, "a", "b", "n", "r")


# -------------------------------------------------------------- whole-table

def profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, null and non-null counts, and the row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(_q(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"),
            F.col(f"_nn{i}").alias("non_nulls"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*cells)))


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max per column.

    Quartile p is the linear interpolation at position p(n-1) of the sorted
    values (Spark's exact ``percentile``). ``approx=True`` uses a mergeable
    sketch instead, for columns with very many distinct values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        if approx:
            qs = F.percentile_approx(x, [0.25, 0.5, 0.75], 10000)
        else:
            qs = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), qs.alias(f"q{i}"), F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") > 1, F.col(f"s{i}")).alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.get(F.col(f"q{i}"), 0).alias("q1"),
            F.get(F.col(f"q{i}"), 1).alias("median"),
            F.get(F.col(f"q{i}"), 2).alias("q3"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*cells))).filter(F.col("count") > 0)


def _unpivot(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    cells = [F.struct(F.lit(c).alias("column"), _q(c).cast(value_type).alias("value")) for c in cols]
    return df.select(F.inline(F.array(*cells)))


def value_counts(df: DataFrame, cols: Sequence[str], value_type: str = "int") -> DataFrame:
    """Count and share of each non-null value per column: ``(column, value, count, share)``."""
    counts = (
        _unpivot(df, cols, value_type).filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("column").agg(F.sum("count").alias("_total"))
    return (
        counts.join(F.broadcast(totals), "column")
        .select("column", "value", "count", (F.col("count") / F.col("_total")).alias("share"))
    )


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties: smallest) and its frequency."""
    counts = (
        _unpivot(df, cols, "string").filter(F.col("value").isNotNull())
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("freq"))
    )
    best = F.min_by(F.struct("value", "freq"), F.struct((-F.col("freq")).alias("nf"), F.col("value")))
    return counts.groupBy("column").agg(
        F.sum("freq").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        best.alias("_best"),
    ).select("column", "count", "unique", F.col("_best.value").alias("top"), F.col("_best.freq").alias("freq"))


def group_means(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group, long form ``(by, column, mean)``."""
    wide = df.groupBy(by).agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)])
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean")) for i, c in enumerate(cols)]
    return wide.select(by, F.inline(F.array(*cells)))


def column_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sum, extremes, range, population deviation and count of negatives per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c)
        aggs += [F.sum(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.stddev_pop(x).alias(f"sd{i}"), F.count_if(x < 0).alias(f"neg{i}")]
    wide = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"s{i}").cast("double").alias("sum"),
            F.col(f"lo{i}").cast("double").alias("min"), F.col(f"hi{i}").cast("double").alias("max"),
            (F.col(f"hi{i}") - F.col(f"lo{i}")).cast("double").alias("range"),
            F.col(f"sd{i}").alias("std_pop"), F.col(f"neg{i}").alias("negatives"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*cells)))


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], approx: bool = False,
              accuracy: int = 10000) -> DataFrame:
    """Percentiles per column, long form ``(column, prob, value)``: interpolated, or from a sketch with ``approx``."""
    if not approx:
        rows = [(c, float(p), v) for c, values in exact_quantiles(df, cols, probs).items() for p, v in zip(probs, values)]
        return df.sparkSession.createDataFrame(rows, "column string, prob double, value double")
    wide = df.agg(*[F.percentile_approx(_q(c).cast("double"), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    cells = [
        F.struct(F.lit(c).alias("column"), F.lit(float(p)).alias("prob"), F.get(F.col(f"q{i}"), k).alias("value"))
        for i, c in enumerate(cols) for k, p in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*cells)))


def group_quantiles(df: DataFrame, by: str, col: str, probs: Sequence[float],
                    accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per group from mergeable sketches: ``(by, prob, value)``.

    The rank error is at most ``n / accuracy`` per group; the sketch merges
    across partitions, so a hot group never gathers its raw values in one task.
    """
    wide = df.groupBy(by).agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    cells = [F.struct(F.lit(float(p)).alias("prob"), F.get(F.col("_q"), k).alias("value"))
             for k, p in enumerate(probs)]
    return wide.select(by, F.inline(F.array(*cells)))


def pairwise_corr(a: Column, b: Column) -> Column:
    """Pearson r on rows where both are present; null when a deviation is 0."""
    both = a.isNotNull() & b.isNotNull()
    aa = F.when(both, a)
    bb = F.when(both, b)
    sa, sb = deviation(aa), deviation(bb)
    return F.when((sa > 0) & (sb > 0), F.covar_pop(aa, bb) / (sa * sb))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix on pairwise-complete rows, long form ``(a, b, r)``.

    Cross-product sums per partition (:func:`pairwise_sums`) keep the aggregate to a
    few numbers per pair of columns; ``r`` is null where a deviation is 0.
    """
    import math
    m = corr_matrix_local(df, cols)
    rows = [(a, b, None if math.isnan(m[i, j]) else float(m[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def pairwise_sums(df: DataFrame, cols: Sequence[str]):
    """Cross-product sums for pairwise-complete statistics of many columns.

    Each partition reduces its rows to four d x d matrices with NumPy (pair
    counts, sums and sums of squares of a over rows where b is present, and
    sums of a*b); the matrices are summed cell by cell with a partial
    aggregate. Values are shifted by the column's smallest value first: the sums of
    a constant column are then exactly 0. Returns ``(n, sa, saa, sab)`` as NumPy arrays.
    """
    import numpy as np
    import pandas as pd

    cols = list(cols)
    d = len(cols)
    lowest = df.agg(*[F.min(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    shift = np.array([lowest[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    names = [f"c{i}" for i in range(d)]

    def part(batches):
        acc = np.zeros((4, d, d))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan) - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(float)
            acc[0] += mf.T @ mf
            acc[1] += x0.T @ mf
            acc[2] += (x0 * x0).T @ mf
            acc[3] += x0.T @ x0
        yield pd.DataFrame({"cell": np.arange(4 * d * d, dtype=np.int32), "v": acc.ravel()})

    data = df.select(*[_q(c).cast("double").alias(n) for c, n in zip(cols, names)])
    sums = data.mapInPandas(part, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(4 * d * d)
    for r in sums:
        flat[r["cell"]] = r["v"]
    n, sa, saa, sab = flat.reshape(4, d, d)
    return n, sa, saa, sab


def corr_matrix_local(df: DataFrame, cols: Sequence[str]):
    """Pearson matrix on pairwise-complete rows as a d x d NumPy array
    (model-sized, on the driver); NaN where a deviation is 0."""
    import numpy as np

    n, sa, saa, sab = pairwise_sums(df, cols)
    sb = sa.T
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = n * sab - sa * sb
        # A column may be constant on the rows it shares with another: what is left is rounding.
        va = np.where(n * saa - sa * sa > 1e-13 * n * saa, n * saa - sa * sa, 0.0)
        vb = va.T
        r = cov / np.sqrt(va * vb)
    r[~((va > 0) & (vb > 0))] = np.nan
    np.fill_diagonal(r, np.where(np.diag(va) > 0, 1.0, np.nan))
    return r


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each column with the target, ranked (1 = largest, ties by name)."""
    wide = df.agg(*[pairwise_corr(_q(c).cast("double"), _q(target).cast("double")).alias(f"r{i}")
                    for i, c in enumerate(cols)])
    cells = [F.struct(F.lit(c).alias("feature"), F.col(f"r{i}").alias("r")) for i, c in enumerate(cols)]
    long = wide.select(F.inline(F.array(*cells)))
    # d rows: a global window over them is model-sized.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def corr_with_counts(df: DataFrame, cols: Sequence[str], target: str) -> list[tuple[str, int, float | None]]:
    """``(feature, n, r)`` per feature on pairwise-complete rows, collected (d rows)."""
    aggs = []
    for i, c in enumerate(cols):
        x, y = _q(c).cast("double"), _q(target).cast("double")
        aggs.append(F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}"))
        aggs.append(pairwise_corr(x, y).alias(f"r{i}"))
    row = df.agg(*aggs).first()
    return [(c, int(row[f"n{i}"]), row[f"r{i}"]) for i, c in enumerate(cols)]


def trend_lines(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """One simple least-squares line of the target on each column."""
    aggs = []
    for i, c in enumerate(cols):
        x, y = _q(c).cast("double"), _q(target).cast("double")
        aggs += [F.regr_slope(y, x).alias(f"s{i}"), F.regr_intercept(y, x).alias(f"i{i}"),
                 pairwise_corr(x, y).alias(f"r{i}")]
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("feature"), F.col(f"s{i}").alias("slope"),
                 F.col(f"i{i}").alias("intercept"), (F.col(f"r{i}") * F.col(f"r{i}")).alias("r2"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*cells)))


def gram_matrix(df: DataFrame, cols: Sequence[str], constant: str | None = "one") -> DataFrame:
    """``sum(a * b)`` for every ordered pair of columns (``constant`` adds a column of 1s)."""
    names = ([constant] if constant else []) + list(cols)
    exprs = {n: (F.lit(1.0) if n == constant else _q(n).cast("double")) for n in names}
    aggs = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if i <= j:
                aggs.append(F.sum(exprs[a] * exprs[b]).alias(f"g_{i}_{j}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"g_{min(i, j)}_{max(i, j)}").alias("value"))
        for i, a in enumerate(names) for j, b in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*cells)))


# ---------------------------------------------------------------- histograms

def _bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(_q(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(_q(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width bin of ``x`` over ``[lo, hi]``; left-closed, last bin closed.

    Computed as ``floor((x - lo) * bins / (hi - lo)) + 1`` so that integer-valued
    data lands exactly on its edges.
    """
    if hi == lo:
        return F.lit(1)
    raw = F.floor((x - F.lit(float(lo))) * F.lit(float(bins)) / F.lit(float(hi - lo))) + 1
    return F.least(raw, F.lit(bins)).cast("int")


def _bin_by_edges(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``x`` by the rounded edges ``lo + k * width``: the division alone can be one bin off."""
    guess = bin_index(x, lo, hi, bins)
    if hi == lo:
        return guess
    width = (hi - lo) / bins
    return (F.when(x < F.lit(lo) + (guess - 1) * F.lit(width), guess - 1)
            .when((guess < bins) & (x >= F.lit(lo) + guess * F.lit(width)), guess + 1).otherwise(guess))


def histogram(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """Equal-width counts per column over ``[min, max]``: ``(column, bin, lo, hi, count)``.

    A bin holds the values in ``[lo, hi)`` as listed, the last one also the maximum.
    Empty bins are listed with count 0; a constant column gives one bin with
    ``lo = hi = min``. Bounds are one aggregate; counting is one more.
    """
    spark = df.sparkSession
    bounds = _bounds(df, cols)
    cells = []
    grid = []
    for c in cols:
        lo, hi = bounds[c]
        if lo is None:
            continue
        cells.append(F.struct(F.lit(c).alias("column"), _bin_by_edges(_q(c).cast("double"), float(lo), float(hi), bins).alias("bin"),
                              _q(c).isNotNull().alias("_present")))
        nb = 1 if hi == lo else bins
        lo, hi = float(lo), float(hi)
        width = (hi - lo) / bins
        for b in range(1, nb + 1):
            if hi == lo:
                grid.append((c, b, lo, hi))
            else:
                grid.append((c, b, lo + (b - 1) * width, hi if b == bins else lo + b * width))
    if not cells:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, count bigint")
    counts = (
        df.select(F.inline(F.array(*cells))).filter("_present")
        .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    )
    edges = spark.createDataFrame(grid, "column string, bin int, lo double, hi double")
    return (
        edges.join(counts, ["column", "bin"], "left")
        .select("column", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def density_grid(df: DataFrame, x: str, y: str, bins: int, value: str) -> DataFrame:
    """Counts and mean ``value`` per non-empty 2-D equal-width cell."""
    b = _bounds(df, [x, y])
    (xlo, xhi), (ylo, yhi) = b[x], b[y]
    if xlo is None or ylo is None:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, n bigint, mean_value double")
    return (
        df.select(bin_index(_q(x), xlo, xhi, bins).alias("x_bin"), bin_index(_q(y), ylo, yhi, bins).alias("y_bin"),
                  _q(value).alias("_v"))
        .groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean_value"))
    )


def box_stats(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles and whiskers per column: the most extreme values within
    ``k * IQR`` of the quartiles, and the count of points outside them."""
    q = quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column").agg(
        F.map_from_entries(F.collect_list(F.struct("prob", "value"))).alias("m")).collect()
    fences = {r["column"]: (r["m"][0.25], r["m"][0.5], r["m"][0.75]) for r in q}
    aggs = []
    for i, c in enumerate(cols):
        q1, _, q3 = fences[c]
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        x = _q(c).cast("double")
        aggs += [F.min(F.when(x >= lo, x)).alias(f"wl{i}"), F.max(F.when(x <= hi, x)).alias(f"wh{i}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"o{i}")]
    row = df.agg(*aggs).first()
    rows = [(c, *fences[c], row[f"wl{i}"], row[f"wh{i}"], int(row[f"o{i}"])) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "column string, q1 double, median double, q3 double, "
                                                 "whisker_low double, whisker_high double, outliers bigint")
