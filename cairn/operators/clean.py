"""Row and column cleaning: missing values, duplicates, ratios, bins, outliers.

Statistics that a filter depends on (means, deviations, quartiles) are computed
in one aggregate and applied as literals, so the filter itself is a narrow
projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.order import exact_quantiles
from cairn.operators.stats import deviation


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def null_columns(cols: Sequence[str]) -> Column:
    """Array of the names of the listed columns that are null, in the given order."""
    return F.filter(F.array(*[F.when(_q(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())


def rows_with_nulls(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Rows with at least one null among ``cols``, with the null column names."""
    return df.select(key, null_columns(cols).alias("null_columns")).filter(F.size("null_columns") > 0)


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)


def duplicate_rows(df: DataFrame, subset: Sequence[str], key: str, first_name: str = "first_key") -> DataFrame:
    """Every row after the first (smallest key) of its group, with the first key.

    The first key per group is a hash aggregate (``min``), joined back on the
    group columns; no window holds a whole group, so a group holding a third
    of the rows is no harder than any other.
    """
    firsts = df.groupBy(*subset).agg(F.min(key).alias(first_name), F.count(F.lit(1)).alias("_n"))
    multi = firsts.filter(F.col("_n") > 1).drop("_n")
    return (
        df.join(multi, [*subset], "inner")
        .filter(F.col(key) != F.col(first_name))
    )


def dedupe(df: DataFrame, subset: Sequence[str], key: str) -> DataFrame:
    """The first row (smallest key) of each group of rows equal on ``subset``."""
    others = [c for c in df.columns if c not in subset]
    first = F.min_by(F.struct(*[_q(c) for c in others]), _q(key)).alias("_first")
    return df.groupBy(*subset).agg(first).select(*subset, "_first.*").select(*df.columns)


def add_ratios(df: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Ratio columns; a zero divisor or a null operand gives null."""
    return df.withColumns({name: F.try_divide(_q(a).cast("double"), _q(b).cast("double"))
                           for name, (a, b) in ratios.items()})


def recode(col: str, mapping: dict) -> Column:
    """Maps values through a small literal table; unmapped values give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _q(col))


def indicator(col: str, threshold: float, inclusive: bool = True) -> Column:
    """0/1 flag of ``col >= threshold`` (or ``>``); null stays null."""
    c = _q(col)
    return (c >= F.lit(threshold) if inclusive else c > F.lit(threshold)).cast("int")


def cut(col: str, edges: Sequence[float], labels: Sequence[int] | None = None) -> Column:
    """Right-closed bins ``(a, b]``; values outside every bin, and nulls, give null."""
    labels = list(labels) if labels is not None else list(range(1, len(edges)))
    c = _q(col)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = c > F.lit(float(lo))
        if hi != float("inf"):
            cond = cond & (c <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    return expr


def quantile_classes(df: DataFrame, col: str, lo: float = 0.25, hi: float = 0.75, name: str = "class") -> DataFrame:
    """``low`` below the ``lo`` quantile, ``high`` above ``hi``, otherwise ``medium``."""
    q = exact_quantiles(df, [col], [lo, hi])[col]
    c = _q(col)
    return df.withColumn(name, F.when(c < F.lit(q[0]), "low").when(c > F.lit(q[1]), "high").otherwise("medium"))


def zscore_cells(df: DataFrame, key: str, cols: Sequence[str], threshold: float = 2.5) -> DataFrame:
    """``(key, column, value, z)`` for cells with ``|z| > threshold`` (population deviation)."""
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[deviation(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    cells = []
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if s is None or s == 0:
            continue
        z = (_q(c).cast("double") - F.lit(m)) / F.lit(s)
        cells.append(F.struct(F.lit(c).alias("column"), _q(c).cast("double").alias("value"), z.alias("z")))
    if not cells:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column string, value double, z double")
    return df.select(key, F.inline(F.array(*cells))).filter(F.abs(F.col("z")) > F.lit(threshold))


def zscore_filter(df: DataFrame, cols: Sequence[str], threshold: float = 2.5) -> DataFrame:
    """Rows with no cell beyond ``threshold`` deviations (null cells pass)."""
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[deviation(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    keep = F.lit(True)
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if s:
            z = F.abs((_q(c) - F.lit(m)) / F.lit(s))
            keep = keep & F.coalesce(z <= F.lit(threshold), F.lit(True))
    return df.filter(keep)


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple[float, float]]:
    """``[Q1 - k IQR, Q3 + k IQR]`` per column from interpolated quartiles."""
    out = {}
    for c, (q1, q3) in exact_quantiles(df, cols, [0.25, 0.75]).items():
        if q1 is None:
            raise ValueError(f"column {c} holds no values")
        iqr = q3 - q1
        out[c] = (q1 - k * iqr, q3 + k * iqr)
    return out


def fence_violations(df: DataFrame, key: str, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """``(key, column, value, lower, upper)`` for every cell outside the fences of its column; nulls are inside."""
    cells = F.array(*[F.when((_q(c) < F.lit(lower)) | (_q(c) > F.lit(upper)), F.struct(
        F.lit(c).alias("column"), _q(c).cast("double").alias("value"), F.lit(lower).alias("lower"), F.lit(upper).alias("upper")))
        for c, (lower, upper) in iqr_fences(df, cols, k).items()])
    return df.select(key, F.inline(F.array_compact(cells)))


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5, fail_if_empty: bool = True) -> DataFrame:
    """Rows whose every listed column lies inside its fences (ends included).

    Fences come once from the unfiltered table. An empty result is an error.
    """
    fences = iqr_fences(df, cols, k)
    keep = F.lit(True)
    for c, (lo, hi) in fences.items():
        keep = keep & _q(c).between(F.lit(lo), F.lit(hi))
    kept = df.filter(keep)
    if fail_if_empty and kept.isEmpty():
        raise ValueError("no row lies inside the IQR fences of every column")
    return kept


def split_by_class(df: DataFrame, label: str, classes: Sequence[int], tasks: tuple[str, str] = ("b", "a")) -> DataFrame:
    """Tag rows with task ``tasks[0]`` when the label is in ``classes``, else
    ``tasks[1]``; renumber labels 0.. by ascending original label within a task."""
    tagged = df.withColumn("task", F.when(_q(label).isin(*classes), F.lit(tasks[0])).otherwise(F.lit(tasks[1])))
    levels = tagged.select("task", label).distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("task").orderBy(label)
    # One row per (task, label level): bounded by the label set.
    codes = levels.withColumn("_new", (F.row_number().over(w) - 1).cast("int"))
    return tagged.join(F.broadcast(codes), ["task", label])
