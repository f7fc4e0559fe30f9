"""Scalar column helpers where Spark's built-ins differ from the usual
arithmetic, array and activation conventions; everything stays a JVM-side
expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ strings

def find(s, sub: str) -> Column:
    """0-based position of ``sub`` in ``s``, -1 when absent."""
    return F.instr(_c(s), sub) - 1


def repeat(s, n: int) -> Column:
    return F.repeat(_c(s), n)


# --------------------------------------------------------------------- math

def floor_div(a, b) -> Column:
    """Floor division (rounds towards minus infinity); null for a zero divisor."""
    return F.floor(F.try_divide(_c(a), _c(b)))


def py_mod(a, b) -> Column:
    """Remainder with the sign of the divisor (``a - b * floor(a / b)``); null for 0."""
    return _c(a) - _c(b) * floor_div(a, b)


def safe_log(x) -> Column:
    """Natural log; null (not an error or NaN) for non-positive input."""
    return F.when(_c(x) > 0, F.log(_c(x)))


def is_finite(x) -> Column:
    return ~F.isnan(_c(x)) & (F.abs(_c(x)) != F.lit(float("inf")))


# -------------------------------------------------------------- activations

def activation(x, kind: str, alpha: float = 0.01) -> Column:
    """Sigmoid, tanh, step, relu, leaky_relu, elu or selu of a column."""
    x = _c(x)
    if kind == "sigmoid":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    if kind == "tanh":
        return F.tanh(x)
    if kind == "step":
        return F.when(x >= 0, F.lit(1.0)).otherwise(F.lit(0.0))
    if kind == "relu":
        return F.greatest(x, F.lit(0.0))
    if kind == "leaky_relu":
        return F.when(x >= 0, x).otherwise(F.lit(alpha) * x)
    if kind == "elu":
        return F.when(x >= 0, x).otherwise(F.lit(1.0) * (F.exp(x) - 1))
    if kind == "selu":
        # SELU constants (self-normalizing networks)
        lam, a = 1.0507009873554805, 1.6732632423543772
        return F.lit(lam) * F.when(x >= 0, x).otherwise(F.lit(a) * (F.exp(x) - 1))
    raise ValueError(f"unknown activation {kind!r}")


# --------------------------------------------------------------- row stats

def row_min(cols: Sequence[str]) -> Column:
    return F.least(*[_c(c) for c in cols])


def row_max(cols: Sequence[str]) -> Column:
    return F.greatest(*[_c(c) for c in cols])


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of the non-null values across the columns of a row."""
    arr = F.filter(F.array(*[_c(c).cast("double") for c in cols]), lambda v: v.isNotNull())
    return F.try_divide(F.aggregate(arr, F.lit(0.0), lambda s, v: s + v), F.size(arr).cast("double"))


def row_range(cols: Sequence[str]) -> Column:
    return row_max(cols) - row_min(cols)


# ------------------------------------------------------------------- arrays

def array_sum(a) -> Column:
    return F.aggregate(_c(a), F.lit(0.0), lambda s, v: s + v)


def dot(a, b) -> Column:
    return array_sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def elementwise(a, b, op: str = "add") -> Column:
    fn = {"add": lambda x, y: x + y, "sub": lambda x, y: x - y, "mul": lambda x, y: x * y,
          "div": lambda x, y: F.try_divide(x, y)}[op]
    return F.zip_with(_c(a), _c(b), fn)


def argmax(a) -> Column:
    """0-based position of the first largest element."""
    return F.array_position(_c(a), F.array_max(_c(a))) - 1


def drop_missing(a) -> Column:
    return F.filter(_c(a), lambda v: v.isNotNull() & ~F.isnan(v))


# --------------------------------------------------------------- maps/structs

def map_of(keys: Sequence, values: Sequence) -> Column:
    return F.map_from_arrays(F.lit(list(keys)), F.lit(list(values)))


def map_get(m, key) -> Column:
    """Value for ``key`` or null when absent."""
    return F.try_element_at(_c(m), F.lit(key) if not isinstance(key, Column) else key)


def sorted_entries(m) -> Column:
    return F.array_sort(F.map_entries(_c(m)))
