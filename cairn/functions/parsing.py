"""Column helpers for text fields that hold numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction. Rejects `nan`, `5d`,
# `M`, `-`, empty strings and exponents.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_number(c: Column | str) -> Column:
    """The field as a double when, trimmed of spaces, it is a plain decimal; else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def is_plain_number(c: Column | str) -> Column:
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(t.rlike(PLAIN_NUMBER), F.lit(False))


def day_key(c: Column | str) -> Column:
    """``YYYYMMDD`` text key of a date or timestamp column."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyyMMdd")


def month_key(c: Column | str) -> Column:
    """``YYYYMM``: the first six characters of a ``YYYYMMDD`` key."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, 6)
