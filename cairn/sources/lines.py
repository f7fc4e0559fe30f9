"""Raw comma-separated observation lines: pick fields by position, validate.

Each line is split once on commas (empty trailing fields kept), fields are read
by 0-based position, and numeric fields must be plain decimals. Everything is a
column expression, so the scan stays inside whole-stage code generation and the
filter runs before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.parsing import month_key, plain_number

# 0-based positions of the hourly observation fields.
STATION = 0
DATE = 1
DRY_BULB = 8
DEW_POINT = 9
HUMIDITY = 11
WIND_SPEED = 12

MIN_FIELDS = 13


def split_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.split(F.col(line_col), ",", -1).alias("_fields"))


def parse_fields(lines: DataFrame, numbers: dict[str, int], text: dict[str, int] | None = None,
                 line_col: str = "line", min_fields: int = MIN_FIELDS,
                 keep: tuple[str, ...] = (), require_all: bool = True) -> DataFrame:
    """Typed columns from positional fields of usable lines.

    ``numbers`` maps output names to positions of numeric fields; ``text`` maps
    names to positions kept as written. A line is usable when it has at least
    ``min_fields`` fields and every requested number parses (with
    ``require_all=False`` a line is kept when any number parses). Headers fail
    the number test and drop out.
    """
    text = text or {}
    f = split_fields(lines, line_col, keep)
    cols = [F.col(k) for k in keep]
    cols += [F.get("_fields", i).alias(n) for n, i in text.items()]
    cols += [plain_number(F.get("_fields", i)).alias(n) for n, i in numbers.items()]
    parsed = f.filter(F.size("_fields") >= min_fields).select(*cols)
    if numbers:
        checks = [F.col(n).isNotNull() for n in numbers]
        cond = checks[0]
        for c in checks[1:]:
            cond = (cond & c) if require_all else (cond | c)
        parsed = parsed.filter(cond)
    return parsed


def observations(lines: DataFrame, numbers: dict[str, int], with_station: bool = False,
                 require_all: bool = True) -> DataFrame:
    """Usable hourly observations with ``day`` and ``month`` keys."""
    text = {"day": DATE}
    if with_station:
        text = {"station": STATION, **text}
    obs = parse_fields(lines, numbers, text=text, require_all=require_all)
    return obs.withColumn("month", month_key("day"))


def classify_lines(lines: DataFrame, numeric_positions: list[int], line_col: str = "line",
                   min_fields: int = MIN_FIELDS, keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Each line with one ``reason``: ``short``, ``bad_value`` or ``ok``."""
    f = split_fields(lines, line_col, keep + (line_col,))
    bad = F.lit(False)
    for i in numeric_positions:
        bad = bad | plain_number(F.get("_fields", i)).isNull()
    reason = (
        F.when(F.size("_fields") < min_fields, F.lit("short"))
        .when(bad, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return f.select(*keep, line_col, "_fields", reason.alias("reason"))
