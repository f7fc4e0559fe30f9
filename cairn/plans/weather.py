"""Jobs over raw hourly weather observation lines (table ``weather_lines``).

Each job parses the positional fields it needs, skips short and unparsable
lines (headers included), and aggregates by day or month with one exchange.
Stations are pooled and repeated lines count each time; a line filed in a later
month's file still counts under its own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.parsing import month_key
from cairn.operators import stats
from cairn.operators.windows import lag_matrix
from cairn.sources import lines as L
from cairn.sources.files import read_table, write_table


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_lines").select("file_name", "line")


def daily_wind_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest minus smallest wind speed of each day, all stations pooled."""
    obs = L.observations(load_lines(spark, data_dir), {"wind_speed": L.WIND_SPEED})
    return stats.group_range(obs, "day", "wind_speed", "wind_range")


def daily_min_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest relative humidity of each day."""
    obs = L.observations(load_lines(spark, data_dir), {"humidity": L.HUMIDITY})
    return stats.group_min(obs, "day", "humidity", "min_humidity")


def daily_dew_point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count, mean and population variance of dew point."""
    obs = L.observations(load_lines(spark, data_dir), {"dew": L.DEW_POINT})
    return stats.group_mean_var(obs, "day", "dew", prefix="dew_")


CORRELATED = {"humidity": L.HUMIDITY, "wind_speed": L.WIND_SPEED, "dry_bulb": L.DRY_BULB}


def monthly_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly Pearson matrix of humidity, wind speed and dry bulb, nine rows per month.

    Only lines with all three values count. A zero deviation is replaced by 1,
    so a constant column correlates 0 with the others; the diagonal is 1.
    """
    obs = L.observations(load_lines(spark, data_dir), CORRELATED)
    return stats.group_corr_matrix(obs, "month", list(CORRELATED))


QUARANTINE_FIELDS = [L.DRY_BULB, L.DEW_POINT, L.HUMIDITY, L.WIND_SPEED]


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its reason: ``short``, ``bad_value`` or ``ok``."""
    return L.classify_lines(load_lines(spark, data_dir), QUARANTINE_FIELDS)


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good and rejected line counts per file and reason."""
    return (
        classified_lines(spark, data_dir)
        .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    )


def _typed(classified: DataFrame) -> DataFrame:
    return classified.filter("reason = 'ok'").select(
        "file_name",
        F.get("_fields", L.STATION).alias("station"),
        F.get("_fields", L.DATE).alias("day"),
        *[L.plain_number(F.get("_fields", i)).alias(n) for n, i in
          {"dry_bulb": L.DRY_BULB, "dew_point": L.DEW_POINT, "humidity": L.HUMIDITY,
           "wind_speed": L.WIND_SPEED}.items()],
    )


def usable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that pass validation, as typed columns (station, day and the four readings)."""
    return _typed(classified_lines(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Rejected lines with their reason, and usable lines as typed columns."""
    classified = classified_lines(spark, data_dir)
    write_table(classified.filter("reason <> 'ok'").select("file_name", "reason", "line"),
                f"{out_dir}/rejected", "parquet")
    write_table(_typed(classified), f"{out_dir}/usable", "parquet")


def monthly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate dry-bulb quartiles per month (rank error well under 1% of n)."""
    obs = L.observations(load_lines(spark, data_dir), {"dry_bulb": L.DRY_BULB})
    return stats.group_quantiles(obs, "month", "dry_bulb", [0.25, 0.5, 0.75])


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's mean dry bulb as known after every file that brought lines of it, in order of file names.

    Lines are counted and summed per month and file first, so the running totals pass over one row for each.
    """
    obs = L.parse_fields(load_lines(spark, data_dir), {"dry_bulb": L.DRY_BULB}, text={"day": L.DATE}, keep=("file_name",))
    parts = obs.groupBy(month_key("day").alias("month"), "file_name").agg(
        F.count(F.lit(1)).alias("lines_added"), F.sum("dry_bulb").alias("_sum"))
    by_file = Window.partitionBy("month").orderBy("file_name")
    so_far = by_file.rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.withColumn("lines_total", F.sum("lines_added").over(so_far)).withColumn(
        "mean_temperature", F.sum("_sum").over(so_far) / F.col("lines_total"))
    return totals.select("month", "file_name", "lines_added", "lines_total", "mean_temperature",
                         F.lag("mean_temperature").over(by_file).alias("previous_mean"))


def station_lag_matrix(spark: SparkSession, data_dir: str, lags: int = 10) -> DataFrame:
    """Daily mean dry bulb per station as ten-lag forecasting rows."""
    obs = L.observations(load_lines(spark, data_dir), {"dry_bulb": L.DRY_BULB}, with_station=True)
    daily = obs.groupBy("station", "day").agg(F.avg("dry_bulb").alias("mean_dry_bulb"))
    return lag_matrix(daily, "mean_dry_bulb", "day", n=lags, by="station")


def temperature_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width dry-bulb bins over ``[min, max]``, empty bins included."""
    obs = L.observations(load_lines(spark, data_dir), {"dry_bulb": L.DRY_BULB})
    return stats.histogram(obs, ["dry_bulb"], bins).drop("column")


def density_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Cell counts of dry bulb (x) against humidity (y), with mean wind speed per cell."""
    obs = L.observations(load_lines(spark, data_dir),
                         {"dry_bulb": L.DRY_BULB, "humidity": L.HUMIDITY, "wind_speed": L.WIND_SPEED})
    return stats.density_grid(obs, "dry_bulb", "humidity", bins, "wind_speed").withColumnRenamed(
        "mean_value", "mean_wind")


def write_daily_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Day and value as tab-separated text, one folder per statistic."""
    write_table(daily_wind_range(spark, data_dir), f"{out_dir}/wind_range")
    write_table(daily_min_humidity(spark, data_dir), f"{out_dir}/min_humidity")
    write_table(daily_dew_point_stats(spark, data_dir).select("day", "dew_mean", "dew_var"), f"{out_dir}/dew_point")
    write_table(monthly_correlations(spark, data_dir), f"{out_dir}/monthly_correlations")


# ----------------------------------------------------------- reference SQL
# DuckDB statements over a view named weather_lines, stating each result.

_NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"


def _num(pos: int) -> str:
    field = f"s[{pos + 1}]"
    return f"CASE WHEN regexp_full_match(trim({field}), {_NUM}) THEN CAST(trim({field}) AS DOUBLE) END"


_OBS = f"""
WITH f AS (SELECT string_split(line, ',') AS s FROM weather_lines),
obs AS (
  SELECT s[1] AS station, s[2] AS day, substr(s[2], 1, 6) AS month,
         {_num(8)} AS dry_bulb, {_num(9)} AS dew, {_num(11)} AS humidity, {_num(12)} AS wind_speed
  FROM f WHERE len(s) >= 13)
"""

MONTH_RESTATEMENTS_SQL = f"""
WITH f AS (SELECT file_name, string_split(line, ',') AS s FROM weather_lines),
obs AS (SELECT file_name, substr(s[2], 1, 6) AS month, {_num(8)} AS dry_bulb FROM f WHERE len(s) >= 13),
files AS (SELECT DISTINCT month, file_name FROM obs WHERE dry_bulb IS NOT NULL),
known AS (SELECT f.month, f.file_name, count(*) FILTER (WHERE o.file_name = f.file_name) AS lines_added, count(*) AS lines_total,
            avg(o.dry_bulb) AS mean_temperature
          FROM files f JOIN obs o ON o.month = f.month AND o.file_name <= f.file_name WHERE o.dry_bulb IS NOT NULL GROUP BY ALL)
SELECT *, lag(mean_temperature) OVER (PARTITION BY month ORDER BY file_name) AS previous_mean FROM known
"""

DAILY_WIND_RANGE_SQL = _OBS + """
SELECT day, max(wind_speed) - min(wind_speed) AS wind_range
FROM obs WHERE wind_speed IS NOT NULL GROUP BY day
"""

DAILY_MIN_HUMIDITY_SQL = _OBS + """
SELECT day, min(humidity) AS min_humidity FROM obs WHERE humidity IS NOT NULL GROUP BY day
"""

DAILY_DEW_POINT_STATS_SQL = _OBS + """
SELECT day, count(*) AS n, avg(dew) AS dew_mean, var_pop(dew) AS dew_var
FROM obs WHERE dew IS NOT NULL GROUP BY day
"""

MONTHLY_CORRELATIONS_SQL = _OBS + """
, m AS (
  SELECT month, count(*) AS n,
    covar_pop(humidity, wind_speed) AS c_hw, covar_pop(humidity, dry_bulb) AS c_hd,
    covar_pop(wind_speed, dry_bulb) AS c_wd,
    CASE WHEN stddev_pop(humidity) = 0 THEN 1 ELSE stddev_pop(humidity) END AS s_h,
    CASE WHEN stddev_pop(wind_speed) = 0 THEN 1 ELSE stddev_pop(wind_speed) END AS s_w,
    CASE WHEN stddev_pop(dry_bulb) = 0 THEN 1 ELSE stddev_pop(dry_bulb) END AS s_d
  FROM obs WHERE humidity IS NOT NULL AND wind_speed IS NOT NULL AND dry_bulb IS NOT NULL
  GROUP BY month)
SELECT month, a, b, n, r FROM (
  SELECT month, 'humidity' AS a, 'humidity' AS b, n, 1.0 AS r FROM m
  UNION ALL SELECT month, 'humidity', 'wind_speed', n, c_hw / (s_h * s_w) FROM m
  UNION ALL SELECT month, 'humidity', 'dry_bulb', n, c_hd / (s_h * s_d) FROM m
  UNION ALL SELECT month, 'wind_speed', 'humidity', n, c_hw / (s_h * s_w) FROM m
  UNION ALL SELECT month, 'wind_speed', 'wind_speed', n, 1.0 FROM m
  UNION ALL SELECT month, 'wind_speed', 'dry_bulb', n, c_wd / (s_w * s_d) FROM m
  UNION ALL SELECT month, 'dry_bulb', 'humidity', n, c_hd / (s_h * s_d) FROM m
  UNION ALL SELECT month, 'dry_bulb', 'wind_speed', n, c_wd / (s_w * s_d) FROM m
  UNION ALL SELECT month, 'dry_bulb', 'dry_bulb', n, 1.0 FROM m)
"""

LINE_QUARANTINE_SQL = f"""
WITH f AS (SELECT file_name, string_split(line, ',') AS s FROM weather_lines)
SELECT file_name, reason, count(*) AS lines FROM (
  SELECT file_name,
    CASE WHEN len(s) < 13 THEN 'short'
         WHEN ({_num(8)}) IS NULL OR ({_num(9)}) IS NULL OR ({_num(11)}) IS NULL OR ({_num(12)}) IS NULL
         THEN 'bad_value' ELSE 'ok' END AS reason
  FROM f)
GROUP BY file_name, reason
"""

STATION_LAG_MATRIX_SQL = _OBS + """
, d AS (SELECT station, day, avg(dry_bulb) AS t FROM obs WHERE dry_bulb IS NOT NULL GROUP BY station, day),
l AS (SELECT station, day, t AS target,
  lag(t, 1) OVER w AS lag_1, lag(t, 2) OVER w AS lag_2, lag(t, 3) OVER w AS lag_3, lag(t, 4) OVER w AS lag_4,
  lag(t, 5) OVER w AS lag_5, lag(t, 6) OVER w AS lag_6, lag(t, 7) OVER w AS lag_7, lag(t, 8) OVER w AS lag_8,
  lag(t, 9) OVER w AS lag_9, lag(t, 10) OVER w AS lag_10
  FROM d WINDOW w AS (PARTITION BY station ORDER BY day))
SELECT * FROM l WHERE lag_10 IS NOT NULL
"""

TEMPERATURE_HISTOGRAM_SQL = _OBS + """
, u AS (SELECT dry_bulb AS x FROM obs WHERE dry_bulb IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM u),
bins AS (SELECT CAST(g AS INTEGER) AS bin FROM range(1, 51) t(g)),
edges AS (
  SELECT bin, lo + (bin - 1) * ((hi - lo) / 50) AS lo,
         CASE WHEN bin = 50 THEN hi ELSE lo + bin * ((hi - lo) / 50) END AS hi
  FROM bins, b WHERE hi > lo
  UNION ALL SELECT 1, lo, hi FROM b WHERE hi = lo)
SELECT e.bin, e.lo, e.hi, count(u.x) AS count
FROM edges e CROSS JOIN b LEFT JOIN u ON u.x >= e.lo AND (u.x < e.hi OR (u.x = e.hi AND e.hi = b.hi))
GROUP BY ALL
"""

DENSITY_GRID_SQL = _OBS + """
, u AS (SELECT dry_bulb AS x, humidity AS y, wind_speed AS w FROM obs
        WHERE dry_bulb IS NOT NULL AND humidity IS NOT NULL AND wind_speed IS NOT NULL),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM u)
SELECT
  CASE WHEN xhi = xlo THEN 1 ELSE CAST(least(floor((x - xlo) * 20 / (xhi - xlo)) + 1, 20) AS INTEGER) END AS x_bin,
  CASE WHEN yhi = ylo THEN 1 ELSE CAST(least(floor((y - ylo) * 20 / (yhi - ylo)) + 1, 20) AS INTEGER) END AS y_bin,
  count(*) AS n, avg(w) AS mean_wind
FROM u, b GROUP BY 1, 2
"""
