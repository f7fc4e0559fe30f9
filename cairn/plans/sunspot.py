"""Jobs over yearly sunspot counts (table ``sunspot_counts``, several series):
scaled lag patterns, least-squares autoregression and a small neural forecaster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import forecast
from cairn.operators.windows import lag_matrix
from cairn.sources.files import read_table

LAGS = 10


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sunspot_counts")


def scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series rescaled to [-1, 1] by its own min and max (0 for a constant series).

    Repeated rows of one (series, year) are copies and count once.
    """
    df = load(spark, data_dir).dropDuplicates(["series_id", "year"])
    w = Window.partitionBy("series_id")
    lo, hi = F.min("spots").over(w), F.max("spots").over(w)
    s = F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(2.0) * (F.col("spots") - lo) / (hi - lo) - F.lit(1.0))
    return df.select("series_id", "year", s.alias("value"))


def lag_patterns(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Target and ten previous scaled values per series and year (by position)."""
    return lag_matrix(scaled(spark, data_dir), "value", "year", n=lags, by="series_id")


def linear_autoregression(spark: SparkSession, data_dir: str, lags: int = LAGS) -> DataFrame:
    """Per series with at least 11 patterns: least squares of target on the ten lags."""
    pats = lag_patterns(spark, data_dir, lags)
    return pats.groupBy("series_id").applyInPandas(
        lambda pdf: forecast.ar_fit(pdf, lags), "series_id long, term string, coefficient double, rmse double")


def future_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS, steps: int = 10) -> DataFrame:
    """The years after the end of each series, by the autoregression of :func:`linear_autoregression` applied to its own forecasts."""
    df = load(spark, data_dir).dropDuplicates(["series_id", "year"])
    return df.groupBy("series_id").applyInPandas(
        lambda pdf: forecast.ar_forecast(pdf, lags, steps), "series_id long, year int, step int, forecast double")


def neural_forecast(spark: SparkSession, data_dir: str, lags: int = LAGS, hidden: int = 5,
                    epochs: int = 50) -> DataFrame:
    """One-step-ahead forecasts per series from a 10-5-1 tanh network, trained by damped Gauss-Newton steps (series under 11 years give no rows)."""
    pats = lag_patterns(spark, data_dir, lags)
    return pats.groupBy("series_id").applyInPandas(
        lambda pdf: forecast.network_forecast(pdf, lags, hidden, epochs),
        "series_id long, year int, actual double, predicted double")


def forecast_history(spark: SparkSession, data_dir: str, lags: int = LAGS, hidden: int = 5,
                     epochs: int = 50) -> DataFrame:
    """Squared training error per epoch and series."""
    pats = lag_patterns(spark, data_dir, lags)
    return pats.groupBy("series_id").applyInPandas(
        lambda pdf: forecast.network_history(pdf, lags, hidden, epochs), "series_id long, epoch int, sse double")


# ----------------------------------------------------------- reference SQL
# DuckDB statement over a view named sunspot_counts.

LAG_PATTERNS_SQL = """
WITH d AS (SELECT DISTINCT series_id, year, spots FROM sunspot_counts),
s AS (SELECT series_id, year, CASE WHEN max(spots) OVER w = min(spots) OVER w THEN 0.0
        ELSE 2.0 * (spots - min(spots) OVER w) / (max(spots) OVER w - min(spots) OVER w) - 1.0 END AS v
      FROM d WINDOW w AS (PARTITION BY series_id)),
l AS (SELECT series_id, year, v AS target,
  lag(v, 1) OVER o AS lag_1, lag(v, 2) OVER o AS lag_2, lag(v, 3) OVER o AS lag_3, lag(v, 4) OVER o AS lag_4,
  lag(v, 5) OVER o AS lag_5, lag(v, 6) OVER o AS lag_6, lag(v, 7) OVER o AS lag_7, lag(v, 8) OVER o AS lag_8,
  lag(v, 9) OVER o AS lag_9, lag(v, 10) OVER o AS lag_10
  FROM s WINDOW o AS (PARTITION BY series_id ORDER BY year))
SELECT * FROM l WHERE lag_10 IS NOT NULL
"""
