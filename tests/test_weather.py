import pytest

from cairn.plans import weather as W
from tests.oracle import assert_same

CASES = [
    (W.daily_wind_range, W.DAILY_WIND_RANGE_SQL, ["day"]),
    (W.daily_min_humidity, W.DAILY_MIN_HUMIDITY_SQL, ["day"]),
    (W.daily_dew_point_stats, W.DAILY_DEW_POINT_STATS_SQL, ["day"]),
    (W.monthly_correlations, W.MONTHLY_CORRELATIONS_SQL, ["month", "a", "b"]),
    (W.month_restatements, W.MONTH_RESTATEMENTS_SQL, ["month", "file_name"]),
    (W.line_quarantine, W.LINE_QUARANTINE_SQL, ["file_name", "reason"]),
    (W.station_lag_matrix, W.STATION_LAG_MATRIX_SQL, ["station", "day"]),
    (W.temperature_histogram, W.TEMPERATURE_HISTOGRAM_SQL, ["bin"]),
    (W.density_grid, W.DENSITY_GRID_SQL, ["x_bin", "y_bin"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_weather_matches_sql(spark, request, job, sql, key, where):
    data_dir = request.getfixturevalue(where)
    assert assert_same(job(spark, data_dir), sql, data_dir, key) > 0


def test_quarantine_sums_to_rows(spark, sf01):
    got = {r["file_name"]: r["n"] for r in W.line_quarantine(spark, sf01).groupBy("file_name")
           .sum("lines").withColumnRenamed("sum(lines)", "n").collect()}
    raw = {r["file_name"]: r["count"] for r in W.load_lines(spark, sf01).groupBy("file_name").count().collect()}
    assert got == raw


def test_quantiles_within_rank_error(spark, sf01):
    import numpy as np
    from pyspark.sql import functions as F

    from cairn.sources import lines as L

    obs = L.observations(W.load_lines(spark, sf01), {"dry_bulb": L.DRY_BULB}).toPandas()
    got = W.monthly_temperature_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(obs.loc[obs.month == r["month"], "dry_bulb"].to_numpy())
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], "left")
        hi = np.searchsorted(vals, r["value"], "right")
        target = r["prob"] * n
        assert hi > lo
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_corr_matrix_literal_case(spark):
    from cairn.operators.stats import group_corr_matrix

    df = spark.createDataFrame([("m", 1.0, 2.0, 5.0), ("m", 2.0, 4.0, 5.0), ("m", 3.0, 6.0, 5.0)], "g string, x double, y double, z double")
    r = {(row["a"], row["b"]): row["r"] for row in group_corr_matrix(df, "g", ["x", "y", "z"]).collect()}
    assert r[("x", "y")] == pytest.approx(1.0)
    assert r[("x", "z")] == 0.0
    assert r[("z", "z")] == 1.0
