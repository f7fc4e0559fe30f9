import numpy as np
import pytest

from cairn.plans import sunspot


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_future_years_follow_from_the_fitted_coefficients(spark, request, where):
    data_dir = request.getfixturevalue(where)
    series = {}
    for r in sunspot.load(spark, data_dir).dropDuplicates(["series_id", "year"]).orderBy("year").collect():
        series.setdefault(r.series_id, []).append((r.year, r.spots))
    fits = {}
    for r in sunspot.linear_autoregression(spark, data_dir).collect():
        fits.setdefault(r.series_id, {})[r.term] = r.coefficient
    got = {}
    for r in sunspot.future_forecast(spark, data_dir).collect():
        got.setdefault(r.series_id, {})[r.step] = (r.year, r.forecast)
    varying = {s for s in fits if len({v for _, v in series[s]}) > 1}
    assert set(got) <= set(fits) and len(got) >= 0.9 * len(varying) > 0
    for s, steps in got.items():
        spots = [v for _, v in series[s]]
        low, high = min(spots), max(spots)
        values = [2 * (v - low) / (high - low) - 1 for v in spots]
        for step in range(1, 11):
            values.append(fits[s]["intercept"] + sum(fits[s][f"lag_{j}"] * values[-j] for j in range(1, 11)))
            year, forecast = steps[step]
            assert year == series[s][-1][0] + step
            assert forecast == pytest.approx((values[-1] + 1) / 2 * (high - low) + low, rel=1e-6, abs=1e-6)
        assert len(steps) == 10 and np.isfinite([f for _, f in steps.values()]).all()
