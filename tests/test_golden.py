"""Both fill variants on a small hand-made input with known results.

The nine observation lines are made up for this test. They cover an exact
repeat, a repeat only after cutting time to the date, fills from repeats and
from other years, a missing-value token, zero wind, a January outlier, local
midnight in a second UTC offset, a pass-through column and a missing time.
"""

from __future__ import annotations

import pytest

from skyledger.plans.observations import GLOBAL_MEAN_FILL, MONTH_MEAN_FILL
from skyledger.plans.weather_tables import WeatherTables

COLUMNS = (
    "observed_at string, precip_type string, temperature_c double, apparent_temperature_c double, humidity double, "
    "wind_speed_kmh double, visibility_km double, pressure_millibars double, note string"
)
ROWS = [
    ("2016-01-01 00:00:00.000 +0100", "snow", -2.0, -4.0, 0.5, 4.0, 8.0, 1000.0, "a"),
    ("2016-01-01 00:00:00.000 +0100", "snow", -2.0, -4.0, 0.5, 4.0, 8.0, 1000.0, "a"),
    ("2016-01-01 05:00:00.000 +0100", "snow", -2.0, -4.0, 0.5, 4.0, 8.0, 1000.0, "a"),
    ("2016-01-01 06:00:00.000 +0100", "rain", None, 0.0, 1.0, 8.0, 12.0, 1010.0, "a"),
    ("2017-01-15 12:00:00.000 +0100", "null", 26.0, 24.0, 0.75, 0.0, 10.0, 1020.0, "a"),
    ("2016-07-01 00:00:00.000 +0200", "rain", 20.0, 21.0, 0.25, 36.0, 16.0, 1012.0, "a"),
    ("2016-07-01 01:00:00.000 +0200", "rain", 20.0, 21.0, 0.25, 36.0, 16.0, 1012.0, "b"),
    ("2016-07-01 23:00:00.000 +0200", "snow", 26.0, 27.0, None, 54.0, 10.0, 1006.0, "a"),
    (None, "rain", 99.0, 99.0, 0.5, 10.0, 10.0, 1000.0, "a"),
]

DAILY = {
    "month_mean": {
        "2016-01-01": (1.5, -2, 0.75, 6, 10, 1005, "Light Air"),
        "2016-07-01": (22, 23, 0.25, 42, 14, 1010, "Fresh Breeze"),
        "2017-01-15": (26, 24, 0.75, 0, 10, 1020, None),
    },
    "global_mean": {
        "2016-01-01": (10.5625, -2, 0.75, 6, 10, 1005, "Light Air"),
        "2016-07-01": (22, 23, 0.34375, 42, 14, 1010, "Fresh Breeze"),
        "2017-01-15": (26, 24, 0.75, 0, 10, 1020, None),
    },
}
MONTHLY = {
    "month_mean": {1: (9.666667, 6.666667, 0.75, 10, 1010, None), 7: (22, 23, 0.25, 14, 1010, "rain")},
    "global_mean": {1: (15.708333, 6.666667, 0.75, 10, 1010, None), 7: (22, 23, 0.34375, 14, 1010, "rain")},
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.mark.parametrize("policy", [MONTH_MEAN_FILL, GLOBAL_MEAN_FILL], ids=lambda p: p.name)
def test_golden_daily(raw, policy):
    rows = WeatherTables(raw, policy).daily.collect()
    got = {str(r["formatted_date"]): r for r in rows}
    assert set(got) == set(DAILY[policy.name])
    for date, expected in DAILY[policy.name].items():
        row = got[date]
        values = [row[c] for c in row.__fields__[1:8]]
        for g, e in zip(values[:6], expected[:6]):
            assert g == pytest.approx(e, abs=1e-6), (date, values)
        assert values[6] == expected[6]


@pytest.mark.parametrize("policy", [MONTH_MEAN_FILL, GLOBAL_MEAN_FILL], ids=lambda p: p.name)
def test_golden_monthly(raw, policy):
    got = {r["month"]: r for r in WeatherTables(raw, policy).monthly.collect()}
    assert set(got) == set(MONTHLY[policy.name])
    for month, expected in MONTHLY[policy.name].items():
        row = got[month]
        for g, e in zip([row[c] for c in row.__fields__[1:6]], expected[:5]):
            assert g == pytest.approx(e, abs=1e-6), month
        assert row["mode_precip_type"] == expected[5]


def test_golden_outlier_is_january_2017(raw):
    outliers = WeatherTables(raw, MONTH_MEAN_FILL).outliers.collect()
    assert [str(r["formatted_date"]) for r in outliers] == ["2017-01-15"]
    assert outliers[0]["month"] == 1


def test_golden_rules_pass(raw):
    report = WeatherTables(raw, MONTH_MEAN_FILL).report.collect()
    assert len(report) == 16
    blocking = [r for r in report if r["rule"] != "seasonal_band"]
    assert all(r["violations"] == 0 for r in blocking)
    assert [r["violations"] for r in report if r["rule"] == "seasonal_band"] == [1]
