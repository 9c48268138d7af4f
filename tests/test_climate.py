"""Climate figures, against results worked out by hand, and the forecast against the last known day."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from skyledger.plans import climate

# Made-up readings: two stations, one with an impossible value.
READINGS = [
    ("A", dt.date(2020, 1, 1), -3.0, 0.0, None),
    ("A", dt.date(2020, 1, 1), -1.0, 36.0, -5),
    ("A", dt.date(2020, 1, 2), 0.0, 36.0, 360),
    ("A", dt.date(2020, 1, 2), 99.0, 36.0, 12),
    ("A", dt.date(2020, 7, 1), 21.0, None, 90),
    ("A", dt.date(2020, 7, 1), 27.0, 5.0, None),
    ("B", dt.date(2021, 1, 1), None, -1.0, 90),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(READINGS, "station_code string, local_date date, temperature_c double, wind_speed_kmh double, wind_bearing_deg int")


def test_yearly_indices(readings):
    assert [tuple(r) for r in climate.climate_indices(readings).collect()] == [("A", 2020, 3, 1, 1, 1, 1, 20.0 + 18.0)]


def test_wind_rose(readings):
    found = {(r.station_code, r.direction): (r.wind_strength is None, r.reading_count, r.share) for r in climate.wind_rose(readings).collect()}
    assert found == {("A", None): (True, 1, 0.25), ("A", "N"): (False, 2, 0.5), ("A", "NNE"): (False, 1, 0.25)}


def test_forecast_uses_earlier_days_only(spark):
    first = dt.date(2020, 1, 1)
    days = [("A", first + dt.timedelta(k), 10 * math.sin(k * k)) for k in range(-60, 9)]
    later = [*days[:-1], ("A", days[-1][1], 45.0), ("new", first, 3.0)]
    old, new = (
        {(r.station_code, r.formatted_date): r for r in climate.forecast_temperatures(spark.createDataFrame(rows, "station_code string, local_date date, mean double"), first).collect()}
        for rows in (days, later)
    )
    assert len(old) == 9 and len(new) == 10
    assert all(math.isclose(old[key].predicted_c, new[key].predicted_c) for key in old)
    assert new["new", first].baseline_c is None and math.isfinite(new["new", first].predicted_c)


def test_forecast_without_earlier_days(spark):
    days = spark.createDataFrame([("A", dt.date(2020, 1, 1), 5.0), ("A", dt.date(2020, 1, 3), 7.0)], "station_code string, local_date date, mean double")
    found = climate.forecast_temperatures(days, dt.date(2020, 1, 1)).orderBy("formatted_date").collect()
    assert [r.predicted_c for r in found] == [0.0, 5.0]
    assert climate.forecast_temperatures(days.limit(0), dt.date(2020, 1, 1)).count() == 0


def test_forecast_beats_the_last_known_day(spark, data_root):
    rows = [r for r in climate.temperature_forecast(spark, f"{data_root}/sf0.01").collect() if r.baseline_c is not None]
    assert len(rows) > 100 and all(math.isfinite(r.predicted_c) for r in rows)
    assert sum((r.predicted_c - r.actual_c) ** 2 for r in rows) < 0.95 * sum((r.baseline_c - r.actual_c) ** 2 for r in rows)
