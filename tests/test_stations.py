"""Comparisons of stations, feeds and earlier versions, against results worked out by hand or by plain search."""

from __future__ import annotations

import datetime as dt
import math
import random

from skyledger.operators.nearest import EARTH_RADIUS_KM, nearest_points
from skyledger.functions.weather import MEASURES
from skyledger.plans.stations import compare_with_neighbours, daily_history, delivery_vs_readings_diff, feed_differences

SCHEMA = "station_code string, observed_at string, summary string, precip_type string, wind_bearing_deg int, " + ", ".join(
    f"{m} double" for m in MEASURES
)


def _feed(spark, rows):
    """Made-up readings (station, time, temperature); all other measures are equal in both feeds."""
    return spark.createDataFrame([(s, t, "Clear", "rain", 90, v, 1.0, 0.5, 3.0, None, 1000.0) for s, t, v in rows], SCHEMA)


def test_feeds_differ_by_day(spark):
    readings = [
        ("A", "2020-01-01 10:00:00 +0100", 1.0),
        ("A", "2020-01-01 11:00:00 +0100", 1.0),
        ("A", "2020-01-01 12:00:00 +0100", 4.0),
        ("A", "2020-01-02 10:00:00 +0100", 5.0),
        ("A", "2020-01-03 10:00:00 +0100", 9.0),
        ("A", "soon", 50.0),
        ("B", "2020-01-01 10:00:00 +0100", 7.0),
        ("C", "2020-01-01 10:00:00 +0100", float("nan")),
    ]
    delivered = [
        ("A", "2020-01-01 10:00:00 +0100", 2.0),
        ("A", "2020-01-02 10:00:00 +0100", 5.0),
        ("A", "2020-01-02 10:00:00 +0100", 5.0),
        ("B", "2020-01-01 10:00:00 +0100", 7.0),
        ("C", "2020-01-01 10:00:00 +0100", 3.0),
    ]
    found = [tuple(row) for row in feed_differences(_feed(spark, readings), _feed(spark, delivered)).collect()]
    # Two equal readings of one day count once, so station A's first mean is 2.5.
    assert found == [("A", 2020, 1, "temperature_c", 2, 1, 3.75, 3.5, 0.5)]


def test_an_empty_feed_differs_nowhere(spark):
    some = _feed(spark, [("A", "2020-01-01 10:00:00 +0100", 1.0)])
    assert feed_differences(some, some.where("false")).isEmpty()


def test_stored_feeds(spark, odd):
    rows = delivery_vs_readings_diff(spark, odd).collect()
    assert len({(r["station_code"], r["year"], r["month"], r["column_name"]) for r in rows}) == len(rows)
    assert all(0 < r["days_differing"] <= r["days_compared"] and r["max_abs_difference"] > 0 for r in rows)


def _kilometres(a, b):
    lat, other, turn = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
    half = math.sin((lat - other) / 2) ** 2 + math.cos(lat) * math.cos(other) * math.sin(turn / 2) ** 2
    return round(2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(half))), 6)


def _search(places, count):
    return {
        key: [k for _, k in sorted((_kilometres(place, other), k) for k, other in places.items() if k != key)[:count]]
        for key, place in places.items()
    }


def _found(spark, places, count):
    rows = [(key, *place) for key, place in places.items()] + [("nowhere", None, 3.0), ("broken", float("nan"), 3.0)]
    pairs = nearest_points(spark.createDataFrame(rows, "code string, latitude double, longitude double"), "code", count).collect()
    found = {key: [] for key in places}
    for r in sorted(pairs, key=lambda r: (r.distance_km, r.neighbour)):
        found[r.code].append(r.neighbour)
    return found


def test_nearest_points_equal_a_plain_search(spark):
    rnd = random.Random(4)
    places = {f"town{k:03d}": (48 + rnd.gauss(0, 0.2), 11 + rnd.gauss(0, 0.2)) for k in range(150)}
    places |= {f"sea{k:02d}": (rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for k in range(60)}
    # Both sides of the date line, equal distances, poles, and many stations in one place.
    places |= {"dateline1": (10.0, 179.9), "dateline2": (10.0, -179.9), "north": (90.0, 0.0), "south": (-90.0, 70.0)}
    places |= {"west": (0.0, -1.0), "east": (0.0, 1.0), "middle": (0.0, 0.0), "up": (1.0, 0.0), "down": (-1.0, 0.0)}
    places |= {f"same{k:02d}": (20.0, 20.0) for k in range(30)}
    assert _found(spark, places, 5) == _search(places, 5)


def test_few_points_are_all_neighbours(spark):
    places = {"a": (0.0, 0.0), "b": (0.0, 179.0), "c": (-45.0, -90.0)}
    assert _found(spark, places, 5) == _search(places, 5)
    assert _found(spark, {"a": (1.0, 1.0)}, 5) == {"a": []} and _found(spark, {}, 5) == {}


def test_neighbours_with_readings_count(spark):
    days = [("A", 1, 10.0), ("A", 1, 14.0), ("A", 2, None), ("B", 1, 3.0), ("C", 1, 5.0), ("C", 2, 6.0), ("D", 3, 1.0), ("X", 1, 99.0)]
    readings = spark.createDataFrame([(s, dt.date(2020, 1, d), t) for s, d, t in days], "station_code string, local_date date, temperature_c double")
    stations = spark.createDataFrame([("A", 1.0, 1.0), ("B", 1.0, 2.0), ("C", 1.0, 4.0), ("D", 1.0, 8.0)], "station_code string, latitude double, longitude double")
    rows = {(r[0], r[1].day): tuple(r[2:]) for r in compare_with_neighbours(readings, stations, count=2).collect()}
    # A is near B and C, B near A and C, C near B and A, D near C and B.
    assert rows == {("A", 1): (12.0, 2, 4.0, 8.0), ("B", 1): (3.0, 2, 8.5, -5.5), ("C", 1): (5.0, 2, 7.5, -2.5)}


def test_earlier_states_can_be_looked_up(spark):
    rows = [(1, 1, 4.0), (1, 1, None), (1, 3, 10.0), (1, 9, 1.0), (2, 3, 7.0)]
    values = [(dt.date(2020, 1, day), dt.datetime(2020, 1, came, 23), t, *[1.0] * 5) for day, came, t in rows]
    schema = "local_date date, ingested_at timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    found = daily_history(spark.createDataFrame(values, schema)).collect()
    versions = sorted((r[0].day, r[1].day, r[2] and r[2].day, r[3], r[4]) for r in found)
    assert versions == [(1, 1, 3, 2, 4.0), (1, 3, 9, 3, 7.0), (1, 9, None, 4, 5.0), (2, 3, None, 1, 7.0)]
    for today in range(1, 11):
        known = {v[0]: v[3] for v in versions if v[1] <= today and (v[2] is None or v[2] > today)}
        arrived = {day: sum(d == day and came <= today for d, came, _ in rows) for day, came, _ in rows if came <= today}
        assert known == arrived
