"""Whole jobs on small made-up readings, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skyledger.functions.weather import MEASURES
from skyledger.operators.quality import validation_report
from skyledger.plans.backfill import gap_backfill_refresh, run_backfill_refresh
from skyledger.plans.screening import run_screened_refresh
from skyledger.plans.weather_tables import daily_weather

SCHEMA = "station_code string, observed_at string, precip_type string, ingested_at timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
CAME = dt.datetime(2020, 1, 5)


def _readings(spark, rows):
    return spark.createDataFrame([(s, t, "rain", CAME, *values) for s, t, *values in rows], SCHEMA)


def test_impossible_values_are_set_aside_and_sound_days_published(spark, tmp_path):
    rows = [
        ("A", "2020-01-01 10:00:00 +0100", -99.9, 1.0, 0.5, 4.0, 8.0, 1000.0),
        ("A", "2020-01-01 11:00:00 +0100", 3.0, 1.0, 50.0, -1.0, 8.0, 1000.0),
        ("B", "2020-01-02 10:00:00 +0100", 5.0, 1.0, 1.0, 6.0, 8.0, 1000.0),
        ("B", "2020-01-03 10:00:00 +0100", 21.0, None, 0.5, 0.0, 8.0, 1000.0),
        ("B", "2020-02-03 10:00:00 +0100", 30.0, 1.0, None, 0.0, 8.0, 1000.0),
        ("B", "soon", 500.0, 1.0, 0.5, 4.0, 8.0, 1000.0),
    ]
    daily = run_screened_refresh(_readings(spark, rows), str(tmp_path), dt.date(2020, 3, 9), "screened_test")
    # January's means without the impossible values: temperature 29/3, humidity 2/3, wind 10/3.
    published = {r.formatted_date.isoformat(): tuple(r[1:5]) for r in spark.table("screened_test.daily_weather").collect()}
    assert published == {
        "2020-01-01": pytest.approx(((29 / 3 + 3) / 2, 1.0, (0.5 + 2 / 3) / 2, (4 + 10 / 3) / 2)),
        "2020-01-02": pytest.approx((5.0, 1.0, 1.0, 6.0)),
    }
    assert [r.month for r in spark.table("screened_test.monthly_weather").collect()] == [1]
    assert daily.collect() == spark.table("screened_test.daily_weather").collect()
    report = validation_report(spark.table("screened_test.daily_weather"), spark.table("screened_test.monthly_weather"))
    assert {r.rule for r in report.where("violations > 0").collect()} <= {"seasonal_band"}

    (run,) = os.listdir(tmp_path / "aside")
    aside = {name: spark.read.parquet(str(tmp_path / "aside" / run / name)) for name in ("values", "days", "months")}
    values = sorted((r.station_code, r.local_ts.hour, r.column_name, r.value, r.rule) for r in aside["values"].collect())
    assert values == [
        ("A", 10, "temperature_c", -99.9, "temperature_range"),
        ("A", 11, "humidity", 50.0, "humidity_range"),
        ("A", 11, "wind_speed_kmh", -1.0, "wind_non_negative"),
    ]
    assert sorted(r.formatted_date.isoformat() for r in aside["days"].collect()) == ["2020-01-03", "2020-02-03"]
    assert [r.month for r in aside["months"].collect()] == [2]


def test_delivered_rows_fill_silent_hours_only(spark, tmp_path):
    value = (1.0, 0.5, 4.0, 8.0, 1000.0)
    readings = _readings(spark, [("A", "2020-01-01 10:30:00 +0100", 2.0, *value), ("B", "2020-01-01 12:00:00 +0100", 4.0, *value), ("A", "later", 9.0, *value)])
    delivered = [
        ("A", "2020-01-01 10:00:00 +0100", 50.0, *value),
        ("A", "2020-01-01 12:00:00 +0100", 6.0, *value),
        ("A", "2020-01-02 00:00:00 +0100", 8.0, *value),
        ("B", "2020-01-01 10:59:00 +0100", 8.0, *value),
        ("B", "never", 8.0, *value),
    ]
    # The whole delivery came twice.
    frame = _readings(spark, delivered * 2).drop("ingested_at")
    rows = run_backfill_refresh(readings, frame, str(tmp_path), "backfill_test").collect()
    assert [(r.formatted_date.day, r.avg_temperature_c, r.backfilled_count) for r in rows] == [(1, 5.0, 2), (2, 8.0, 1)]
    assert rows == spark.table("backfill_test.daily_weather").collect()
    # Without deliveries the table is that of the readings alone.
    alone = run_backfill_refresh(readings, frame.where("false"), str(tmp_path), "backfill_test").collect()
    assert [(r.avg_temperature_c, r.backfilled_count) for r in alone] == [(3.0, 0)]


def test_stored_feeds_are_backfilled(spark, odd):
    filled = {r.formatted_date: r for r in gap_backfill_refresh(spark, odd).collect()}
    plain = {r.formatted_date for r in daily_weather(spark, odd).collect()}
    assert plain <= set(filled) and sum(r.backfilled_count for r in filled.values()) > 0
    assert all(filled[date].backfilled_count > 0 for date in set(filled) - plain)
