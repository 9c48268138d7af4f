"""Damaged input and failed writes: the rest of the data must come through, and published tables must stay."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from skyledger.plans import refresh
from skyledger.sources import sinks
from skyledger.plans.models import fill_precip_type
from skyledger.functions.timestamps import with_parsed_time
from skyledger.functions.weather import MEASURES
from skyledger.plans.weather_tables import WeatherTables
from skyledger.sources.tables import read_readings

HEADER = ("Formatted Date,Summary,Precip Type,Temperature (C),Apparent Temperature (C),Humidity,"
          "Wind Speed (km/h),Wind Bearing (degrees),Visibility (km),Pressure (millibars),Station")


def line(bearing="90", summary="Clear"):
    return f"2011-07-02 14:00:00.000 +0200,{summary},rain,20.5,19,0.5,10,{bearing},9,1010,WX1"


def test_failed_write_leaves_published_tables(spark, sf0001, tmp_path, monkeypatch):
    refresh._load(spark, sf0001, "keep_test")
    before = [spark.table(f"keep_test.{t}").count() for t in ("daily_weather", "monthly_weather")]
    assert min(before) > 0
    first = spark.table("keep_test.daily_weather").limit(10).collect()
    assert [r.formatted_date for r in first] == sorted(r.formatted_date for r in spark.table("keep_test.daily_weather").collect())[:10]

    def broken(*args):
        raise RuntimeError("no monthly table")

    monkeypatch.setattr(refresh, "monthly_table", broken)
    with pytest.raises(RuntimeError):
        refresh._load(spark, sf0001, "keep_test")
    assert [spark.table(f"keep_test.{t}").count() for t in ("daily_weather", "monthly_weather")] == before


def test_both_tables_move_together(spark, sf0001, tmp_path, monkeypatch):
    tables = WeatherTables(read_readings(spark, sf0001).where("month(ingested_at) = 1"))
    refresh.stage_tables(tables, str(tmp_path), "together_test").publish()
    before = [spark.table(f"together_test.{t}").collect() for t in refresh.TABLES]
    later = refresh.stage_tables(WeatherTables(read_readings(spark, sf0001)), str(tmp_path), "together_test")
    assert [spark.table(f"together_test.{t}").collect() for t in refresh.TABLES] == before
    # A stop right after the run is recorded, before anything else happens.
    monkeypatch.setattr(spark, "sql", None)
    with pytest.raises(TypeError):
        later.publish()
    monkeypatch.undo()
    after = [spark.table(f"together_test.{t}").collect() for t in refresh.TABLES]
    assert after == [later.daily.collect(), later.monthly.collect()] != before


def test_a_refresh_reads_the_raw_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    rows = [(f"2016-01-{day:02d}", "rain", 1.0, 1.0, 0.5, 4.0, 8.0, 1000.0) for day in range(1, 21)]

    def count(row):
        seen.add(1)
        return row

    schema = "observed_at string, precip_type string, " + ", ".join(f"{m} double" for m in MEASURES)
    raw = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), schema)
    result = refresh.run_refresh(raw, str(tmp_path), database="once_test")
    assert result.published and result.daily_rows == 20 and seen.value == 20


def test_csv_keeps_spaces(spark, tmp_path):
    frame = spark.createDataFrame([(" rain ",)], "kind string")
    sinks.write_csv(frame, str(tmp_path / "out"))
    assert sinks.read_csv_by_header(spark, str(tmp_path / "out"), frame.schema).collect() == frame.collect()


def test_precipitation_text_is_kept(spark, sf0001):
    readings = spark.read.parquet(os.path.join(sf0001, "readings.parquet"))
    changed = readings.limit(300).withColumn("precip_type", readings.precip_type)
    sleet = spark.createDataFrame(changed.limit(1).collect(), readings.schema).replace(["rain", "snow"], "sleet", "precip_type")
    kinds = {r.precip_type_filled for r in fill_precip_type(with_parsed_time(changed.union(sleet).fillna("sleet", "precip_type"))).collect()}
    assert "sleet" in kinds
