"""Streaming jobs end at the batch results, also across a restart."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import MEASURES
from skyledger.plans import weather_tables
from skyledger.plans.maintained import MaintainedDays
from skyledger.streaming import jobs

from .helpers import bag, close


def _landing(spark, base, table, order_col, root, files=4):
    df = spark.read.parquet(f"{base}/{table}.parquet")
    staging = os.path.join(root, "staging")
    df.repartitionByRange(files, order_col).write.mode("overwrite").parquet(staging)
    parts = sorted(p for p in os.listdir(staging) if p.endswith(".parquet"))
    landing = os.path.join(root, "landing")
    os.makedirs(landing)

    def release(a, b):
        for name in parts[a:b]:
            os.replace(os.path.join(staging, name), os.path.join(landing, name))

    return df.schema, landing, release, len(parts)


@pytest.fixture(scope="module")
def readings_feed(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    return (root, *_landing(spark, odd, "readings", "ingested_at", root))


def test_streams_match_batch_after_restart(spark, odd, readings_feed):
    root, schema, landing, release, n = readings_feed
    daily_job = jobs.StreamingDailyWeather(spark, os.path.join(root, "daily"))

    def stream():
        return jobs.file_stream(spark, landing, schema)

    for a, b in ((0, n // 2), (n // 2, n)):
        release(a, b)
        daily_job.run(stream())
        jobs.run_stream_dedupe(stream(), os.path.join(root, "dedupe"), os.path.join(root, "dedupe_ckpt"))
        jobs.run_station_hourly_counts(stream(), os.path.join(root, "hourly"))

    batch = {r["formatted_date"]: r for r in weather_tables.daily_weather(spark, odd).collect()}
    streamed = {r["formatted_date"]: r for r in daily_job.table("daily_weather").collect()}
    assert set(streamed) == set(batch)
    for d, row in batch.items():
        for c in row.__fields__[1:7]:
            assert close(streamed[d][c], row[c], 1e-9), (d, c)
        assert streamed[d]["wind_strength"] == row["wind_strength"]

    alerts = {r["formatted_date"] for r in daily_job.table("outlier_alerts").collect()}
    assert alerts == {r["formatted_date"] for r in weather_tables.seasonal_outliers(spark, odd).collect()}

    readings = spark.read.parquet(f"{odd}/readings.parquet")
    distinct = spark.read.parquet(os.path.join(root, "dedupe")).select(*readings.columns)
    assert bag(distinct.collect(), 12) == bag(readings.distinct().collect(), 12)

    parsed = weather_tables.month_tables(spark, odd).parsed.where(F.col("status") == "ok")
    exact = parsed.groupBy("station_code", "local_date", F.hour("local_ts").alias("hour")).count()
    hourly = jobs.station_hourly_counts(spark, os.path.join(root, "hourly"))
    assert bag(hourly.collect()) == bag(exact.collect())


def _filled_like_another(spark):
    """Made-up readings: a missing humidity whose fill equals a present one, and a zero with either sign."""
    rows = [("2016-01-01", 2.0, 0.5), ("2016-01-01", 2.0, None), ("2016-01-01", 8.0, 0.5), ("2016-01-02", 0.0, 0.5), ("2016-01-02", -0.0, 0.5), ("2016-01-02", 3.0, 0.5)]
    frames = [spark.createDataFrame([(day, "rain", t, 1.0, h, 4.0, 8.0, 1000.0)], SCHEMA) for day, t, h in rows]
    return frames


SCHEMA = "observed_at string, precip_type string, " + ", ".join(f"{m} double" for m in MEASURES)


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (5, 4, 1, 0, 3, 2)])
def test_a_filled_row_equal_to_another_counts_once(spark, tmp_path, order):
    frames = _filled_like_another(spark)
    days = MaintainedDays(spark, str(tmp_path))
    for batch, k in enumerate(order):
        days.add(frames[k], batch)
    days.add(frames[order[-1]], len(order) - 1)
    batch = weather_tables.WeatherTables(reduce(DataFrame.union, frames)).daily
    assert bag(days.daily().collect()) == bag(batch.collect())
    assert {r.avg_temperature_c for r in days.daily().collect()} == {5.0, 1.5}


def test_zeros_of_either_sign_are_one_row(spark, tmp_path):
    for k, frame in enumerate(_filled_like_another(spark)[3:5]):
        frame.write.parquet(str(tmp_path / "in" / f"{k}"))
    stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in" / "*"))
    jobs.run_stream_dedupe(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
