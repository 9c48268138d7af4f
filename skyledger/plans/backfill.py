"""A refresh over both feeds: delivered files fill the hours in which a station sent no reading."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.timestamps import STATUS_OK
from skyledger.functions.weather import MEASURES
from skyledger.operators.joins import lookup_join
from skyledger.operators.rollups import ROW_COUNT, daily_table, partials
from skyledger.plans.deliveries import decode_to
from skyledger.plans.observations import parse_observations
from skyledger.plans.refresh import new_run
from skyledger.plans.weather_tables import WeatherTables
from skyledger.session import work_root
from skyledger.sources.deliveries import observation_rows
from skyledger.sources.sinks import PublishedTables
from skyledger.sources.tables import read_deliveries, read_readings


def silent_hours(delivered: DataFrame, readings: DataFrame) -> DataFrame:
    """Parsed `delivered` rows of those local hours in which their station has no readable row in `readings`.

    Joined by station and hour, so a station with very many readings spreads over all tasks.
    """
    hour = F.date_trunc("hour", "local_ts").alias("hour")
    heard = readings.where(F.col("status") == STATUS_OK).select("station_code", hour).distinct()
    rows = delivered.where(F.col("status") == STATUS_OK).withColumn("hour", hour)
    return rows.join(heard, ["station_code", "hour"], "left_anti").select(delivered.columns)


def run_backfill_refresh(readings: DataFrame, delivered: DataFrame, root: str, database: str = "weather_backfilled") -> DataFrame:
    """Publish the daily table of `readings` with the silent hours filled from `delivered`; returns it.

    Both hold raw observations with a station_code; `readings` also has the time of
    arrival, ingested_at, which marks added rows by being null. backfilled_count is the
    number of distinct added rows of a date. Neither feed is changed.
    """
    run, staging = new_run(root)
    tables = WeatherTables(readings)
    tables.stage(staging)
    path = os.path.join(staging, "added")
    silent_hours(parse_observations(delivered), tables.parsed).write.parquet(path)
    added = readings.sparkSession.read.parquet(path)
    tables.parsed = tables.parsed.unionByName(added, allowMissingColumns=True)

    rows = tables.cleaned.withColumn("added", F.col("ingested_at").isNull())
    # A row or two per date.
    parts = partials(rows, ["local_date", "added"], MEASURES, vote_col=None).checkpoint()
    counts = parts.groupBy(F.col("local_date").alias("formatted_date"))
    counts = counts.agg(F.sum(F.when(F.col("added"), F.col(ROW_COUNT)).otherwise(0)).alias("backfilled_count"))
    published = PublishedTables(readings.sparkSession, root, database)
    daily = published.write(daily_table(parts, MEASURES).join(counts, "formatted_date"), "daily_weather", run, "formatted_date")
    published.release(run, ["daily_weather"])
    return daily


def gap_backfill_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table over the stored readings and, where a station was silent, its delivered files."""
    root = os.path.join(work_root(spark), "gap_backfill_refresh")
    deliveries = read_deliveries(spark, base_dir)
    # Rejected files are quarantined there too.
    decoded = decode_to(deliveries, os.path.join(new_run(root)[1], "decoded"))
    rows = lookup_join(observation_rows(decoded), deliveries.select("delivery_id", "station_code"), ["delivery_id"], how="inner")
    rows = rows.drop("delivery_id", "member_name", "line_number", "station")
    return run_backfill_refresh(read_readings(spark, base_dir), rows, root)
