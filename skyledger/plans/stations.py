"""Jobs that compare stations and states: gaps, regions, normals, neighbours, the two feeds, and earlier versions.

Raw readings are first reduced to one row per station and hour or day, by
aggregates that combine before they shuffle. Only these small rows, whose number
per station is bounded by the hours or days on record, meet in windows and joins.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.timestamps import STATUS_OK
from skyledger.functions.weather import MEASURES, TEMPERATURE, avg_name, wind_strength
from skyledger.operators.joins import lookup_join
from skyledger.operators.nearest import nearest_points
from skyledger.operators.rollups import combine_means, partials
from skyledger.plans.deliveries import decode_to
from skyledger.plans.observations import parse_observations
from skyledger.plans.weather_tables import daily_weather_by_station, dedupe_readings
from skyledger.session import work_root
from skyledger.sources.deliveries import observation_rows
from skyledger.sources.tables import read_deliveries, read_readings, read_stations

# Two daily means differ when they are further apart than this share of the larger one.
TOLERANCE = 1e-9


def _hour_start(hour: Column) -> Column:
    """Start of an hour that is given as a count since 1970-01-01 00:00, on the local clock."""
    day = F.date_from_unix_date(F.floor(hour / 24).cast("int"))
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.pmod(hour, F.lit(24)).cast("int"), zero, zero)


def reporting_gaps(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station, its reported and missing local hours and the longest silence within its reporting span.

    Every station code of either table gets a row. A station without a readable
    time has null times and zero counts. Of equally long silences the earliest counts.
    """
    parsed = parse_observations(readings.select("station_code", "observed_at"), measures=())
    hour = F.when(F.col("status") == STATUS_OK, F.unix_date("local_date").cast("long") * 24 + F.hour("local_ts"))
    hours = parsed.select("station_code", hour.alias("hour"))
    hours = hours.union(stations.select("station_code", F.lit(None).cast("long"))).distinct()

    before = F.lag("hour").over(Window.partitionBy("station_code").orderBy("hour"))
    gaps = hours.withColumn("gap_start", before + 1).withColumn("gap", F.col("hour") - F.col("gap_start"))
    longest = F.min(F.when(F.col("gap") > 0, F.struct((-F.col("gap")).alias("size"), "gap_start")))
    found = gaps.groupBy("station_code").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count("hour").alias("reported_hours"), longest.alias("longest")
    )
    return found.select(
        "station_code",
        _hour_start(F.col("first")).alias("first_hour"),
        _hour_start(F.col("last")).alias("last_hour"),
        "reported_hours",
        F.coalesce(F.col("last") - F.col("first") + 1 - F.col("reported_hours"), F.lit(0)).alias("missing_hours"),
        F.coalesce(-F.col("longest.size"), F.lit(0)).alias("longest_gap_hours"),
        _hour_start(F.col("longest.gap_start")).alias("longest_gap_start"),
    )


def station_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours without any reading per station, to find stations that fell silent."""
    return reporting_gaps(read_readings(spark, base_dir), read_stations(spark, base_dir))


def daily_weather_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily means per station region; each station weighs the same, however often it reports.

    Stations that are not registered or have no region are left out.
    """
    regions = read_stations(spark, base_dir).where("region_name is not null").select("station_code", "region_name")
    daily = lookup_join(daily_weather_by_station(spark, base_dir), regions, ["station_code"], how="inner")
    means = [F.avg(avg_name(m)).alias(avg_name(m)) for m in MEASURES]
    out = daily.groupBy("region_name", "formatted_date").agg(*means, F.count(F.lit(1)).alias("station_count"))
    out = out.withColumn("wind_strength", wind_strength(F.col(avg_name("wind_speed_kmh"))))
    return out.select("region_name", "formatted_date", *map(avg_name, MEASURES), "wind_strength", "station_count")


def monthly_temperature_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much warmer each month was at a station than the station's mean over all its years.

    Gaps are not filled, since fills would pull months towards the normal. Each day
    weighs the same within a month, and each year within the normal.
    """
    daily = dedupe_readings(spark, base_dir).groupBy("station_code", "local_date").agg(F.avg(TEMPERATURE).alias("mean"))
    year, month = F.year("local_date").alias("year"), F.month("local_date").alias("month")
    months = daily.where("mean is not null").groupBy("station_code", year, month)
    months = months.agg(F.count(F.lit(1)).alias("day_count"), F.avg("mean").alias("avg_temperature_c"))
    years = Window.partitionBy("station_code", "month")
    return months.select(
        "station_code",
        "year",
        "month",
        "day_count",
        "avg_temperature_c",
        F.avg("avg_temperature_c").over(years).alias("normal_c"),
        (F.col("avg_temperature_c") - F.avg("avg_temperature_c").over(years)).alias("anomaly_c"),
        F.count(F.lit(1)).over(years).alias("year_count"),
        F.rank().over(years.orderBy(F.desc("avg_temperature_c"))).alias("warm_rank"),
    )


NEIGHBOURS = 5


def compare_with_neighbours(distinct_readings: DataFrame, stations: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Each station's daily mean temperature beside that of the `count` registered stations nearest to it.

    Gaps are not filled. A day is left out if the station or all its neighbours have no
    temperature then. Readings under unregistered codes take no part.
    """
    days = distinct_readings.groupBy("station_code", F.col("local_date").alias("formatted_date")).agg(F.avg(TEMPERATURE).alias("mean"))
    days = days.where("mean is not null")
    near = nearest_points(stations, "station_code", count)
    around = days.withColumnRenamed("station_code", "neighbour").join(near, "neighbour").groupBy("station_code", "formatted_date")
    around = around.agg(F.count(F.lit(1)).cast("int").alias("neighbour_count"), F.avg("mean").alias("neighbour_avg_temperature_c"))
    return days.join(around, ["station_code", "formatted_date"]).select(
        "station_code",
        "formatted_date",
        F.col("mean").alias("avg_temperature_c"),
        "neighbour_count",
        "neighbour_avg_temperature_c",
        (F.col("mean") - F.col("neighbour_avg_temperature_c")).alias("difference_c"),
    )


def station_neighbour_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily temperatures against the nearest stations, to find sensors that read wrong within the plausible range."""
    return compare_with_neighbours(dedupe_readings(spark, base_dir), read_stations(spark, base_dir))


def daily_history(distinct_readings: DataFrame) -> DataFrame:
    """Every state that the daily means went through as readings arrived, with the days from and to which it held.

    A date gets a new version on each day on which readings of that date arrived; its
    means are over all readings that had arrived by then. What was known at the end of
    a day is every version that began by then and had not ended. Gaps are not filled.
    """
    arrived = distinct_readings.withColumn("valid_from", F.to_date("ingested_at"))
    # One row per date and day of arrival, so a date's window stays small however many readings it has.
    parts = partials(arrived, ["local_date", "valid_from"], MEASURES, vote_col=None)
    versions = Window.partitionBy("local_date").orderBy("valid_from")
    so_far = [F.sum(c).over(versions).alias(c) for c in parts.columns if c not in ("local_date", "valid_from")]
    totals = parts.select("local_date", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"), *so_far)
    means = combine_means(totals, ["local_date", "valid_from", "valid_to"], MEASURES, with_mode=False)
    return means.select(
        F.col("local_date").alias("formatted_date"), "valid_from", "valid_to", F.col("row_count").alias("reading_count"), *map(avg_name, MEASURES)
    )


def daily_weather_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the daily means were known to be on any past day."""
    return daily_history(dedupe_readings(spark, base_dir))


def _station_days(rows: DataFrame) -> DataFrame:
    """Daily means per station over distinct raw rows, nothing filled."""
    parsed = parse_observations(rows).where(F.col("status") == STATUS_OK)
    values = ["summary", "precip_type", *MEASURES, "wind_bearing_deg"]
    distinct = parsed.select("station_code", "local_date", *values).distinct()
    return distinct.groupBy("station_code", "local_date").agg(*[F.avg(m).alias(m) for m in MEASURES])


def feed_differences(readings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per station, month and measure, on how many days two feeds of raw observations disagree, and by how much.

    Only days on which both feeds have a mean are compared. Months without a
    differing day are left out.
    """
    both = _station_days(readings).alias("r").join(_station_days(delivered).alias("d"), ["station_code", "local_date"])
    pairs = [F.struct(F.lit(m).alias("column_name"), F.col(f"r.{m}").alias("r"), F.col(f"d.{m}").alias("d")) for m in MEASURES]
    days = both.select("station_code", "local_date", F.inline(F.array(*pairs))).where("r is not null and d is not null")
    apart = F.abs(F.col("r") - F.col("d"))
    differs = apart > TOLERANCE * F.greatest(F.abs("r"), F.abs("d"))
    year, month = F.year("local_date").alias("year"), F.month("local_date").alias("month")
    return (
        days.groupBy("station_code", year, month, "column_name")
        .agg(
            F.count(F.lit(1)).alias("days_compared"),
            F.count_if(differs).alias("days_differing"),
            F.avg("r").alias("readings_mean"),
            F.avg("d").alias("deliveries_mean"),
            F.max(apart).alias("max_abs_difference"),
        )
        .where("days_differing > 0")
    )


def delivery_vs_readings_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the delivered files and the readings feed disagree on daily means."""
    deliveries = read_deliveries(spark, base_dir)
    decoded = decode_to(deliveries, os.path.join(work_root(spark), "delivery_vs_readings_diff", uuid.uuid4().hex))
    rows = lookup_join(observation_rows(decoded), deliveries.select("delivery_id", "station_code"), ["delivery_id"], how="inner")
    return feed_differences(read_readings(spark, base_dir), rows)
