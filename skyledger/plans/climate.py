"""Climate figures per station: yearly indices, wind roses and a temperature forecast.

All start from de-duplicated readings. These are reduced to one row per station and
day, or station and wind class, before anything is compared, so a station with a
third of all readings gives no larger groups than any other.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import TEMPERATURE, TEMPERATURE_RANGE, WIND_SPEED, month_values, wind_strength
from skyledger.plans.weather_tables import dedupe_readings
from skyledger.session import run_folder

COMPASS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")
HEATING_LIMIT_C = 18.0
FIRST_FORECAST = dt.date(2016, 1, 1)
# A station's own offset counts in full only when it rests on many more days than this.
OFFSET_DAYS = 10


def station_days(readings: DataFrame) -> DataFrame:
    """Lowest, highest and mean temperature per station and local date; impossible values count as missing."""
    possible = readings.where(F.col(TEMPERATURE).between(*TEMPERATURE_RANGE))
    measures = [F.min(TEMPERATURE).alias("low"), F.max(TEMPERATURE).alias("high"), F.avg(TEMPERATURE).alias("mean")]
    return possible.groupBy("station_code", "local_date").agg(*measures)


def climate_indices(readings: DataFrame) -> DataFrame:
    """Frost, ice and summer days, tropical nights and heating degree days per station and calendar year."""
    cold = F.when(F.col("mean") < HEATING_LIMIT_C, HEATING_LIMIT_C - F.col("mean")).otherwise(0.0)
    return station_days(readings).groupBy("station_code", F.year("local_date").alias("year")).agg(
        F.count(F.lit(1)).alias("day_count"),
        F.count_if(F.col("low") < 0).alias("frost_days"),
        F.count_if(F.col("high") < 0).alias("ice_days"),
        F.count_if(F.col("high") > 25).alias("summer_days"),
        F.count_if(F.col("low") > 20).alias("tropical_nights"),
        F.sum(cold).alias("heating_degree_days"),
    )


def compass_point(bearing: Column) -> Column:
    """The nearest of the 16 compass points for a bearing in degrees, clockwise from north."""
    width = 360 / len(COMPASS)
    nearest = F.floor(F.pmod(bearing, F.lit(360)) / width + 0.5).cast("int") % len(COMPASS)
    return F.get(F.array(*map(F.lit, COMPASS)), nearest)


def wind_rose(readings: DataFrame) -> DataFrame:
    """How often and how strongly the wind blows from each direction at a station; still air has no direction."""
    speed = F.col(WIND_SPEED)
    known = readings.where((speed == 0) | ((speed > 0) & F.col("wind_bearing_deg").isNotNull()))
    direction = F.when(speed > 0, compass_point(F.col("wind_bearing_deg"))).alias("direction")
    found = known.groupBy("station_code", direction, wind_strength(speed).alias("wind_strength")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg(speed).alias("avg_wind_speed_kmh")
    )
    share = F.col("reading_count") / F.sum("reading_count").over(Window.partitionBy("station_code"))
    return found.select("station_code", "direction", "wind_strength", "reading_count", share.alias("share"), "avg_wind_speed_kmh")


def forecast_temperatures(days: DataFrame, first_date: dt.date) -> DataFrame:
    """Each station's mean temperature from `first_date` on, forecast from earlier days only.

    `days` holds station_code, local_date and mean, and is read three times. What is
    normal for a day is the mean of its month plus the station's offset from it, both
    from the days before `first_date`. The forecast adds what is left of the last known
    day's deviation, which fades by the same factor each day. `baseline_c` repeats the
    last known day. Without any earlier day, the forecast is the baseline, or 0.
    """
    past = F.col("local_date") < F.lit(first_date)
    # At most twelve means reach the driver.
    months = days.where(past).groupBy(F.month("local_date").alias("month")).agg(F.sum("mean").alias("total"), F.count("mean").alias("n")).collect()
    overall = sum(m.total for m in months) / sum(m.n for m in months) if months else 0.0
    usual = month_values({m: overall for m in range(1, 13)} | {m.month: m.total / m.n for m in months})

    station = Window.partitionBy("station_code")
    earlier = station.orderBy("local_date")
    deviation = F.when(past, F.col("mean") - F.col("usual"))
    offset = F.coalesce(F.sum(deviation).over(station), F.lit(0.0)) / (F.count(deviation).over(station) + OFFSET_DAYS)
    rows = days.withColumn("usual", F.try_element_at(usual, F.month("local_date"))).withColumn("normal", F.col("usual") + offset)
    rows = rows.withColumns(
        {
            "baseline_c": F.lag("mean").over(earlier),
            "last": F.lag(F.col("mean") - F.col("normal")).over(earlier),
            "gap": F.date_diff("local_date", F.lag("local_date").over(earlier)),
        }
    )
    now, last = F.col("mean") - F.col("normal"), F.col("last")
    kept = rows.where(past & (F.col("gap") == 1)).agg(F.sum(now * last) / F.nullif(F.sum(last * last), F.lit(0.0))).first()[0]
    fading = min(max(kept, 0.0), 1.0) if kept is not None else float(not months)
    forecast = F.col("normal") + F.coalesce(last * F.pow(F.lit(fading), F.col("gap")), F.lit(0.0))
    return rows.where(~past).select(
        "station_code", F.col("local_date").alias("formatted_date"), F.col("mean").alias("actual_c"), "baseline_c", forecast.alias("predicted_c")
    )


def yearly_climate_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly climate indices of all stations in the stored readings."""
    return climate_indices(dedupe_readings(spark, base_dir))


def station_wind_rose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wind roses of all stations in the stored readings."""
    return wind_rose(dedupe_readings(spark, base_dir))


def temperature_forecast(spark: SparkSession, base_dir: str, first_date: dt.date = FIRST_FORECAST) -> DataFrame:
    """Day-ahead temperature forecasts for all stations in the stored readings."""
    path = os.path.join(run_folder(spark, "temperature_forecast"), "days")
    station_days(dedupe_readings(spark, base_dir)).drop("low", "high").write.parquet(path)
    return forecast_temperatures(spark.read.parquet(path), first_date)
