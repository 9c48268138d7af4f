"""Profiles of the raw observations and the station register.

These size and explain the cleaning: how values are missing, which time forms
and offsets occur, how many lines repeat, which stations report when, how late
lines arrive and which station codes match no registered station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.timestamps import STATUS_OK, utc_instant, with_parsed_time
from skyledger.functions.weather import MISSING_TOKENS
from skyledger.operators.joins import lookup_join
from skyledger.sources.tables import read_deliveries, read_readings, read_stations

STATION_ATTRIBUTES = ("station_name", "region_name", "latitude", "longitude", "elevation_m")


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: nulls, NaN values (doubles) and missing-value tokens (strings), in one pass."""
    readings = read_readings(spark, base_dir)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, field in enumerate(readings.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        nan = F.lit(0)
        tok = F.lit(0)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_nan{i}"))
            nan = F.col(f"_nan{i}")
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.isin(*MISSING_TOKENS)).alias(f"_tok{i}"))
            tok = F.col(f"_tok{i}")
        entries.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.col(f"_null{i}").cast("long").alias("null_count"),
                nan.cast("long").alias("nan_count"),
                tok.cast("long").alias("token_count"),
            )
        )
    out = readings.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.withColumn("missing_count", F.col("null_count") + F.col("nan_count") + F.col("token_count"))


def offset_form_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per parse status and stated UTC offset."""
    parsed = with_parsed_time(read_readings(spark, base_dir).select("observed_at"))
    return parsed.groupBy("status", "utc_offset").agg(F.count(F.lit(1)).alias("row_count"))


def readings_station_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw reading with its station's attributes; unmatched codes keep null attributes.

    The station register grows with the data, so it is broadcast only after a
    size check; beyond it the join shuffles and salts the hot station codes.
    """
    readings = read_readings(spark, base_dir)
    stations = read_stations(spark, base_dir).select("station_code", *STATION_ATTRIBUTES)
    joined = lookup_join(readings, stations, ["station_code"])
    return joined.select(*readings.columns, *STATION_ATTRIBUTES)


def duplicate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station code: rows, distinct rows over all twelve columns as stored, and repeats.

    The distinct step shuffles by the whole row, so the hot station spreads over
    all tasks; the per-station step then sees one partial count per distinct row.
    """
    readings = read_readings(spark, base_dir)
    distinct = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = distinct.groupBy("station_code").agg(
        F.sum("_copies").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return out.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station code in the readings: rows, readable days, date range and whether it is registered."""
    parsed = with_parsed_time(read_readings(spark, base_dir).select("observed_at", "station_code"))
    ok_date = F.when(F.col("status") == STATUS_OK, F.col("local_date"))
    per_day = parsed.groupBy("station_code", ok_date.alias("d")).agg(F.count(F.lit(1)).alias("_n"))
    cover = per_day.groupBy("station_code").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count("d").cast("long").alias("day_count"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    registered = read_stations(spark, base_dir).select("station_code", F.lit(True).alias("_known"))
    joined = lookup_join(cover, registered, ["station_code"])
    return joined.select(
        "station_code", "row_count", "day_count", "first_date", "last_date",
        F.coalesce("_known", F.lit(False)).alias("known"),
    )


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: readable rows with an offset, how many arrived over 24 hours late, and the worst delay."""
    parsed = with_parsed_time(read_readings(spark, base_dir).select("observed_at", "station_code", "ingested_at"))
    rows = parsed.where((F.col("status") == STATUS_OK) & F.col("utc_offset").isNotNull())
    instant = utc_instant(F.col("local_ts"), F.col("utc_offset"))
    delay = F.timestamp_diff("MICROSECOND", instant, F.col("ingested_at")) / F.lit(3_600_000_000.0)
    return (
        rows.withColumn("_delay", delay)
        .groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("rows_checked"),
            F.count_if(F.col("_delay") > 24).cast("long").alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def orphan_station_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station codes of readings and deliveries that match no registered station, with row counts.

    Codes are counted first (a partial aggregate, so the hot code costs one row
    per task), then anti-joined with the register.
    """
    registered = read_stations(spark, base_dir).select("station_code")

    def orphans(source: str, df: DataFrame) -> DataFrame:
        counts = df.groupBy("station_code").agg(F.count(F.lit(1)).alias("row_count"))
        return counts.join(registered, "station_code", "left_anti").select(
            F.lit(source).alias("source"), "station_code", "row_count"
        )

    return orphans("readings", read_readings(spark, base_dir)).unionByName(
        orphans("deliveries", read_deliveries(spark, base_dir).select("station_code"))
    )
