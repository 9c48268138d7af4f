"""Operator edge cases: wind classes, tie-aware mode, bands, rules and the lookup join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.functions.weather import outside_band, wind_strength
from skyledger.operators.joins import lookup_join
from skyledger.operators.quality import first_blocking_failure, validation_report, weather_rules
from skyledger.operators.rollups import tie_aware_mode


@pytest.mark.parametrize(
    "kmh, label",
    [
        (-1.0, None), (0.0, None), (None, None), (5.4, "Calm"), (5.41, "Light Air"), (11.88, "Light Air"),
        (38.52, "Moderate Breeze"), (117.36, "Storm"), (118.0, "Violent Storm"), (1000.0, "Violent Storm"),
    ],
)
def test_wind_classes_are_right_closed(spark, kmh, label):
    df = spark.createDataFrame([(kmh,)], "v double")
    assert df.select(wind_strength(F.col("v")).alias("w")).first()["w"] == label


def test_tie_aware_mode(spark):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("a", None), ("a", None),
            ("b", "x"), ("b", "y"), ("c", None), ("d", "NA"), ("d", "Rain"), ("d", "rain")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r["k"]: (r["m"], r["top_count"]) for r in tie_aware_mode(df, ["k"], "v", "m", tokens=("NA",)).collect()}
    assert got == {"a": ("x", 2), "b": (None, 1), "c": (None, 0), "d": (None, 1)}


@pytest.mark.parametrize(
    "month, value, outside",
    [(1, 20.0, False), (1, 20.01, True), (8, 0.0, False), (8, -0.01, True), (7, None, True), (12, -50.0, False)],
)
def test_seasonal_band_inclusive(spark, month, value, outside):
    df = spark.createDataFrame([(month, value)], "m int, t double")
    assert df.select(outside_band(F.col("t"), F.col("m")).alias("o")).first()["o"] is outside


def _tables(spark, daily_rows, monthly_rows):
    """Made-up daily and monthly rows for the rule checks."""
    daily = spark.createDataFrame(
        daily_rows,
        "formatted_date date, avg_temperature_c double, avg_apparent_temperature_c double, avg_humidity double, "
        "avg_wind_speed_kmh double, avg_visibility_km double, avg_pressure_millibars double, wind_strength string",
    )
    monthly = spark.createDataFrame(
        monthly_rows,
        "month int, avg_temperature_c double, avg_apparent_temperature_c double, avg_humidity double, "
        "avg_visibility_km double, avg_pressure_millibars double, mode_precip_type string",
    )
    return daily, monthly


def test_rules_bounds_are_inclusive(spark):
    import datetime as d

    daily, monthly = _tables(
        spark,
        [(d.date(2016, 8, 1), 50.0, 1.0, 1.0, 0.0, 1.0, 1.0, None), (d.date(2016, 1, 1), -50.0, 1.0, 0.0, 0.0, 1.0, 1.0, None)],
        [(1, -50.0, None, 0.0, 1.0, 1.0, None)],
    )
    report = validation_report(daily, monthly).collect()
    assert first_blocking_failure(report) is None


def test_rules_fail_in_order(spark):
    import datetime as d

    daily, monthly = _tables(
        spark,
        [(d.date(2016, 8, 1), 50.01, 1.0, 1.01, -0.1, 1.0, None, None)],
        [(8, 50.0, 1.0, 0.5, 1.0, None, None)],
    )
    report = validation_report(daily, monthly).collect()
    counts = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in report}
    assert counts[("daily_weather", "temperature_range", "avg_temperature_c")] == 1
    assert counts[("daily_weather", "humidity_range", "avg_humidity")] == 1
    assert counts[("daily_weather", "wind_non_negative", "avg_wind_speed_kmh")] == 1
    assert counts[("monthly_weather", "not_null", "avg_pressure_millibars")] == 1
    failed = first_blocking_failure(report)
    assert (failed["table_name"], failed["rule"], failed["column_name"]) == (
        "daily_weather", "not_null", "avg_pressure_millibars",
    )
    assert len(weather_rules()) == 16


def test_lookup_join_salted_equals_broadcast(spark):
    # A made-up skewed table: key "hot" holds most rows; "none" has no lookup row.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(20)] + [("none", 1), (None, 2)]
    big = spark.createDataFrame(rows, "k string, i int")
    small = spark.createDataFrame([("hot", 1.5), ("cold", 2.5)], "k string, v double")
    plain = lookup_join(big, small, ["k"]).collect()
    salted = lookup_join(big, small, ["k"], broadcast_rows=0, rows_per_task=50).collect()

    def order(t):
        return (t[0] or "", t[1])

    assert sorted(map(tuple, plain), key=order) == sorted(map(tuple, salted), key=order)
    assert len(salted) == len(rows)


def test_dense_row_ids_across_partitions(spark):
    from skyledger.operators.numbering import dense_row_ids

    rows = [(i * 7 % 1000, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = sorted((r["id"], r["k"]) for r in dense_row_ids(df, "k", partitions=5).collect())
    assert [i for i, _ in got] == list(range(1, 1001))
    assert [k for _, k in got] == sorted(k for k, _ in rows)


def test_station_fill_salted_path_matches(spark, odd):
    """Forcing the shuffle-and-salt branch of the per-station fill gives the same daily table."""
    from skyledger.plans import weather_tables

    from .helpers import bag

    expected = weather_tables.daily_weather_by_station(spark, odd).collect()
    spark.conf.set("skyledger.lookup.broadcastRows", "0")
    spark.conf.set("skyledger.lookup.rowsPerTask", "50")
    try:
        salted_df = weather_tables.daily_weather_by_station(spark, odd)
        salted = salted_df.collect()
    finally:
        spark.conf.unset("skyledger.lookup.broadcastRows")
        spark.conf.unset("skyledger.lookup.rowsPerTask")
    assert bag(salted) == bag(expected)


def test_spread_only_scans_with_few_splits(spark, odd):
    from skyledger.sources.tables import read_table, spread

    cores = spark.sparkContext.defaultParallelism
    raw = read_table(spark, odd, "readings").coalesce(1)
    spread_df = spread(raw)
    assert spread_df.rdd.getNumPartitions() == cores
    assert spread_df.count() == raw.count()
    assert spread(spread_df) is spread_df


def test_work_root_is_stable(spark):
    from skyledger.session import work_root

    assert work_root(spark) == work_root(spark)
