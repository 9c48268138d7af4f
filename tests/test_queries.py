"""Properties of the registered queries on the stored tables, where no SQL states the result.

Each test checks a query against a brute-force recomputation, an exact
identity between outputs, or a round trip.
"""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.functions.weather import MISSING_TOKENS
from skyledger.plans import profiles, refresh, weather_tables

from .helpers import bag, close


@pytest.fixture(scope="module")
def raw_rows(odd):
    return pq.read_table(f"{odd}/readings.parquet").to_pylist()


def test_parse_status_counts_sum_to_rows(spark, odd):
    prof = profiles.offset_form_profile(spark, odd).collect()
    total = spark.read.parquet(f"{odd}/readings.parquet").count()
    assert sum(r["row_count"] for r in prof) == total
    assert {r["utc_offset"] for r in prof if r["status"] == "ok"} >= {"+01:00", "+02:00"}


def test_missing_value_profile_brute_force(spark, odd, raw_rows):
    got = {r["column_name"]: r for r in profiles.missing_value_profile(spark, odd).collect()}
    assert len(got) == 12
    for col, row in got.items():
        values = [r[col] for r in raw_rows]
        assert row["row_count"] == len(values)
        assert row["null_count"] == sum(v is None for v in values)
        assert row["nan_count"] == sum(isinstance(v, float) and math.isnan(v) for v in values)
        assert row["token_count"] == sum(isinstance(v, str) and v in MISSING_TOKENS for v in values)
        assert row["missing_count"] == row["null_count"] + row["nan_count"] + row["token_count"]


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_duplicate_profile_brute_force(spark, odd, raw_rows):
    cols = list(raw_rows[0])
    per_station = collections.defaultdict(collections.Counter)
    for r in raw_rows:
        per_station[r["station_code"]][tuple(_key(r[c]) for c in cols)] += 1
    got = {r["station_code"]: r for r in profiles.duplicate_profile(spark, odd).collect()}
    assert set(got) == set(per_station)
    for station, counter in per_station.items():
        assert got[station]["row_count"] == sum(counter.values())
        assert got[station]["distinct_rows"] == len(counter)


def test_orphans_and_coverage(spark, odd):
    stations = {r["station_code"] for r in spark.read.parquet(f"{odd}/stations.parquet").collect()}
    orphans = profiles.orphan_station_codes(spark, odd).collect()
    assert all(r["station_code"] not in stations for r in orphans)
    coverage = {r["station_code"]: r for r in profiles.station_coverage(spark, odd).collect()}
    for r in orphans:
        if r["source"] == "readings":
            assert coverage[r["station_code"]]["known"] is False
            assert coverage[r["station_code"]]["row_count"] == r["row_count"]


def test_enrich_keeps_every_reading(spark, odd):
    enriched = profiles.readings_station_enrich(spark, odd)
    assert enriched.count() == spark.read.parquet(f"{odd}/readings.parquet").count()
    unmatched = enriched.where(F.col("station_name").isNull()).select("station_code").distinct().collect()
    orphans = {r["station_code"] for r in profiles.orphan_station_codes(spark, odd).collect() if r["source"] == "readings"}
    assert {r["station_code"] for r in unmatched} <= orphans


def test_dedupe_copies_cover_readable_rows(spark, odd):
    dedup = weather_tables.dedupe_readings(spark, odd)
    parsed = weather_tables.parse_observed_at(spark, odd)
    ok = parsed.where(F.col("status") == "ok").count()
    assert dedup.agg(F.sum("copies")).first()[0] == ok
    assert dedup.groupBy(*[c for c in dedup.columns if c != "copies"]).count().where("count > 1").count() == 0


def test_counts_add_up(spark, odd):
    daily = weather_tables.daily_weather(spark, odd)
    n_days = daily.count()
    hist = weather_tables.wind_class_histogram(spark, odd).collect()
    assert sum(r["day_count"] for r in hist) == n_days
    by_month = weather_tables.outlier_count_by_month(spark, odd).collect()
    assert sum(r["day_count"] for r in by_month) == n_days
    assert sum(r["outlier_days"] for r in by_month) == weather_tables.seasonal_outliers(spark, odd).count()
    station_daily = weather_tables.daily_weather_by_station(spark, odd)
    per_station = dict(station_daily.groupBy("station_code").count().collect())
    classes = weather_tables.station_wind_class_days(spark, odd).collect()
    sums = collections.Counter()
    for r in classes:
        sums[r["station_code"]] += r["day_count"]
    assert dict(sums) == per_station


def test_preview_and_ids(spark, sf0001):
    daily = weather_tables.daily_weather(spark, sf0001).collect()
    preview = weather_tables.preview_daily(spark, sf0001).collect()
    assert [r["formatted_date"] for r in preview] == [r["formatted_date"] for r in daily[:10]]
    with_id = weather_tables.daily_weather_with_id(spark, sf0001).orderBy("id").collect()
    assert [r["id"] for r in with_id] == list(range(1, len(daily) + 1))
    assert [r["formatted_date"] for r in with_id] == [r["formatted_date"] for r in daily]


def test_year_month_pools_to_monthly_rows(spark, odd):
    ym = weather_tables.year_month_weather(spark, odd)
    rows = weather_tables.daily_reading_counts(spark, odd)
    assert ym.select("month").distinct().count() == weather_tables.monthly_weather(spark, odd).count()
    kept = rows.agg(F.sum("kept_rows")).first()[0]
    cleaned = weather_tables.month_tables(spark, odd).cleaned.count()
    assert kept == cleaned


def test_variant_diff_matches_tables(spark, odd):
    a = {r["formatted_date"]: r for r in weather_tables.daily_weather(spark, odd).collect()}
    b = {r["formatted_date"]: r for r in weather_tables.daily_weather_global_fill(spark, odd).collect()}
    assert set(a) == set(b)
    expected = set()
    for d in a:
        for c in ("avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity", "avg_wind_speed_kmh",
                  "avg_visibility_km", "avg_pressure_millibars"):
            va, vb = a[d][c], b[d][c]
            if (va is None) != (vb is None) or (va is not None and abs(va - vb) > 1e-9 * max(abs(va), abs(vb))):
                expected.add((d, c))
    got = {(r["formatted_date"], r["column_name"]) for r in weather_tables.variant_daily_diff(spark, odd).collect()}
    assert got == expected


def test_fill_impact_counts_gaps(spark, odd):
    parsed = weather_tables.month_tables(spark, odd).parsed
    got = {(r["variant"], r["column_name"]): r for r in weather_tables.fill_impact(spark, odd).collect()}
    ok = parsed.where(F.col("status") == "ok")
    for column in ("temperature_c", "humidity", "visibility_km"):
        gaps = ok.where(F.col(column).isNull()).count()
        assert got[("A", column)]["filled_count"] + got[("A", column)]["unfilled_count"] == gaps


def test_late_arrivals_brute_force(spark, sf0001):
    import datetime as dt

    got = {r["station_code"]: r for r in profiles.late_arrivals(spark, sf0001).collect()}
    parsed = weather_tables.month_tables(spark, sf0001).parsed
    rows = parsed.where((F.col("status") == "ok") & F.col("utc_offset").isNotNull()).select(
        "station_code", "local_ts", "utc_offset", "ingested_at"
    ).collect()
    expected = collections.defaultdict(list)
    for r in rows:
        sign = -1 if r["utc_offset"][0] == "-" else 1
        offset = dt.timedelta(minutes=sign * (int(r["utc_offset"][1:3]) * 60 + int(r["utc_offset"][4:6])))
        expected[r["station_code"]].append((r["ingested_at"] - (r["local_ts"] - offset)).total_seconds() / 3600)
    assert set(got) == set(expected)
    for station, delays in expected.items():
        assert got[station]["rows_checked"] == len(delays)
        assert got[station]["late_rows"] == sum(d > 24 for d in delays)
        assert close(got[station]["max_delay_hours"], max(delays), 1e-9)


def test_staged_roundtrip_is_exact(spark, odd, tmp_path):
    tables = weather_tables.month_tables(spark, odd, shared=True)
    # Fixed first, since the order of a sum can change its last digit.
    tables.daily, tables.monthly = tables.daily.checkpoint(), tables.monthly.checkpoint()
    for table, back in zip((tables.daily, tables.monthly), refresh.csv_roundtrip(tables, str(tmp_path)), strict=True):
        assert collections.Counter(back.collect()) == collections.Counter(table.collect())
    back = refresh.staged_roundtrip(spark, odd).collect()
    assert bag(back) == bag(tables.daily.collect())
    assert any(r["wind_strength"] is None for r in back)


def test_table_replace_and_scan(spark, odd):
    daily = weather_tables.daily_weather(spark, odd).collect()
    loaded = refresh.table_replace_rerun(spark, odd).collect()
    assert bag(loaded) == bag(daily)
    assert "id" not in refresh.table_replace_rerun(spark, odd).columns
    monthly = weather_tables.monthly_weather(spark, odd).collect()
    assert bag(refresh.table_scan_monthly(spark, odd).collect()) == bag(monthly)


def test_observations_store_rerun_keeps_rows(spark, odd):
    counts = refresh.observations_store(spark, odd).collect()
    assert sum(r["row_count"] for r in counts) == spark.read.parquet(f"{odd}/readings.parquet").count()
    parsed = weather_tables.parse_observed_at(spark, odd)
    bad = parsed.where(F.col("status") != "ok").count()
    assert [r["row_count"] for r in counts if r["year"] is None] == [bad]


def test_outlier_export_round_trip(spark, odd):
    import datetime as dt

    exported = refresh.outlier_export(spark, odd, dt.date(2024, 3, 9)).collect()
    expected = weather_tables.seasonal_outliers(spark, odd).collect()
    assert bag(exported, 12) == bag(expected, 12)


def test_full_refresh_gate(spark, tmp_path):
    # Made-up rows: the first run passes every blocking rule, the second has a day with humidity 1.5.
    rows = [("2016-01-01 00:00:00.000 +0100", "snow", -2.0, -4.0, 0.5, 4.0, 8.0, 1000.0),
            ("2016-01-15 12:00:00.000 +0100", "rain", 26.0, 24.0, 0.75, 0.0, 10.0, 1020.0)]
    schema = ("observed_at string, precip_type string, temperature_c double, apparent_temperature_c double, "
              "humidity double, wind_speed_kmh double, visibility_km double, pressure_millibars double")
    good = spark.createDataFrame(rows, schema)
    root = str(tmp_path)
    for _ in range(2):
        result = refresh.run_refresh(good, root, database="gate_test")
        assert result.published and result.outlier_rows == 1 and result.outliers_written
    published = spark.table("gate_test.daily_weather").collect()
    bad = spark.createDataFrame(rows + [("2016-02-01 00:00:00.000 +0100", "rain", 1.0, 1.0, 1.5, 1.0, 1.0, 1.0)], schema)
    with pytest.raises(refresh.ValidationError, match="humidity_range"):
        refresh.run_refresh(bad, root, database="gate_test")
    assert bag(spark.table("gate_test.daily_weather").collect()) == bag(published)
    with pytest.raises(refresh.ValidationError, match="seasonal_band"):
        refresh.run_refresh(good, root, outlier_policy=refresh.FAIL, database="gate_test")


def test_jdbc_replace_keeps_one_copy(spark, sf0001):
    """Both rollups loaded twice into an in-process database (embedded Derby, no server)."""
    from skyledger.sources import sinks

    url = "jdbc:derby:memory:weather_jdbc_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    daily = weather_tables.daily_weather(spark, sf0001)
    monthly = weather_tables.monthly_weather(spark, sf0001)
    for _ in range(2):
        sinks.replace_jdbc_table(daily, url, "DAILY_WEATHER", props)
        sinks.replace_jdbc_table(monthly, url, "MONTHLY_WEATHER", props)
    back = sinks.read_jdbc_table(spark, url, "DAILY_WEATHER", props)
    assert bag(back.collect()) == bag(daily.collect())
    assert bag(sinks.read_jdbc_table(spark, url, "MONTHLY_WEATHER", props).collect()) == bag(monthly.collect())
