"""Reference SQL for DuckDB that states what the queries return.

The SQL is written independently of the Spark plans (plain GROUP BY, DISTINCT,
joins and window ranking over the stored tables), so comparing the two checks
the Spark operators. The `.sql` files in `sql/` are templates: the parse of raw
observation rows, the cleaned rows of each fill policy, and the daily and
monthly rollups; the functions below compose them for each query and select
exactly the query's columns.
"""

from __future__ import annotations

from importlib import resources

DAILY_COLUMNS = (
    "formatted_date, avg_temperature_c, avg_apparent_temperature_c, avg_humidity, avg_wind_speed_kmh, "
    "avg_visibility_km, avg_pressure_millibars, wind_strength"
)
MONTHLY_MEASURE_COLUMNS = (
    "avg_temperature_c, avg_apparent_temperature_c, avg_humidity, avg_visibility_km, avg_pressure_millibars"
)
READING_COLUMNS = (
    "observed_at, station_code, summary, precip_type, temperature_c, apparent_temperature_c, humidity, "
    "wind_speed_kmh, wind_bearing_deg, visibility_km, pressure_millibars, ingested_at"
)
MEASURES = (
    "temperature_c", "apparent_temperature_c", "humidity", "wind_speed_kmh", "visibility_km", "pressure_millibars",
)
BANDS = {1: (-50, 20), 2: (-50, 20), 3: (-40, 25), 4: (-30, 30), 5: (-20, 35), 6: (-5, 35), 7: (-1, 40),
         8: (0, 50), 9: (-10, 50), 10: (-20, 40), 11: (-40, 30), 12: (-50, 20)}


def _sql(name: str) -> str:
    return resources.files("skyledger.plans").joinpath("sql", name).read_text()


def parsed_sql(source: str = "readings") -> str:
    """Raw rows of `source` (a table name or a parenthesised query) with parse status and local time."""
    return _sql("parsed_observations.sql").replace("{source}", source)


def cleaned_sql(source: str = "readings", policy: str = "month", by_station: bool = False) -> str:
    """Cleaned observations of a fill policy: `month` (month-of-year means) or `global` (whole-table means)."""
    if policy == "global":
        return _sql("cleaned_global_fill.sql").replace("{parsed}", parsed_sql(source))
    keys = "station_code, month" if by_station else "month"
    return _sql("cleaned_month_fill.sql").replace("{parsed}", parsed_sql(source)).replace("{fill_keys}", keys)


def daily_sql(cleaned: str, by_station: bool = False) -> str:
    sql = _sql("daily_weather.sql").replace("{cleaned}", cleaned).replace("{wind_strength}", _sql("wind_strength.sql"))
    return sql.replace("{key_select}", "station_code, " if by_station else "")


def grouped_sql(cleaned: str, keys: str, time_keys: str) -> str:
    """Means over cleaned rows per `keys` plus the tie-aware precipitation mode and its top count."""
    sql = _sql("monthly_weather.sql").replace("{cleaned}", cleaned)
    return sql.replace("{time_keys}", time_keys).replace("{keys}", keys)


def monthly_sql(cleaned: str) -> str:
    return grouped_sql(cleaned, "month", "month(local_date) AS month")


def daily_weather_sql(source: str = "readings") -> str:
    return f"SELECT {DAILY_COLUMNS} FROM ({daily_sql(cleaned_sql(source))})"


def monthly_weather_sql(source: str = "readings") -> str:
    return f"SELECT month, {MONTHLY_MEASURE_COLUMNS}, mode_precip_type FROM ({monthly_sql(cleaned_sql(source))})"


def _band_case(value: str, month: str) -> str:
    """SQL predicate: value is null or outside its month's inclusive band."""
    arms = " ".join(f"WHEN {m} THEN {value} BETWEEN {lo} AND {hi}" for m, (lo, hi) in BANDS.items())
    return f"NOT coalesce(CASE {month} {arms} END, false)"


def _validation_sql(daily: str, monthly: str, group: str | None = None) -> str:
    d = [("not_null", c, f"{c} IS NULL") for c in (
        "avg_temperature_c", "avg_apparent_temperature_c", "avg_humidity", "avg_wind_speed_kmh",
        "avg_visibility_km", "avg_pressure_millibars")]
    m = [("not_null", c, f"{c} IS NULL") for c in (
        "avg_temperature_c", "avg_humidity", "avg_visibility_km", "avg_pressure_millibars")]
    d += [("temperature_range", "avg_temperature_c", "avg_temperature_c < -50 OR avg_temperature_c > 50"),
          ("humidity_range", "avg_humidity", "avg_humidity < 0 OR avg_humidity > 1"),
          ("wind_non_negative", "avg_wind_speed_kmh", "avg_wind_speed_kmh < 0"),
          ("seasonal_band", "avg_temperature_c", _band_case("avg_temperature_c", "month(formatted_date)"))]
    m += [("temperature_range", "avg_temperature_c", "avg_temperature_c < -50 OR avg_temperature_c > 50"),
          ("humidity_range", "avg_humidity", "avg_humidity < 0 OR avg_humidity > 1")]
    lead = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    parts = [
        f"SELECT {lead}'{table}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {pred}) AS BIGINT) AS violations FROM ({src}){tail}"
        for table, src, rules in (("daily_weather", daily, d), ("monthly_weather", monthly, m))
        for rule, col, pred in rules
    ]
    return "\nUNION ALL\n".join(parts)


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the stored tables."""
    month_clean = cleaned_sql()
    global_clean = cleaned_sql(policy="global")
    station_clean = cleaned_sql(by_station=True)
    daily = daily_sql(month_clean)
    daily_b = daily_sql(global_clean)
    station_daily = daily_sql(station_clean, by_station=True)
    monthly = monthly_sql(month_clean)
    parsed = parsed_sql()
    q: dict[str, str] = {}

    q["daily_weather"] = f"SELECT {DAILY_COLUMNS} FROM ({daily})"
    q["monthly_weather"] = f"SELECT month, {MONTHLY_MEASURE_COLUMNS}, mode_precip_type FROM ({monthly})"
    q["daily_weather_global_fill"] = f"SELECT {DAILY_COLUMNS} FROM ({daily_b})"
    q["monthly_weather_global_fill"] = (
        f"SELECT month, {MONTHLY_MEASURE_COLUMNS}, mode_precip_type FROM ({monthly_sql(global_clean)})"
    )
    q["daily_weather_by_station"] = f"SELECT station_code, {DAILY_COLUMNS} FROM ({station_daily})"
    q["monthly_weather_by_station"] = (
        f"SELECT station_code, month, {MONTHLY_MEASURE_COLUMNS}, mode_precip_type FROM "
        f"({grouped_sql(station_clean, 'station_code, month', 'month(local_date) AS month')})"
    )
    q["year_month_weather"] = (
        f"SELECT year, month, {MONTHLY_MEASURE_COLUMNS}, mode_precip_type FROM "
        f"({grouped_sql(month_clean, 'year, month', 'year(local_date) AS year, month(local_date) AS month')})"
    )
    q["monthly_precip_mode"] = f"SELECT month, mode_precip_type, top_count FROM ({monthly})"
    q["daily_precip_mode"] = (
        "SELECT formatted_date, mode_precip_type, top_count FROM "
        f"({grouped_sql(month_clean, 'formatted_date', 'local_date AS formatted_date')})"
    )
    q["validation_report"] = _validation_sql(daily, monthly)
    q["validation_report_global_fill"] = _validation_sql(daily_b, monthly_sql(global_clean))
    station_monthly = grouped_sql(station_clean, "station_code, month", "month(local_date) AS month")
    q["station_validation_report"] = (
        f"SELECT * FROM ({_validation_sql(station_daily, station_monthly, 'station_code')}) WHERE violations > 0"
    )
    q["seasonal_outliers"] = (
        f"SELECT {DAILY_COLUMNS}, month(formatted_date) AS month FROM ({daily}) "
        f"WHERE {_band_case('avg_temperature_c', 'month(formatted_date)')}"
    )
    q["station_outlier_days"] = (
        "SELECT station_code, formatted_date, avg_temperature_c, month(formatted_date) AS month "
        f"FROM ({station_daily}) WHERE {_band_case('avg_temperature_c', 'month(formatted_date)')}"
    )
    q["outlier_count_by_month"] = (
        "SELECT month(formatted_date) AS month, count(*) AS day_count, "
        f"count(*) FILTER (WHERE {_band_case('avg_temperature_c', 'month(formatted_date)')}) AS outlier_days "
        f"FROM ({daily}) GROUP BY 1"
    )
    q["wind_class_histogram"] = f"SELECT wind_strength, count(*) AS day_count FROM ({daily}) GROUP BY 1"
    q["station_wind_class_days"] = (
        f"SELECT station_code, wind_strength, count(*) AS day_count FROM ({station_daily}) GROUP BY 1, 2"
    )
    q["daily_weather_with_id"] = (
        f"SELECT CAST(row_number() OVER (ORDER BY formatted_date) AS INTEGER) AS id, {DAILY_COLUMNS} FROM ({daily})"
    )
    q["preview_daily"] = f"SELECT {DAILY_COLUMNS} FROM ({daily}) ORDER BY formatted_date LIMIT 10"
    q["parse_observed_at"] = f"SELECT observed_at, status, local_ts, local_date, month, utc_offset FROM ({parsed})"
    q["unparseable_timestamps"] = (
        f"SELECT observed_at, count(*) AS row_count FROM ({parsed}) WHERE status = 'unparseable' GROUP BY 1"
    )
    q["offset_form_profile"] = f"SELECT status, utc_offset, count(*) AS row_count FROM ({parsed}) GROUP BY 1, 2"
    q["dedupe_readings"] = (
        "SELECT local_date, station_code, summary, precip_type, temperature_c, apparent_temperature_c, humidity, "
        "wind_speed_kmh, wind_bearing_deg, visibility_km, pressure_millibars, ingested_at, count(*) AS copies "
        f"FROM ({parsed}) WHERE status = 'ok' GROUP BY ALL"
    )
    q["monthly_fill_means"] = (
        "SELECT month, avg(temperature_c) AS mean_temperature_c, avg(humidity) AS mean_humidity, "
        "avg(wind_speed_kmh) AS mean_wind_speed_kmh, avg(visibility_km) AS mean_visibility_km, "
        f"avg(pressure_millibars) AS mean_pressure_millibars FROM ({parsed}) WHERE status = 'ok' GROUP BY month"
    )
    q["global_fill_means"] = (
        "SELECT avg(temperature_c) AS mean_temperature_c, avg(humidity) AS mean_humidity, "
        f"avg(wind_speed_kmh) AS mean_wind_speed_kmh FROM ({parsed}) WHERE status <> 'unparseable'"
    )
    profile_rows = []
    for col, kind in zip(READING_COLUMNS.split(", "), (
            "s", "s", "s", "s", "d", "d", "d", "d", "i", "d", "d", "t")):
        nan = f"count(*) FILTER (WHERE isnan({col}))" if kind == "d" else "0"
        tok = (f"count(*) FILTER (WHERE {col} IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', "
               "'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))"
               if kind == "s" else "0")
        profile_rows.append(
            f"SELECT '{col}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
            f"CAST({nan} AS BIGINT) AS nan_count, CAST({tok} AS BIGINT) AS token_count FROM readings"
        )
    q["missing_value_profile"] = (
        "SELECT *, null_count + nan_count + token_count AS missing_count FROM ("
        + " UNION ALL ".join(profile_rows) + ")"
    )
    q["duplicate_profile"] = (
        "SELECT station_code, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows "
        f"FROM (SELECT {READING_COLUMNS}, count(*) AS n FROM readings GROUP BY ALL) GROUP BY station_code"
    )
    q["orphan_station_codes"] = (
        "SELECT 'readings' AS source, station_code, count(*) AS row_count FROM readings "
        "WHERE station_code NOT IN (SELECT station_code FROM stations) GROUP BY 2 "
        "UNION ALL SELECT 'deliveries', station_code, count(*) FROM deliveries "
        "WHERE station_code NOT IN (SELECT station_code FROM stations) GROUP BY 2"
    )
    q["station_coverage"] = (
        "SELECT p.station_code, count(*) AS row_count, count(DISTINCT CASE WHEN status = 'ok' THEN local_date END) "
        "AS day_count, min(CASE WHEN status = 'ok' THEN local_date END) AS first_date, "
        "max(CASE WHEN status = 'ok' THEN local_date END) AS last_date, "
        "bool_or(s.station_code IS NOT NULL) AS known "
        f"FROM ({parsed}) p LEFT JOIN stations s ON p.station_code = s.station_code GROUP BY p.station_code"
    )
    q["readings_station_enrich"] = (
        f"SELECT {', '.join('r.' + c for c in READING_COLUMNS.split(', '))}, s.station_name, s.region_name, "
        "s.latitude, s.longitude, s.elevation_m FROM readings r LEFT JOIN stations s ON r.station_code = s.station_code"
    )
    q["late_arrivals"] = (
        "SELECT station_code, count(*) AS rows_checked, count(*) FILTER (WHERE delay > 24) AS late_rows, "
        "max(delay) AS max_delay_hours FROM ("
        "SELECT station_code, (epoch_us(ingested_at) - epoch_us(local_ts - to_minutes("
        "CAST((CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        "(CAST(substr(utc_offset, 2, 2) AS INTEGER) * 60 + CAST(substr(utc_offset, 5, 2) AS INTEGER)) AS BIGINT))"
        f")) / 3600000000.0 AS delay FROM ({parsed}) WHERE status = 'ok' AND utc_offset IS NOT NULL"
        ") GROUP BY station_code"
    )
    q["daily_reading_counts"] = (
        "SELECT r.local_date AS formatted_date, r.raw_rows, coalesce(k.kept_rows, 0) AS kept_rows, r.stations FROM "
        f"(SELECT local_date, count(*) AS raw_rows, count(DISTINCT station_code) AS stations FROM ({parsed}) "
        "WHERE status = 'ok' GROUP BY 1) r LEFT JOIN "
        f"(SELECT local_date, count(*) AS kept_rows FROM ({month_clean}) GROUP BY 1) k USING (local_date)"
    )
    fill_a = " UNION ALL ".join(
        f"SELECT 'A' AS variant, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL AND has > 0) AS filled_count, "
        f"count(*) FILTER (WHERE {c} IS NULL AND has = 0) AS unfilled_count FROM "
        f"(SELECT {c}, count({c}) OVER (PARTITION BY month) AS has FROM ({parsed}) WHERE status = 'ok')"
        for c in ("temperature_c", "humidity", "wind_speed_kmh", "visibility_km", "pressure_millibars")
    )
    fill_b = " UNION ALL ".join(
        f"SELECT 'B', '{c}', count(*) FILTER (WHERE {c} IS NULL AND has > 0), "
        f"count(*) FILTER (WHERE {c} IS NULL AND has = 0) FROM "
        f"(SELECT {c}, count({c}) OVER () AS has FROM ({parsed}) WHERE status <> 'unparseable')"
        for c in ("temperature_c", "humidity", "wind_speed_kmh")
    )
    q["fill_impact"] = f"{fill_a} UNION ALL {fill_b}"
    diff_rows = " UNION ALL ".join(
        f"SELECT formatted_date, 'avg_{m}' AS column_name, a.avg_{m} AS value_a, b.avg_{m} AS value_b "
        f"FROM ({daily}) a JOIN ({daily_b}) b USING (formatted_date) "
        f"WHERE (a.avg_{m} IS NULL) <> (b.avg_{m} IS NULL) OR "
        f"abs(a.avg_{m} - b.avg_{m}) > 1e-9 * greatest(abs(a.avg_{m}), abs(b.avg_{m}))"
        for m in MEASURES
    )
    q["variant_daily_diff"] = diff_rows
    q["station_gap_report"] = _sql("station_gaps.sql").replace("{parsed}", parsed)
    means = ", ".join(f"avg(avg_{m}) AS avg_{m}" for m in MEASURES)
    regions = (
        f"SELECT region_name, formatted_date, {means}, count(*) AS station_count FROM ({station_daily}) d "
        "JOIN stations s ON s.station_code = d.station_code WHERE region_name IS NOT NULL GROUP BY ALL"
    )
    q["daily_weather_by_region"] = (
        f"SELECT region_name, {DAILY_COLUMNS.removesuffix('wind_strength')}{_sql('wind_strength.sql')} AS wind_strength, "
        f"station_count FROM ({regions})"
    )
    q["monthly_temperature_anomalies"] = _sql("temperature_anomalies.sql").replace("{deduped}", q["dedupe_readings"])
    q["station_neighbour_check"] = _sql("station_neighbours.sql").replace("{deduped}", q["dedupe_readings"])
    q["yearly_climate_indices"] = _sql("climate_indices.sql").replace("{deduped}", q["dedupe_readings"])
    roses = _sql("wind_rose.sql").replace("{deduped}", q["dedupe_readings"])
    q["station_wind_rose"] = roses.replace("{wind_strength}", _sql("wind_strength.sql"))
    plain_means = ", ".join(f"avg({m}) AS avg_{m}" for m in MEASURES)
    q["daily_weather_history"] = _sql("daily_history.sql").replace("{deduped}", q["dedupe_readings"]).replace("{means}", plain_means)
    # Impossible values are gaps from the start, and days that stay incomplete are left out.
    screened = (
        "(SELECT * REPLACE (CASE WHEN temperature_c BETWEEN -50 AND 50 THEN temperature_c END AS temperature_c, "
        "CASE WHEN humidity BETWEEN 0 AND 1 THEN humidity END AS humidity, "
        "CASE WHEN wind_speed_kmh >= 0 THEN wind_speed_kmh END AS wind_speed_kmh) FROM readings)"
    )
    complete = " AND ".join(f"avg_{m} IS NOT NULL" for m in MEASURES)
    q["screened_refresh"] = f"{daily_weather_sql(screened)} WHERE {complete}"
    return q
