-- Cleaned observations of the whole-table mean fill: rows that are not unparseable, gaps in three
-- measures filled with whole-table means (rows without a date included), distinct rows, then only
-- rows with a local date.
WITH kept AS (
  SELECT * EXCLUDE (status, local_ts, utc_offset, _missing, month) FROM ({parsed}) WHERE status <> 'unparseable'
), means AS (
  SELECT avg(temperature_c) AS t, avg(humidity) AS h, avg(wind_speed_kmh) AS w FROM kept
), filled AS (
  SELECT kept.* EXCLUDE (observed_at, temperature_c, humidity, wind_speed_kmh),
    coalesce(kept.temperature_c, means.t) AS temperature_c,
    coalesce(kept.humidity, means.h) AS humidity,
    coalesce(kept.wind_speed_kmh, means.w) AS wind_speed_kmh
  FROM kept CROSS JOIN means
)
SELECT * FROM (SELECT DISTINCT * FROM filled) WHERE local_date IS NOT NULL
