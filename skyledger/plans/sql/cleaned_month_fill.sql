-- Cleaned observations of the month-of-year mean fill: readable rows, gaps in five measures filled
-- with the mean of their fill group (month of year, optionally with the station) over rows before
-- de-duplication, time cut to the local date, then distinct rows.
WITH ok AS (
  SELECT * EXCLUDE (status, local_ts, utc_offset, _missing) FROM ({parsed}) WHERE status = 'ok'
), means AS (
  SELECT {fill_keys}, avg(temperature_c) AS t, avg(humidity) AS h, avg(wind_speed_kmh) AS w,
         avg(visibility_km) AS v, avg(pressure_millibars) AS p
  FROM ok GROUP BY {fill_keys}
), filled AS (
  SELECT ok.* EXCLUDE (observed_at, month, temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars),
    coalesce(ok.temperature_c, means.t) AS temperature_c,
    coalesce(ok.humidity, means.h) AS humidity,
    coalesce(ok.wind_speed_kmh, means.w) AS wind_speed_kmh,
    coalesce(ok.visibility_km, means.v) AS visibility_km,
    coalesce(ok.pressure_millibars, means.p) AS pressure_millibars
  FROM ok JOIN means USING ({fill_keys})
)
SELECT DISTINCT * FROM filled
