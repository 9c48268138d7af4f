-- Daily weather: null-skipping means per local date over the cleaned observations, and the
-- wind class of the mean speed in m/s by right-closed bins (zero, negative or null: no class).
WITH cleaned AS (
  {cleaned}
), daily AS (
  SELECT {key_select}local_date AS formatted_date,
    avg(temperature_c) AS avg_temperature_c,
    avg(apparent_temperature_c) AS avg_apparent_temperature_c,
    avg(humidity) AS avg_humidity,
    avg(wind_speed_kmh) AS avg_wind_speed_kmh,
    avg(visibility_km) AS avg_visibility_km,
    avg(pressure_millibars) AS avg_pressure_millibars
  FROM cleaned GROUP BY ALL
)
SELECT *,
  {wind_strength} AS wind_strength
FROM daily
