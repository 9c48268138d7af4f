-- Each direction covers 22.5 degrees around its compass point; still air has neither direction nor class.
WITH winds AS (
  SELECT station_code, wind_speed_kmh, wind_speed_kmh AS avg_wind_speed_kmh, ((wind_bearing_deg % 360) + 360) % 360 AS bearing
  FROM ({deduped}) WHERE NOT isnan(wind_speed_kmh) AND (wind_speed_kmh = 0 OR (wind_speed_kmh > 0 AND wind_bearing_deg IS NOT NULL))
), classed AS (
  SELECT station_code, wind_speed_kmh, {wind_strength} AS wind_strength,
    CASE WHEN wind_speed_kmh > 0 THEN list_extract(
      ['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW', 'N'],
      CAST(floor((bearing + 11.25) / 22.5) AS INTEGER) + 1) END AS direction
  FROM winds
)
SELECT station_code, direction, wind_strength, count(*) AS reading_count,
  count(*) / sum(count(*)) OVER (PARTITION BY station_code) AS share, avg(wind_speed_kmh) AS avg_wind_speed_kmh
FROM classed GROUP BY station_code, direction, wind_strength
