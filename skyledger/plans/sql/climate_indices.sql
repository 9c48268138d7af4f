-- Days are told apart by their extremes, heating demand by their mean.
WITH days AS (
  SELECT station_code, local_date, min(temperature_c) AS low, max(temperature_c) AS high, avg(temperature_c) AS mean
  FROM ({deduped}) WHERE temperature_c BETWEEN -50 AND 50 GROUP BY ALL
)
SELECT station_code, CAST(year(local_date) AS INTEGER) AS year, count(*) AS day_count,
  count(*) FILTER (WHERE low < 0) AS frost_days, count(*) FILTER (WHERE high < 0) AS ice_days,
  count(*) FILTER (WHERE high > 25) AS summer_days, count(*) FILTER (WHERE low > 20) AS tropical_nights,
  sum(greatest(18 - mean, 0)) AS heating_degree_days
FROM days GROUP BY ALL
