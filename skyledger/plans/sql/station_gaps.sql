-- Reported and missing local hours per station, and its longest (then earliest) run of missing hours.
WITH hours AS (
  SELECT DISTINCT station_code, CAST(date_trunc('hour', local_ts) AS TIMESTAMP) AS h FROM ({parsed}) WHERE status = 'ok'
), steps AS (
  SELECT station_code, h, lead(h) OVER (PARTITION BY station_code ORDER BY h) AS next_h FROM hours
), gaps AS (
  SELECT station_code, h + INTERVAL 1 HOUR AS gap_start, date_diff('hour', h, next_h) - 1 AS size,
    row_number() OVER (PARTITION BY station_code ORDER BY date_diff('hour', h, next_h) DESC, h) AS place
  FROM steps WHERE date_diff('hour', h, next_h) > 1
), codes AS (
  SELECT station_code FROM readings UNION SELECT station_code FROM stations
), spans AS (
  SELECT station_code, min(h) AS first_hour, max(h) AS last_hour, count(*) AS n FROM hours GROUP BY station_code
)
SELECT c.station_code, first_hour, last_hour, coalesce(n, 0) AS reported_hours,
  coalesce(date_diff('hour', first_hour, last_hour) + 1 - n, 0) AS missing_hours,
  coalesce(size, 0) AS longest_gap_hours, gap_start AS longest_gap_start
FROM codes c LEFT JOIN spans s ON s.station_code = c.station_code
LEFT JOIN gaps g ON g.station_code = c.station_code AND g.place = 1
