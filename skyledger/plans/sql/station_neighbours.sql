-- Daily mean temperature per station beside the mean of its five nearest stations with coordinates.
WITH placed AS (
  SELECT station_code, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), near AS (
  SELECT a.station_code, b.station_code AS neighbour
  FROM placed a JOIN placed b ON a.station_code <> b.station_code
  QUALIFY row_number() OVER (PARTITION BY a.station_code ORDER BY round(2 * 6371.0088 * asin(least(1, sqrt(
    pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))), 6), b.station_code) <= 5
), days AS (
  SELECT station_code, local_date, avg(temperature_c) AS t FROM ({deduped}) GROUP BY ALL HAVING t IS NOT NULL
)
SELECT d.station_code, d.local_date AS formatted_date, d.t AS avg_temperature_c,
  CAST(count(*) AS INTEGER) AS neighbour_count, avg(o.t) AS neighbour_avg_temperature_c, d.t - avg(o.t) AS difference_c
FROM days d JOIN near ON near.station_code = d.station_code
JOIN days o ON o.station_code = near.neighbour AND o.local_date = d.local_date
GROUP BY d.station_code, d.local_date, d.t
