-- Monthly mean temperature per station against the mean of all its years for that month of year.
WITH days AS (
  SELECT station_code, local_date, avg(temperature_c) AS t FROM ({deduped}) GROUP BY ALL
), months AS (
  SELECT station_code, CAST(year(local_date) AS INTEGER) AS year, CAST(month(local_date) AS INTEGER) AS month,
    count(*) AS day_count, avg(t) AS avg_temperature_c
  FROM days WHERE t IS NOT NULL GROUP BY ALL
), normals AS (
  SELECT station_code, month, avg(avg_temperature_c) AS normal_c, count(*) AS year_count FROM months GROUP BY ALL
)
SELECT m.station_code, m.year, m.month, day_count, avg_temperature_c, normal_c,
  avg_temperature_c - normal_c AS anomaly_c, year_count,
  1 + (SELECT count(*) FROM months o WHERE o.station_code = m.station_code AND o.month = m.month
       AND o.avg_temperature_c > m.avg_temperature_c) AS warm_rank
FROM months m JOIN normals n ON n.station_code = m.station_code AND n.month = m.month
