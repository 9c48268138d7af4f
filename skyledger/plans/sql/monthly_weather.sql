-- Monthly weather: means over the cleaned rows of each month of year (all years pooled) and
-- the precipitation value held by the most rows, null when the top count is shared.
WITH cleaned AS (
  {cleaned}
), rows_m AS (
  SELECT *, {time_keys},
    CASE WHEN precip_type IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
      'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE precip_type END AS vote
  FROM cleaned
), means AS (
  SELECT {keys}, avg(temperature_c) AS avg_temperature_c, avg(apparent_temperature_c) AS avg_apparent_temperature_c,
    avg(humidity) AS avg_humidity, avg(visibility_km) AS avg_visibility_km,
    avg(pressure_millibars) AS avg_pressure_millibars
  FROM rows_m GROUP BY {keys}
), votes AS (
  SELECT {keys}, vote, count(*) AS n FROM rows_m WHERE vote IS NOT NULL GROUP BY {keys}, vote
), ranked AS (
  SELECT {keys}, vote, n, max(n) OVER (PARTITION BY {keys}) AS top FROM votes
), modes AS (
  SELECT {keys}, CASE WHEN count(*) = 1 THEN min(vote) END AS mode_precip_type, max(top) AS top_count
  FROM ranked WHERE n = top GROUP BY {keys}
)
SELECT means.*, modes.mode_precip_type, coalesce(modes.top_count, 0) AS top_count
FROM means LEFT JOIN modes USING ({keys})
