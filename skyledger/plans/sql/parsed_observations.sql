-- Raw observation rows with parse status, local time, date, month and offset; NaN measures become NULL.
-- Missing: NULL or exactly one of the missing-value tokens. Ok: the trimmed text has the accepted form
-- and its local part casts to a valid timestamp. Otherwise unparseable.
SELECT * EXCLUDE (temperature_c, apparent_temperature_c, humidity, wind_speed_kmh, visibility_km, pressure_millibars,
                  _trimmed),
  CASE WHEN local_ts IS NOT NULL THEN 'ok' WHEN _missing THEN 'missing' ELSE 'unparseable' END AS status,
  CAST(local_ts AS DATE) AS local_date,
  month(local_ts) AS month,
  CASE WHEN local_ts IS NULL THEN NULL
       WHEN regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2) = 'Z' THEN '+00:00'
       WHEN length(regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2)) = 5
         THEN substr(regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2), 1, 3) || ':' ||
              substr(regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2), 4, 2)
       WHEN length(regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2)) = 6
         THEN regexp_extract(_trimmed, '( ?)(Z|[+-]\d{2}:?\d{2})$', 2)
  END AS utc_offset,
  CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
  CASE WHEN isnan(apparent_temperature_c) THEN NULL ELSE apparent_temperature_c END AS apparent_temperature_c,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
  CASE WHEN isnan(wind_speed_kmh) THEN NULL ELSE wind_speed_kmh END AS wind_speed_kmh,
  CASE WHEN isnan(visibility_km) THEN NULL ELSE visibility_km END AS visibility_km,
  CASE WHEN isnan(pressure_millibars) THEN NULL ELSE pressure_millibars END AS pressure_millibars
FROM (
  SELECT *,
    CASE WHEN NOT _missing AND regexp_full_match(_trimmed,
           '(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)? ?(Z|[+-]\d{2}:?\d{2})?')
         THEN try_cast(regexp_replace(_trimmed, ' ?(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) END AS local_ts
  FROM (
    SELECT *,
      observed_at IS NULL OR observed_at IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
        'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS _missing,
      regexp_replace(observed_at, '^\s+|\s+$', '', 'g') AS _trimmed
    FROM {source}
  )
)
