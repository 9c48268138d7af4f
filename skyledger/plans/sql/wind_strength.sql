-- Wind class of a mean speed in km/h: right-closed m/s bins; zero, negative or null speeds have none.
CASE
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 0 THEN NULL
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 1.5 THEN 'Calm'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 3.3 THEN 'Light Air'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 5.4 THEN 'Light Breeze'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 7.9 THEN 'Gentle Breeze'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 10.7 THEN 'Moderate Breeze'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 13.8 THEN 'Fresh Breeze'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 17.1 THEN 'Strong Breeze'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 20.7 THEN 'Near Gale'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 24.4 THEN 'Gale'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 28.4 THEN 'Strong Gale'
  WHEN avg_wind_speed_kmh * 1000 / 3600 <= 32.6 THEN 'Storm'
  WHEN avg_wind_speed_kmh IS NOT NULL THEN 'Violent Storm'
END
