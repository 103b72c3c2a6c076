-- Readings more than three population standard deviations from their station-month mean.
WITH s AS (
  SELECT *, avg(avg_temp) OVER w AS month_mean, stddev_pop(avg_temp) OVER w AS month_std
  FROM city_readings
  WINDOW w AS (PARTITION BY city, country, latitude, longitude, month(dt)))
SELECT city, country, latitude, longitude, dt, avg_temp, loaded_at, month_mean, month_std,
       (avg_temp - month_mean) / month_std AS zscore
FROM s
WHERE avg_temp IS NOT NULL AND NOT isnan(month_mean) AND month_std > 0
  AND abs(avg_temp - month_mean) > 3 * month_std
