-- Rows loaded after a newer month of the same station, with that newest month.
WITH t AS (
  SELECT r.*, (SELECT max(o.dt) FROM city_readings o
               WHERE o.city = r.city AND o.country IS NOT DISTINCT FROM r.country
                 AND o.latitude = r.latitude AND o.longitude = r.longitude
                 AND o.loaded_at < r.loaded_at) AS newest_dt_before
  FROM city_readings r)
SELECT dt, avg_temp, avg_temp_uncertainty, city, country, latitude, longitude, loaded_at, newest_dt_before
FROM t WHERE newest_dt_before > dt
