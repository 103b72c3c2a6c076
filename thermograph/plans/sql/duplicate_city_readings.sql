-- Sets of rows with identical content (load time ignored) and two or more rows.
SELECT dt, avg_temp, avg_temp_uncertainty, city, country, latitude, longitude,
       count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM city_readings
GROUP BY ALL
HAVING count(*) >= 2
