-- Latest delivery per station and month; ties to larger temperature, then uncertainty, nulls lowest.
SELECT city, country, latitude, longitude, dt, avg_temp, avg_temp_uncertainty, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY city, country, latitude, longitude, dt
        ORDER BY loaded_at DESC, avg_temp DESC NULLS LAST, avg_temp_uncertainty DESC NULLS LAST) AS rn
      FROM city_readings)
WHERE rn = 1
