-- Minimum of non-null temperatures per city and whole record.
SELECT city, min(avg_temp) AS mintemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
