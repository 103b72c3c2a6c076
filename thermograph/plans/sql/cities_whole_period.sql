-- Mean, max and min per city name over its whole record.
SELECT city, avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
