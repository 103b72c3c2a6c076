-- Statistics per city name and decade (year rounded down to a multiple of ten).
SELECT city, CAST(year(dt) // 10 * 10 AS INTEGER) AS decade,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
