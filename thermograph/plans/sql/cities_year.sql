-- Mean, max and min of non-null temperatures per city name and calendar year.
SELECT city, CAST(year(dt) AS INTEGER) AS year,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
