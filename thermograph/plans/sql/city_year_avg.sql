-- Mean of non-null temperatures per city and calendar year.
SELECT city, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
