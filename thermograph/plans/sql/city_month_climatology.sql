-- Per city and calendar month over all years; years = distinct contributing years.
SELECT city, CAST(month(dt) AS INTEGER) AS month,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp,
       CAST(count(DISTINCT year(dt)) AS INTEGER) AS years
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
