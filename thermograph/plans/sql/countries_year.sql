-- Mean, max and min per country and calendar year, from country readings.
SELECT country, CAST(year(dt) AS INTEGER) AS year,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
