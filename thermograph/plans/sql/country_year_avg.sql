-- Mean of non-null temperatures per country and calendar year.
SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
