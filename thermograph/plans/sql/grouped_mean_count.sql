-- Mean and count of non-null temperatures per city and year.
SELECT city, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp, count(avg_temp) AS readings
FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2
