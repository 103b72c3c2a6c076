-- Station months with two or more distinct non-null temperatures.
SELECT city, country, latitude, longitude, dt,
       CAST(count(DISTINCT avg_temp) AS INTEGER) AS "values",
       min(avg_temp) AS low, max(avg_temp) AS high, count(*) AS rows
FROM city_readings
GROUP BY 1, 2, 3, 4, 5
HAVING count(DISTINCT avg_temp) >= 2
