-- Mean of non-null temperatures per city and century (year div 100 + 1).
SELECT city, CAST(year(dt) // 100 + 1 AS INTEGER) AS century, avg(avg_temp) AS avgtemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
