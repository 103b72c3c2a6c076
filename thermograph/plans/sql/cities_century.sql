-- Mean, max and min per city name and century (year div 100 + 1).
SELECT city, CAST(year(dt) // 100 + 1 AS INTEGER) AS century,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
