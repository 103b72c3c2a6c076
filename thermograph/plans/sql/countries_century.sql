-- Mean, max and min per country and century (year div 100 + 1), from country readings.
SELECT country, CAST(year(dt) // 100 + 1 AS INTEGER) AS century,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
