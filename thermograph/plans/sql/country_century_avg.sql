-- Mean of non-null temperatures per country and century (year div 100 + 1).
SELECT country, CAST(year(dt) // 100 + 1 AS INTEGER) AS century, avg(avg_temp) AS avgtemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
