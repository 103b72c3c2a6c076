-- Minimum of non-null temperatures per country and whole record.
SELECT country, min(avg_temp) AS mintemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
