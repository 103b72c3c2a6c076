-- Maximum of non-null temperatures per country and whole record.
SELECT country, max(avg_temp) AS maxtemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
