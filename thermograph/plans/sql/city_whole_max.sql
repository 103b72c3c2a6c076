-- Maximum of non-null temperatures per city and whole record.
SELECT city, max(avg_temp) AS maxtemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
