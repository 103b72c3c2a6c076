-- Mean of non-null temperatures per city and whole record.
SELECT city, avg(avg_temp) AS avgtemp
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
