-- Mean of non-null temperatures per country and whole record.
SELECT country, avg(avg_temp) AS avgtemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
