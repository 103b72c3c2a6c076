-- Mean, max and min per country over its whole record, from country readings.
SELECT country, avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM country_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1
