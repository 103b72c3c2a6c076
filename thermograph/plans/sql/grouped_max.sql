-- Largest non-null temperature per city and year.
SELECT city, CAST(year(dt) AS INTEGER) AS year, max(avg_temp) AS maxtemp
FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2
