-- Least-squares slope of yearly mean on year per city, in degrees per century.
WITH y AS (SELECT city, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp
           FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2)
SELECT city, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(avgtemp, year) * 100 AS slope_per_century
FROM y GROUP BY 1 HAVING count(*) >= 2
