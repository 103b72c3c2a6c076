-- cities_year: mean, max and min per city and year in one complete row per key.
SELECT city, CAST(year(dt) AS INTEGER) AS year,
       avg(avg_temp) AS avgtemp, max(avg_temp) AS maxtemp, min(avg_temp) AS mintemp
FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2
