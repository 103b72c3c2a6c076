-- City yearly mean within its country against the country's yearly mean.
WITH c AS (SELECT city, country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS city_avg
           FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2, 3),
     k AS (SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS country_avg
           FROM country_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2)
SELECT c.city, c.country, c.year, c.city_avg, k.country_avg, c.city_avg - k.country_avg AS difference
FROM c JOIN k ON c.country = k.country AND c.year = k.year
