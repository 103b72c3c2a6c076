-- Pooled city readings per country and year against the country readings.
WITH c AS (SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS city_mean,
                  count(DISTINCT city) AS cities
           FROM city_readings WHERE avg_temp IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
     k AS (SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS country_mean
           FROM country_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2)
SELECT c.country, c.year, c.city_mean, c.cities, k.country_mean, c.city_mean - k.country_mean AS difference
FROM c JOIN k ON c.country = k.country AND c.year = k.year
