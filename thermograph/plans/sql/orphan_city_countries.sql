-- Countries named by city readings that have no country readings.
SELECT country, count(DISTINCT city) AS cities, count(*) AS readings
FROM city_readings
WHERE country IS NOT NULL AND country <> ''
  AND country NOT IN (SELECT country FROM country_readings WHERE country IS NOT NULL)
GROUP BY 1
