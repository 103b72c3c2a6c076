-- Change of a country's century mean from the directly preceding century.
WITH c AS (SELECT country, CAST(year(dt) // 100 + 1 AS INTEGER) AS century, avg(avg_temp) AS avgtemp
           FROM country_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2)
SELECT a.country, a.century, a.avgtemp, p.avgtemp AS prev_avgtemp, a.avgtemp - p.avgtemp AS change
FROM c a JOIN c p ON a.country = p.country AND p.century = a.century - 1
