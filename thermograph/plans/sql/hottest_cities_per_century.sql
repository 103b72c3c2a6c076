-- Ten cities with the highest century mean per century, ties kept.
WITH c AS (SELECT CAST(year(dt) // 100 + 1 AS INTEGER) AS century, city,
                  avg(avg_temp) AS avgtemp, count(*) AS readings
           FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY century ORDER BY avgtemp DESC) AS INTEGER) AS rank FROM c)
SELECT century, city, avgtemp, readings, rank FROM r WHERE rank <= 10
