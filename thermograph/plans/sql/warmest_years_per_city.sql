-- Each city's three warmest years by yearly mean, ties kept.
WITH y AS (SELECT city, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp
           FROM city_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY avgtemp DESC) AS INTEGER) AS rank FROM y)
SELECT city, year, avgtemp, rank FROM r WHERE rank <= 3
