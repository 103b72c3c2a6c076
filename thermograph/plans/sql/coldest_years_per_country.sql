-- Each country's three coldest years by yearly mean, ties kept.
WITH y AS (SELECT country, CAST(year(dt) AS INTEGER) AS year, avg(avg_temp) AS avgtemp
           FROM country_readings WHERE avg_temp IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY avgtemp ASC) AS INTEGER) AS rank FROM y)
SELECT country, year, avgtemp, rank FROM r WHERE rank <= 3
