-- Country-year mean, the country's whole-record mean, and their difference.
WITH t AS (SELECT country, CAST(year(dt) AS INTEGER) AS year, avg_temp
           FROM country_readings WHERE avg_temp IS NOT NULL),
     y AS (SELECT country, year, avg(avg_temp) AS avgtemp FROM t GROUP BY 1, 2),
     b AS (SELECT country, avg(avg_temp) AS baseline FROM t GROUP BY 1)
SELECT y.country, y.year, y.avgtemp, b.baseline, y.avgtemp - b.baseline AS anomaly
FROM y JOIN b USING (country)
