-- City-year mean, the city's whole-record mean, and their difference.
WITH t AS (SELECT city, CAST(year(dt) AS INTEGER) AS year, avg_temp
           FROM city_readings WHERE avg_temp IS NOT NULL),
     y AS (SELECT city, year, avg(avg_temp) AS avgtemp FROM t GROUP BY 1, 2),
     b AS (SELECT city, avg(avg_temp) AS baseline FROM t GROUP BY 1)
SELECT y.city, y.year, y.avgtemp, b.baseline, y.avgtemp - b.baseline AS anomaly
FROM y JOIN b USING (city)
