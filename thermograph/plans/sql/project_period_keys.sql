-- City readings with a temperature keyed by city, year and century.
SELECT city, CAST(year(dt) AS INTEGER) AS year, CAST(year(dt) // 100 + 1 AS INTEGER) AS century, avg_temp
FROM city_readings WHERE avg_temp IS NOT NULL
