-- Exact median of non-null temperatures per city name and century.
SELECT city, CAST(year(dt) // 100 + 1 AS INTEGER) AS century,
       quantile_cont(avg_temp, 0.5) AS median_temp, count(*) AS readings
FROM city_readings
WHERE avg_temp IS NOT NULL
GROUP BY 1, 2
