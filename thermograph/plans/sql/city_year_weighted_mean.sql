-- Yearly mean per city weighted by inverse squared uncertainty.
SELECT city, CAST(year(dt) AS INTEGER) AS year,
       sum(avg_temp / avg_temp_uncertainty::DOUBLE ** 2) / sum(1 / avg_temp_uncertainty::DOUBLE ** 2) AS avgtemp,
       count(*) AS readings
FROM city_readings
WHERE avg_temp IS NOT NULL AND isfinite(avg_temp_uncertainty) AND avg_temp_uncertainty > 0
GROUP BY 1, 2
