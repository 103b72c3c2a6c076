-- Per city and year: rows, rows with a temperature, months with a temperature.
SELECT city, CAST(year(dt) AS INTEGER) AS year, count(*) AS readings, count(avg_temp) AS with_temp,
       CAST(count(DISTINCT CASE WHEN avg_temp IS NOT NULL THEN month(dt) END) AS INTEGER) AS months
FROM city_readings
GROUP BY 1, 2
