-- First and last month with a value, years covered and missing readings per city.
SELECT city,
       min(CASE WHEN avg_temp IS NOT NULL THEN dt END) AS first_dt,
       max(CASE WHEN avg_temp IS NOT NULL THEN dt END) AS last_dt,
       CAST(count(DISTINCT CASE WHEN avg_temp IS NOT NULL THEN year(dt) END) AS INTEGER) AS years,
       count(avg_temp) AS readings,
       count(*) - count(avg_temp) AS null_readings
FROM city_readings
GROUP BY 1
HAVING count(avg_temp) > 0
