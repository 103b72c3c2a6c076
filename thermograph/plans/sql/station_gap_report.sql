-- Runs of 13 or more consecutive months without a temperature inside a station's record.
WITH m AS (SELECT DISTINCT city, country, latitude, longitude,
                  year(dt) * 12 + month(dt) - 1 AS m
           FROM city_readings WHERE avg_temp IS NOT NULL),
     g AS (SELECT *, lag(m) OVER (PARTITION BY city, country, latitude, longitude ORDER BY m) AS prev_m FROM m)
SELECT city, country, latitude, longitude,
       make_date(CAST((prev_m + 1) // 12 AS INTEGER), CAST((prev_m + 1) % 12 + 1 AS INTEGER), 1) AS gap_start,
       make_date(CAST((m - 1) // 12 AS INTEGER), CAST((m - 1) % 12 + 1 AS INTEGER), 1) AS gap_end,
       CAST(m - prev_m - 1 AS INTEGER) AS missing_months
FROM g WHERE m - prev_m - 1 >= 13
