-- Rows of the six summary tables with readings loaded since 2025-10-01 00:00 UTC, before and after.
WITH rows AS (
  SELECT 'cities' AS kind, city AS name, year(dt) AS y, avg_temp AS t, loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' AS old
  FROM city_readings WHERE avg_temp IS NOT NULL
  UNION ALL
  SELECT 'countries', country, year(dt), avg_temp, loaded_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
  FROM country_readings WHERE avg_temp IS NOT NULL
), keyed AS (
  SELECT kind || '_year' AS table_name, name, y::INT AS period, t, old FROM rows
  UNION ALL SELECT kind || '_century', name, (y // 100 + 1)::INT, t, old FROM rows
  UNION ALL SELECT kind || '_whole_period', name, NULL, t, old FROM rows
)
SELECT table_name, name, period, CASE WHEN count(*) FILTER (old) = 0 THEN 'added' ELSE 'revised' END AS change,
       count(*) FILTER (NOT old) AS new_readings, avg(t) AS avgtemp, max(t) AS maxtemp, min(t) AS mintemp,
       avg(t) FILTER (old) AS prev_avgtemp, max(t) FILTER (old) AS prev_maxtemp, min(t) FILTER (old) AS prev_mintemp
FROM keyed GROUP BY table_name, name, period HAVING count(*) FILTER (NOT old) > 0
