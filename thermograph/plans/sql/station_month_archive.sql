-- Every month from a station's first to its last row, with the latest delivery.
WITH n AS (
  SELECT *, lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS name,
         date_trunc('month', dt)::DATE AS m
  FROM city_readings
), cities AS (
  SELECT name, latitude, longitude, city FROM n GROUP BY name, latitude, longitude, city
  QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude ORDER BY count(*) DESC, encode(city)) = 1
), countries AS (
  SELECT name, latitude, longitude, country FROM n WHERE country <> '' GROUP BY name, latitude, longitude, country
  QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude ORDER BY count(*) DESC, encode(country)) = 1
), latest AS (
  SELECT name, latitude, longitude, m, avg_temp, avg_temp_uncertainty,
         count(*) OVER (PARTITION BY name, latitude, longitude, m) AS deliveries
  FROM n
  QUALIFY row_number() OVER (PARTITION BY name, latitude, longitude, m
    ORDER BY loaded_at DESC, avg_temp DESC NULLS LAST, avg_temp_uncertainty DESC NULLS LAST) = 1
), calendar AS (
  SELECT name, latitude, longitude, unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS m
  FROM (SELECT name, latitude, longitude, min(m) AS a, max(m) AS b FROM n GROUP BY ALL)
)
SELECT city, country, latitude, longitude, c.m AS dt, avg_temp, avg_temp_uncertainty,
       CASE WHEN deliveries IS NULL THEN 'absent' WHEN avg_temp IS NULL THEN 'missing' ELSE 'observed' END AS status,
       coalesce(deliveries, 0) AS deliveries
FROM calendar c
JOIN cities USING (name, latitude, longitude)
LEFT JOIN countries USING (name, latitude, longitude)
LEFT JOIN latest l USING (name, latitude, longitude, m)
