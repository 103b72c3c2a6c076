-- Each site's climate of 1991 to 2020 against every other site's of 1951 to 1980.
WITH usable AS (
  SELECT latitude, longitude, date_trunc('month', dt)::DATE AS dt, avg_temp,
         regexp_extract(latitude, '^[0-9.]+')::DOUBLE * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         regexp_extract(longitude, '^[0-9.]+')::DOUBLE * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM city_readings
  WHERE isfinite(avg_temp) AND regexp_full_match(latitude, '[0-9]+([.][0-9]+)?[NS]')
    AND regexp_full_match(longitude, '[0-9]+([.][0-9]+)?[EW]')
), seasons AS (
  SELECT latitude, longitude, month(dt) AS m, avg(avg_temp) FILTER (year(dt) BETWEEN 1991 AND 2020) AS now,
         avg(avg_temp) FILTER (year(dt) BETWEEN 1951 AND 1980) AS old
  FROM usable WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), present AS (SELECT latitude, longitude, list(now ORDER BY m) AS v FROM seasons GROUP BY ALL HAVING count(now) = 12
), past AS (SELECT latitude, longitude, list(old ORDER BY m) AS v FROM seasons GROUP BY ALL HAVING count(old) = 12
), pairs AS (
  SELECT a.latitude, a.longitude, b.latitude AS analogue_latitude, b.longitude AS analogue_longitude,
         list_distance(a.v, b.v) / sqrt(12) AS distance
  FROM present a JOIN past b ON (a.latitude, a.longitude) <> (b.latitude, b.longitude)
)
SELECT pairs.*, list_distance(present.v, past.v) / sqrt(12) AS own_distance
FROM pairs JOIN present USING (latitude, longitude) LEFT JOIN past USING (latitude, longitude)
QUALIFY rank() OVER (PARTITION BY latitude, longitude ORDER BY round(distance, 9)) = 1
