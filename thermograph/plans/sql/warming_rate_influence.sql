-- Slope of the area-weighted index from all readings, and from all readings but those of each site in turn.
WITH usable AS (
  SELECT latitude, longitude, date_trunc('month', dt)::DATE AS dt, avg_temp,
         regexp_extract(latitude, '^[0-9.]+')::DOUBLE * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         regexp_extract(longitude, '^[0-9.]+')::DOUBLE * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM city_readings
  WHERE isfinite(avg_temp) AND regexp_full_match(latitude, '[0-9]+([.][0-9]+)?[NS]')
    AND regexp_full_match(longitude, '[0-9]+([.][0-9]+)?[EW]')
), normals AS (
  SELECT latitude, longitude, month(dt) AS m, avg(avg_temp) AS normal
  FROM usable WHERE year(dt) BETWEEN 1991 AND 2020 GROUP BY ALL
), anomalies AS (
  SELECT dt, latitude, longitude, avg_temp - normal AS a,
         CASE WHEN lat = 90 THEN 85 ELSE floor(lat / 5) * 5 END AS r,
         CASE WHEN lon = 180 THEN -180 ELSE floor(lon / 5) * 5 END AS c
  FROM usable JOIN normals n USING (latitude, longitude)
  WHERE n.m = month(dt) AND abs(lat) <= 90 AND abs(lon) <= 180
), sites AS (SELECT latitude, longitude, count(DISTINCT dt) AS months FROM anomalies GROUP BY ALL
), chosen AS (
  SELECT latitude AS la, longitude AS lo FROM sites UNION ALL SELECT NULL, NULL
), cells AS (
  SELECT la, lo, dt, r, c, avg(a) AS a FROM chosen JOIN anomalies ON la IS NULL OR (latitude, longitude) <> (la, lo) GROUP BY ALL
), months AS (
  SELECT la, lo, year(dt) * 12 + month(dt) AS x, sum(a * cos(radians(r + 2.5))) / sum(cos(radians(r + 2.5))) AS y
  FROM cells GROUP BY ALL
), rates AS (
  SELECT la, lo, CASE WHEN count(*) > 1 THEN regr_slope(y, x) * 1200 END AS rate FROM months GROUP BY ALL
)
SELECT latitude, longitude, months, (SELECT rate FROM rates WHERE la IS NULL) AS rate, rates.rate AS rate_without
FROM sites LEFT JOIN rates ON la = latitude AND lo = longitude
