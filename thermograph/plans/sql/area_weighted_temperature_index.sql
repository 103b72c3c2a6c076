-- Monthly anomaly against the normals of 1991 to 2020, averaged over cells of 5 degrees by area.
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
), cells AS (
  SELECT dt, r, c, avg(a) AS a, count(DISTINCT (latitude, longitude)) AS n FROM anomalies GROUP BY ALL
)
SELECT dt, sum(a * cos(radians(r + 2.5))) / sum(cos(radians(r + 2.5))) AS anomaly, count(*) AS cells,
       sum(n)::BIGINT AS sites
FROM cells GROUP BY dt
