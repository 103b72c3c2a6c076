-- Site months more than 4 degrees off what the ten nearest sites measured, after their usual gaps.
WITH usable AS (
  SELECT latitude, longitude, date_trunc('month', dt)::DATE AS dt, avg_temp,
         regexp_extract(latitude, '^[0-9.]+')::DOUBLE * CASE WHEN latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         regexp_extract(longitude, '^[0-9.]+')::DOUBLE * CASE WHEN longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM city_readings
  WHERE isfinite(avg_temp) AND regexp_full_match(latitude, '[0-9]+([.][0-9]+)?[NS]')
    AND regexp_full_match(longitude, '[0-9]+([.][0-9]+)?[EW]')
), months AS (
  SELECT latitude, longitude, lat, lon, dt, avg(avg_temp) AS v FROM usable
  WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
), sites AS (SELECT DISTINCT latitude, longitude, lat, lon FROM months
), far AS (
  SELECT a.latitude, a.longitude, b.latitude AS la, b.longitude AS lo,
         2 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS d
  FROM sites a JOIN sites b ON (a.latitude, a.longitude) <> (b.latitude, b.longitude)
), near AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY latitude, longitude ORDER BY round(d, 9)) AS r FROM far) WHERE r <= 10
), gaps AS (
  SELECT a.latitude, a.longitude, a.dt, a.v, la, lo, a.v - b.v AS gap
  FROM near JOIN months a USING (latitude, longitude) JOIN months b ON b.latitude = la AND b.longitude = lo AND b.dt = a.dt
), excess AS (
  SELECT *, gap - avg(gap) OVER (PARTITION BY latitude, longitude, la, lo, month(dt)) AS e FROM gaps
)
SELECT latitude, longitude, dt, first(v) AS avg_temp, avg(e) AS difference, count(*)::INT AS neighbours
FROM excess GROUP BY latitude, longitude, dt HAVING abs(avg(e)) > 4
