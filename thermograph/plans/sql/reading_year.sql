-- Distinct reading months with their calendar year.
SELECT DISTINCT dt, CAST(year(dt) AS INTEGER) AS year FROM city_readings
