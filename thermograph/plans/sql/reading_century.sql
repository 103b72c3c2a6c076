-- Distinct reading months with their century (year div 100 + 1).
SELECT DISTINCT dt, CAST(year(dt) // 100 + 1 AS INTEGER) AS century FROM city_readings
