-- City readings that carry a temperature.
SELECT dt, avg_temp, city, country FROM city_readings WHERE avg_temp IS NOT NULL
