-- Lines of both inputs without header lines: the header is line 1 of the first
-- file by name, and every line equal to it ignoring case is dropped.
WITH ch AS (SELECT lower(line) AS h FROM city_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1),
     kh AS (SELECT lower(line) AS h FROM country_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)
SELECT 'city' AS input, file_name, line_no, line FROM city_lines
WHERE lower(line) IS DISTINCT FROM (SELECT h FROM ch)
UNION ALL
SELECT 'country' AS input, file_name, line_no, line FROM country_lines
WHERE lower(line) IS DISTINCT FROM (SELECT h FROM kh)
