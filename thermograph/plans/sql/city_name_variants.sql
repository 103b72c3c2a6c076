-- Normal forms (NFC, surrounding white space removed, lower case) shared by two or more exact city names.
WITH n AS (
  SELECT city, lower(regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g')) AS norm_name
  FROM city_readings)
SELECT norm_name,
       CAST(count(DISTINCT city) AS INTEGER) AS spellings,
       list_sort(list_distinct(list(city))) AS names,
       count(*) AS readings
FROM n
GROUP BY 1
HAVING count(DISTINCT city) >= 2
