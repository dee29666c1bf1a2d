-- Distinct clean place codes of the district extract.
WITH n AS (
    SELECT regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey FROM notifications WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023
)
SELECT DISTINCT ckey AS location FROM n WHERE ckey IN (SELECT location FROM locations WHERE district = 'DS07') ORDER BY 1
