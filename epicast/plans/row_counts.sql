-- Rows of the district extract per listed year and in total.
WITH n AS (SELECT year, regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey FROM notifications WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023),
k AS (SELECT year FROM n WHERE ckey IN (SELECT location FROM locations WHERE district = 'DS07')),
y AS (SELECT CAST(unnest([2019, 2020, 2021, 2022, 2023]) AS INTEGER) AS year)
SELECT y.year, CAST(count(k.year) AS BIGINT) AS rows FROM y LEFT JOIN k USING (year) GROUP BY y.year
UNION ALL
SELECT CAST(NULL AS INTEGER), count(*) FROM k
