-- Per dengue file year and watched place: counts of each code spelling.
WITH n AS (SELECT year, regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey FROM notifications WHERE disease = 'DENG'),
p AS (SELECT location FROM locations WHERE district = 'DS07'),
t AS (SELECT year, count(*) AS rows_total FROM n GROUP BY year)
SELECT t.year, p.location, t.rows_total,
    (SELECT count(*) FROM n WHERE n.year = t.year AND n.ckey = p.location) AS six_digit,
    (SELECT count(*) FROM n WHERE n.year = t.year AND length(n.ckey) = 7 AND starts_with(n.ckey, p.location)) AS seven_digit,
    (SELECT count(*) FROM n WHERE n.year = t.year AND n.ckey = p.location || '.0') AS float_text
FROM t, p
