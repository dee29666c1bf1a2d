-- Ten places with most dengue reports nationally, with their share.
WITH n AS (
    SELECT regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey FROM notifications WHERE disease = 'DENG'
),
k AS (SELECT ckey FROM n WHERE ckey IN (SELECT location FROM locations)),
per AS (SELECT ckey AS location, count(*) AS reports FROM k GROUP BY 1),
ranked AS (
    SELECT location, reports, reports / (SELECT count(*) FROM k) AS share,
        CAST(row_number() OVER (ORDER BY reports DESC, location) AS INTEGER) AS rank
    FROM per
)
SELECT r.rank, r.location, l.location_name, l.district, r.reports, r.share
FROM ranked r LEFT JOIN locations l USING (location)
WHERE r.rank <= 10
