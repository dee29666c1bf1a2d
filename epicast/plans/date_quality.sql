-- Missing, malformed and other-year event dates per extract.
WITH n AS (
    SELECT *,
        regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey,
        CASE
            WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(event_date, '[0-9]{8}')
                THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE)
        END AS d0
    FROM notifications
),
e AS (
    SELECT *, CASE WHEN year(d0) BETWEEN 1678 AND 2261 THEN d0 END AS day,
        CASE WHEN year(d0) BETWEEN 1678 AND 2261 THEN d0 + CAST((7 - isodow(d0)) % 7 AS INTEGER) END AS week
    FROM n
)
SELECT disease, year, count(*) AS rows,
    count(*) FILTER (WHERE event_date IS NULL OR event_date = '') AS missing_date,
    count(*) FILTER (WHERE NOT (event_date IS NULL OR event_date = '') AND day IS NULL) AS invalid_date,
    count(*) FILTER (WHERE day IS NOT NULL AND year(day) <> year) AS other_year,
    min(day) AS first_day, max(day) AS last_day
FROM e GROUP BY disease, year
