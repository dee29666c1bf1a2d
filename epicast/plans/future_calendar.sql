-- The 53 weeks after each watched place's last history week.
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
),
last AS (
    SELECT ckey AS location, max(week) AS last_week
    FROM e WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023 AND ckey IN (SELECT location FROM locations WHERE district = 'DS07') AND week IS NOT NULL GROUP BY 1
)
SELECT location, CAST(step AS INTEGER) AS step, CAST(last_week + CAST(7 * step AS INTEGER) AS DATE) AS week
FROM last, range(1, 54) t(step)
