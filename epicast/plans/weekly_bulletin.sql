-- Weekly dengue bulletin of every district for 2024.
WITH n AS (
    SELECT *,
        regexp_replace(location, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS ckey,
        CASE
            WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(event_date, '[0-9]{8}')
                THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE)
        END AS d0
    FROM notifications WHERE disease = 'DENG'
),
e AS (
    SELECT l.district, l.location, n.final_class, d0 + CAST((7 - isodow(d0)) % 7 AS INTEGER) AS week
    FROM n JOIN locations l ON l.location = n.ckey WHERE year(d0) BETWEEN 1678 AND 2261
),
grid AS (
    SELECT district, CAST(unnest(generate_series(DATE '2024-01-07', DATE '2024-12-29', INTERVAL 7 DAY)) AS DATE) AS week
    FROM (SELECT DISTINCT district FROM locations)
),
places AS (SELECT district, week, location, count(*) AS cases FROM e GROUP BY ALL),
c AS (
    SELECT district, week, count(*) AS cases, count(*) FILTER (final_class IN ('10', '11', '12')) AS confirmed,
        count(*) FILTER (final_class = '5') AS discarded, count(DISTINCT location) AS affected_places
    FROM e GROUP BY ALL
)
SELECT g.district, g.week, coalesce(c.cases, 0) AS cases, coalesce(c.confirmed, 0) AS confirmed,
    coalesce(c.discarded, 0) AS discarded,
    (SELECT count(*) FROM e WHERE e.district = g.district AND e.week = g.week - 7) AS previous_week,
    (SELECT count(*) FROM e WHERE e.district = g.district AND e.week = g.week - 364) AS last_year,
    (SELECT count(*) FROM e WHERE e.district = g.district AND e.week BETWEEN DATE '2024-01-07' AND g.week) AS year_to_date,
    (SELECT count(*) FROM e WHERE e.district = g.district AND e.week BETWEEN DATE '2023-01-08' AND g.week - 364)
        AS year_to_date_last_year,
    coalesce(c.affected_places, 0) AS affected_places,
    (SELECT arg_min(location, (-cases, location)) FROM places p WHERE p.district = g.district AND p.week = g.week) AS top_location
FROM grid g LEFT JOIN c USING (district, week)
