-- Full counts of the latest eight weeks, estimated from the reports entered so far.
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
    SELECT l.location, l.district, n.received_at, d0 + CAST((7 - isodow(d0)) % 7 AS INTEGER) AS week
    FROM n JOIN locations l ON l.location = n.ckey WHERE year(d0) BETWEEN 1678 AND 2261
),
ages AS (SELECT CAST(a AS INTEGER) AS age, DATE '2024-06-30' - CAST(7 * a AS INTEGER) AS week FROM generate_series(0, 7) AS s(a)),
s AS (
    SELECT age, avg(CASE WHEN received_at < e.week + CAST(7 * age + 1 AS INTEGER) THEN 1.0 ELSE 0.0 END) AS share
    FROM e, ages WHERE year(e.week) = 2023 AND received_at < TIMESTAMP '2024-07-01' GROUP BY age
),
c AS (
    SELECT district, week, count(*) FILTER (received_at < TIMESTAMP '2024-07-01') AS reported, count(*) AS final_cases
    FROM e GROUP BY district, week
)
SELECT d.district, a.week, a.age, coalesce(reported, 0) AS reported, share,
    coalesce(reported, 0) / nullif(share, 0) AS nowcast, coalesce(final_cases, 0) AS final_cases
FROM (SELECT DISTINCT district FROM locations) d CROSS JOIN ages a
LEFT JOIN s ON s.age = a.age
LEFT JOIN c ON c.district = d.district AND c.week = a.week
