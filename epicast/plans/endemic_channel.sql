-- Weekly dengue counts of 2024 against the same week of the five years before.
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
grid AS (
    SELECT location, y, w
    FROM locations, generate_series(2019, 2024) AS a(y), generate_series(1, 52) AS b(w)
),
c AS (SELECT location, isoyear(week) AS y, weekofyear(week) AS w, count(*) AS cases FROM e GROUP BY ALL),
g AS (SELECT location, y, w, coalesce(cases, 0) AS cases FROM grid LEFT JOIN c USING (location, y, w)),
p AS (
    SELECT location, w, max(cases) FILTER (y = 2024) AS cases, list_sort(list(cases) FILTER (y < 2024)) AS r
    FROM g GROUP BY location, w
)
SELECT location, DATE '2024-01-07' + CAST(7 * (w - 1) AS INTEGER) AS week, CAST(w AS INTEGER) AS iso_week, cases,
    r[2] AS lower, r[3] AS middle, r[4] AS upper,
    CASE WHEN cases > r[4] THEN 'epidemic' WHEN cases > r[3] THEN 'alert'
        WHEN cases > r[2] THEN 'security' ELSE 'success' END AS zone
FROM p
