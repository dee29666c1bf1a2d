-- Recursive 53-week fixed-scorer forecast of every place.
WITH RECURSIVE n AS (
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
r AS (SELECT ckey AS location, week FROM e WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023 AND ckey IN (SELECT location FROM locations)),
cnt AS (
    SELECT location, week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY location, week
),
span AS (
    SELECT location, min(week) AS lo, max(week) AS hi FROM cnt GROUP BY location
),
cal AS (
    SELECT location, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
dense AS (
    SELECT cal.location, cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (location, week)
),
seed AS (
    SELECT location, max(week) AS last_week, list(CAST(cases AS DOUBLE) ORDER BY week) AS hist
    FROM dense GROUP BY location HAVING count(*) >= 8
),
rec AS (
    SELECT location, last_week, 0 AS step, hist[-8:] AS buf, CAST(NULL AS DOUBLE) AS pred FROM seed
    UNION ALL
    SELECT location, last_week, step + 1, list_append(buf[2:], p), p
    FROM (
        SELECT *, greatest(0.0, 0.5 * buf[-1] + 0.3 * ((buf[-1] + buf[-2] + buf[-3] + buf[-4]) / 4.0)
            + 0.2 * buf[-8] + -0.1 * buf[-2]) AS p
        FROM rec WHERE step < 53
    )
)
SELECT location, CAST(step AS INTEGER) AS step, CAST(last_week + CAST(7 * step AS INTEGER) AS DATE) AS week, pred AS prediction
FROM rec WHERE step >= 1
