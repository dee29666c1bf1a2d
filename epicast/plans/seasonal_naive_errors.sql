-- Per place: holdout errors of the same-week-last-year baseline on 2023 weeks.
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
t AS (
    SELECT a.location, a.cases AS actual, CAST(b.cases AS DOUBLE) AS prediction
    FROM dense a JOIN dense b ON a.location = b.location AND b.week = a.week - 364
    WHERE year(a.week) = 2023
)
SELECT location, count(*) AS weeks, avg(abs(actual - prediction)) AS mae,
    sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(CAST(actual AS DOUBLE)) AS mean_actual
FROM t GROUP BY location
