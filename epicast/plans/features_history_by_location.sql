-- History-only weekly feature table of every known place.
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
f AS (
    SELECT location, week, cases,
        CAST(weekofyear(week) AS INTEGER) AS iso_week,
    CAST(month(week) AS INTEGER) AS month,
    sin(2 * pi() * weekofyear(week) / 53) AS week_sin,
    cos(2 * pi() * weekofyear(week) / 53) AS week_cos,
        CAST(lag(cases, 1) OVER (PARTITION BY location ORDER BY week) AS DOUBLE) AS cases_lag1,
    CAST(lag(cases, 2) OVER (PARTITION BY location ORDER BY week) AS DOUBLE) AS cases_lag2,
    CAST(lag(cases, 3) OVER (PARTITION BY location ORDER BY week) AS DOUBLE) AS cases_lag3,
    CAST(lag(cases, 4) OVER (PARTITION BY location ORDER BY week) AS DOUBLE) AS cases_lag4,
    CAST(lag(cases, 8) OVER (PARTITION BY location ORDER BY week) AS DOUBLE) AS cases_lag8,
        CASE WHEN count(cases) OVER (PARTITION BY location ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4 THEN avg(cases) OVER (PARTITION BY location ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS cases_mean4,
    CASE WHEN count(cases) OVER (PARTITION BY location ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) = 8 THEN avg(cases) OVER (PARTITION BY location ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) END AS cases_mean8
    FROM dense
)
SELECT * FROM f WHERE cases_lag8 IS NOT NULL AND cases_mean8 IS NOT NULL
