-- Calendar terms of every week label of the weekly series.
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
r AS (SELECT disease, ckey AS location, week FROM e WHERE ckey IN (SELECT location FROM locations)),
cnt AS (
    SELECT disease, location, week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY disease, location, week
),
span AS (
    SELECT disease, location, min(week) AS lo, max(week) AS hi FROM cnt GROUP BY disease, location
),
cal AS (
    SELECT disease, location, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
dense AS (
    SELECT cal.disease, cal.location, cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (disease, location, week)
),
w AS (SELECT DISTINCT week FROM dense)
SELECT week, CAST(weekofyear(week) AS INTEGER) AS iso_week,
    CAST(month(week) AS INTEGER) AS month,
    sin(2 * pi() * weekofyear(week) / 53) AS week_sin,
    cos(2 * pi() * weekofyear(week) / 53) AS week_cos FROM w
