-- Gap-free weekly counts per disease and health district.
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
r AS (
    SELECT e.disease, l.district, e.week
    FROM e JOIN locations l ON e.ckey = l.location
),
cnt AS (
    SELECT disease, district, week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY disease, district, week
),
span AS (
    SELECT disease, district, min(week) AS lo, max(week) AS hi FROM cnt GROUP BY disease, district
),
cal AS (
    SELECT disease, district, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
dense AS (
    SELECT cal.disease, cal.district, cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (disease, district, week)
)
SELECT disease, district, week, cases FROM dense
