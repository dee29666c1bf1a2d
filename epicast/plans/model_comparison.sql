-- Per 2024 week: actual district count and both district forecasts.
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
ranked_runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, district, location, origin_week, week ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM forecast_runs
),
cur AS (SELECT model, district, location, origin_week, week, prediction FROM ranked_runs WHERE rn = 1),
fc AS (SELECT * FROM cur WHERE prediction IS NOT NULL),
dfc AS (
    SELECT * FROM fc WHERE model IN ('v1_history', 'v2_weather') AND district = 'DS07'
        AND location IS NULL AND origin_week = DATE '2023-12-31'
),
r AS (SELECT * FROM e WHERE disease = 'DENG' AND year = 2024 AND ckey IN (SELECT location FROM locations WHERE district = 'DS07')),
cnt AS (
    SELECT week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY week
),
span AS (
    SELECT min(week) AS lo, max(week) AS hi FROM cnt 
),
cal AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
act AS (
    SELECT cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (week)
)
SELECT act.week, act.cases AS actual,
    (SELECT prediction FROM dfc WHERE dfc.week = act.week AND model = 'v1_history') AS v1_history,
    (SELECT prediction FROM dfc WHERE dfc.week = act.week AND model = 'v2_weather') AS v2_weather
FROM act WHERE act.week BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
ORDER BY act.week
