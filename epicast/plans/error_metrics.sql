-- MAE, RMSE and mean actual per series over aligned weeks.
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
dr AS (SELECT ckey, week FROM e WHERE disease = 'DENG' AND week IS NOT NULL),
pl_cnt AS (
    SELECT ckey AS code, week, count(*) AS cases FROM dr
    WHERE ckey IN (SELECT location FROM fc WHERE location IS NOT NULL) GROUP BY ALL
),
ds_cnt AS (
    SELECT l.district AS code, dr.week, count(*) AS cases FROM dr JOIN locations l ON dr.ckey = l.location
    WHERE l.district IN (SELECT district FROM fc WHERE location IS NULL) GROUP BY ALL
),
cnt AS (
    SELECT 'L:' || code AS area, week, cases FROM pl_cnt
    UNION ALL SELECT 'D:' || code, week, cases FROM ds_cnt
),
span AS (SELECT area, min(week) AS lo, max(week) AS hi FROM cnt GROUP BY area),
cal AS (SELECT area, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span),
act AS (SELECT cal.area, cal.week, coalesce(cnt.cases, 0) AS actual FROM cal LEFT JOIN cnt USING (area, week)),
pairs AS (
    SELECT fc.*, act.actual FROM fc
    JOIN act ON act.area = CASE WHEN fc.location IS NOT NULL THEN 'L:' || fc.location ELSE 'D:' || fc.district END
        AND act.week = fc.week
)
SELECT model, district, location, origin_week, count(*) AS aligned_weeks, avg(abs(actual - prediction)) AS mae,
    sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse, avg(CAST(actual AS DOUBLE)) AS mean_actual
FROM pairs GROUP BY ALL
