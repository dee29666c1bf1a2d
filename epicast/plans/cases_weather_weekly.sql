-- District weekly weather full-outer-joined with district weekly cases.
WITH u0 AS (
    SELECT response_id, location, fetched_at, start_epoch, end_epoch, interval_s,
        temp_max, temp_min, temp_mean, rain_mm, humidity,
        unnest(range(len(temp_max))) AS i
    FROM weather_responses
),
u AS (
    SELECT response_id, location, fetched_at,
        DATE '1970-01-01' + CAST(floor((start_epoch + i * interval_s) / 86400) AS INTEGER) AS date,
        CASE WHEN isnan(temp_max[i + 1]) THEN NULL ELSE temp_max[i + 1] END AS temp_max,
        CASE WHEN isnan(temp_min[i + 1]) THEN NULL ELSE temp_min[i + 1] END AS temp_min,
        CASE WHEN isnan(temp_mean[i + 1]) THEN NULL ELSE temp_mean[i + 1] END AS temp_mean,
        CASE WHEN isnan(rain_mm[i + 1]) THEN NULL ELSE rain_mm[i + 1] END AS rain_mm,
        CASE WHEN isnan(humidity[i + 1]) THEN NULL ELSE humidity[i + 1] END AS humidity
    FROM u0 WHERE start_epoch + i * interval_s < end_epoch
),
d AS (
    SELECT location, date, w[1] AS temp_max, w[2] AS temp_min, w[3] AS temp_mean, w[4] AS rain_mm, w[5] AS humidity
    FROM (
        SELECT location, date, arg_max((temp_max, temp_min, temp_mean, rain_mm, humidity), (fetched_at, response_id)) AS w
        FROM u GROUP BY location, date
    )
),
rd AS (
    SELECT date, CAST(avg(temp_max) AS DOUBLE) AS temp_max, CAST(avg(temp_min) AS DOUBLE) AS temp_min, CAST(avg(temp_mean) AS DOUBLE) AS temp_mean, CAST(avg(rain_mm) AS DOUBLE) AS rain_mm, CAST(avg(humidity) AS DOUBLE) AS humidity
    FROM d WHERE location IN (SELECT location FROM locations WHERE district = 'DS07') GROUP BY date
),
wk AS (
    SELECT CAST(date + CAST((7 - isodow(date)) % 7 AS INTEGER) AS DATE) AS week,
        CAST(max(temp_max) AS DOUBLE) AS temp_max, CAST(min(temp_min) AS DOUBLE) AS temp_min,
        CAST(avg(temp_mean) AS DOUBLE) AS temp_mean, coalesce(CAST(sum(rain_mm) AS DOUBLE), 0.0) AS rain_mm,
        CAST(avg(humidity) AS DOUBLE) AS humidity
    FROM rd GROUP BY ALL
),
wspan AS (SELECT min(week) AS lo, max(week) AS hi FROM wk ),
wcal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM wspan),
ww AS (
    SELECT wcal.week, wk.temp_max, wk.temp_min, wk.temp_mean,
        coalesce(wk.rain_mm, 0.0) AS rain_mm, wk.humidity
    FROM wcal LEFT JOIN wk USING (week)
),
n AS (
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
r AS (SELECT * FROM e WHERE disease = 'DENG' AND year BETWEEN 2019 AND 2023 AND ckey IN (SELECT location FROM locations WHERE district = 'DS07')),
cnt AS (
    SELECT week, count(*) AS cases FROM r WHERE week IS NOT NULL GROUP BY week
),
span AS (
    SELECT min(week) AS lo, max(week) AS hi FROM cnt 
),
cal AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
dense AS (
    SELECT cal.week, coalesce(cnt.cases, 0) AS cases
    FROM cal LEFT JOIN cnt USING (week)
),
cw AS (
    SELECT week, temp_max, temp_min, temp_mean, rain_mm, humidity, CAST(coalesce(dense.cases, 0) AS BIGINT) AS cases
    FROM ww FULL OUTER JOIN dense USING (week)
)
SELECT * FROM cw
