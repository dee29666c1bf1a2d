-- Correlation of each place's weekly dengue counts with its rain 0 to 12 weeks earlier.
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
cnt AS (SELECT location, week, count(*) AS cases FROM e GROUP BY location, week),
cal AS (
    SELECT location, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
    FROM cnt GROUP BY location
),
dense AS (SELECT cal.location, cal.week, coalesce(cases, 0) AS cases FROM cal LEFT JOIN cnt USING (location, week)),
u0 AS (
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
r AS (
    SELECT location, date + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week, sum(CAST(rain_mm AS DOUBLE)) AS rain
    FROM d WHERE rain_mm IS NOT NULL GROUP BY ALL
),
p AS (
    SELECT dense.location, CAST(k AS INTEGER) AS lag, cases, rain
    FROM dense CROSS JOIN generate_series(0, 12) AS s(k)
    JOIN r ON r.location = dense.location AND r.week = dense.week - CAST(7 * k AS INTEGER)
)
SELECT location, lag, count(*) AS pairs,
    covar_pop(cases, rain) / nullif(stddev_pop(cases) * stddev_pop(rain), 0) AS correlation
FROM p GROUP BY location, lag
