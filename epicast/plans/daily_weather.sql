-- One row per place and covered day, the latest fetched response winning.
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
)
SELECT d.location, l.location_name, d.date, d.temp_max, d.temp_min, d.temp_mean, d.rain_mm, d.humidity
FROM d LEFT JOIN locations l USING (location)
