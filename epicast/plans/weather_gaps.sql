-- Weather coverage per place and calendar year.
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
pd AS (
    SELECT location, date, count(DISTINCT response_id) AS responses,
        arg_max(CAST(temp_max IS NULL AS INTEGER) + CAST(temp_min IS NULL AS INTEGER) + CAST(temp_mean IS NULL AS INTEGER) + CAST(rain_mm IS NULL AS INTEGER) + CAST(humidity IS NULL AS INTEGER), (fetched_at, response_id)) AS nulls
    FROM u GROUP BY location, date
)
SELECT location, CAST(year(date) AS INTEGER) AS year, count(*) AS days_covered,
    CAST(datediff('day', make_date(year(date), 1, 1), make_date(year(date) + 1, 1, 1)) - count(*) AS BIGINT) AS days_missing,
    count(*) FILTER (WHERE responses >= 2) AS overlap_days,
    CAST(sum(nulls) AS BIGINT) AS null_values
FROM pd GROUP BY location, year(date)
