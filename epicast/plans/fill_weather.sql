-- Daily weather of every place and day, missing values from the nearest place within 100 km.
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
near AS (
    SELECT a.location, b.location AS other,
        12742 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS km
    FROM locations a JOIN locations b ON a.location <> b.location
    WHERE NOT isnan(a.lat) AND NOT isnan(a.lon) AND NOT isnan(b.lat) AND NOT isnan(b.lon)
),
lenders AS (
    SELECT * FROM near WHERE km <= 100
    UNION ALL SELECT location, location, -1 FROM locations
),
offers AS (
    SELECT l.location, l.km, l.other, d.date, d.temp_max, d.temp_min, d.temp_mean, d.rain_mm, d.humidity
    FROM lenders l JOIN d ON d.location = l.other
),
best AS (
    SELECT location, date,
        arg_min((km, temp_max), (km, other)) FILTER (temp_max IS NOT NULL) AS temp_max,
        arg_min((km, temp_min), (km, other)) FILTER (temp_min IS NOT NULL) AS temp_min,
        arg_min((km, temp_mean), (km, other)) FILTER (temp_mean IS NOT NULL) AS temp_mean,
        arg_min((km, rain_mm), (km, other)) FILTER (rain_mm IS NOT NULL) AS rain_mm,
        arg_min((km, humidity), (km, other)) FILTER (humidity IS NOT NULL) AS humidity
    FROM offers GROUP BY location, date
),
grid AS (
    SELECT location, CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM locations
)
SELECT location, date, temp_max[2] AS temp_max, temp_min[2] AS temp_min, temp_mean[2] AS temp_mean, rain_mm[2] AS rain_mm, humidity[2] AS humidity,
    CAST(coalesce(CAST(temp_max[1] >= 0 AS INTEGER), 0)
        + coalesce(CAST(temp_min[1] >= 0 AS INTEGER), 0)
        + coalesce(CAST(temp_mean[1] >= 0 AS INTEGER), 0)
        + coalesce(CAST(rain_mm[1] >= 0 AS INTEGER), 0)
        + coalesce(CAST(humidity[1] >= 0 AS INTEGER), 0) AS INTEGER) AS borrowed
FROM grid LEFT JOIN best USING (location, date)
