-- Weeks, total and span of each current forecast series.
WITH ranked_runs AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, district, location, origin_week, week ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM forecast_runs
),
cur AS (SELECT model, district, location, origin_week, week, prediction FROM ranked_runs WHERE rn = 1),
fc AS (SELECT * FROM cur WHERE prediction IS NOT NULL)
SELECT model, district, location, origin_week, count(*) AS weeks, sum(prediction) AS total, min(week) AS first_week, max(week) AS last_week
FROM fc GROUP BY ALL
