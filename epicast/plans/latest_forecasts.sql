-- Current forecast table: latest run per merge key, null predictions kept.
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, district, location, origin_week, week ORDER BY created_at DESC, forecast_id DESC) AS rn
    FROM forecast_runs
)
SELECT model, district, location, origin_week, week, prediction, created_at, forecast_id FROM r WHERE rn = 1
