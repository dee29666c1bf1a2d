-- Dated reports per disease and whole weeks of reporting delay, with cumulative share.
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
h AS (
    SELECT disease, CAST(floor(datediff('day', day, CAST(received_at AS DATE)) / 7) AS INTEGER) AS delay_weeks,
        count(*) AS reports
    FROM e WHERE day IS NOT NULL GROUP BY ALL
)
SELECT disease, delay_weeks, reports,
    sum(reports) OVER (PARTITION BY disease ORDER BY delay_weeks ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / sum(reports) OVER (PARTITION BY disease) AS cumulative_share
FROM h
