-- Five smallest distinct raw place keys per extract, binary order.
WITH d AS (SELECT DISTINCT disease, year, location FROM notifications WHERE location IS NOT NULL),
r AS (
    SELECT disease, year,
        CAST(row_number() OVER (PARTITION BY disease, year ORDER BY location) AS INTEGER) AS rank,
        location AS raw_key
    FROM d
)
SELECT * FROM r WHERE rank <= 5
