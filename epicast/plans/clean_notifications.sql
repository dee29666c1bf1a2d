-- Every notification with clean key, known flag, strict event day and week label.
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
)
SELECT notif_no, disease, year, event_date, epi_week, onset_date, location, sex, age_years, final_class, received_at, notes, ckey AS clean_location,
    coalesce(ckey IN (SELECT location FROM locations), false) AS known,
    day AS event_day, week
FROM e
